"""Jobs that write: loaders, CSV export, incremental refresh and the response stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans.engagement import panel_each_date
from cohortlens.plans.survey import latest_responses
from cohortlens.sources import csv_export, loaders, parts
from cohortlens.sources.parts import read_parts
from cohortlens.sources.tables import SCHEMAS, load
from cohortlens.streaming import refresh, responses
from cohortlens.streaming.upsert import upsert_partitions


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_org_load_quarantines_and_replaces_one_partition(spark, tiny, scratch_dir):
    src = f"{scratch_dir}/src"
    org = load(spark, tiny, "organisation")
    # A made-up row without a key, and a made-up later reload of one row.
    bad = org.limit(1).withColumn("org_key", F.lit(None).cast("string"))
    reload = org.limit(1).withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 1 day")) \
        .withColumn("manager", F.lit("Reloaded"))
    org.unionByName(bad).unionByName(reload).write.parquet(f"{src}/organisation.parquet")
    out = f"{scratch_dir}/out"
    table = loaders.org_snapshot_load(spark, src, out)
    assert table.count() == table.select("org_key", "snapshot_date").distinct().count()
    quarantine = lambda: read_parts(spark, out, "quarantine", table.schema).count()
    assert quarantine() == 1
    first = reload.select(F.upper("org_key").alias("k"), "snapshot_date").collect()[0]
    got = table.where((F.col("org_key") == first.k) & (F.col("snapshot_date") == first.snapshot_date))
    assert [r.manager for r in got.collect()] == ["Reloaded"]
    before = rows(table)
    bad_date = bad.collect()[0].snapshot_date
    one = sorted({r.snapshot_date for r in table.select("snapshot_date").collect()} - {bad_date})[0]
    again = loaders.org_snapshot_load(spark, src, out, snapshots=[one])
    assert rows(again) == before and quarantine() == 1
    # The extract is corrected: its bad row is gone, and so is all of another date.
    org.where(F.col("snapshot_date") != one).write.parquet(f"{scratch_dir}/corrected/organisation.parquet")
    again = loaders.org_snapshot_load(spark, f"{scratch_dir}/corrected", out, snapshots=[one, bad_date])
    assert quarantine() == 0 and again.where(F.col("snapshot_date") == one).count() == 0
    assert {r.snapshot_date for r in again.collect()} == {r[1] for r in before} - {one}


def test_invite_load_keeps_one_row_per_triple(spark, tiny, scratch_dir):
    table = loaders.survey_invite_load(spark, tiny, scratch_dir)
    assert table.count() == table.select("contact_key", "fiscal_year", "wave").distinct().count()
    report = spark.read.json(f"{scratch_dir}/_report").collect()[0]
    raw = load(spark, tiny, "survey_invite").count()
    assert report.rows_read == raw and report.dropped == raw - table.count()


def test_csv_round_trip(spark, tiny, scratch_dir):
    back = csv_export.snapshot_csv_export(spark, tiny, scratch_dir)
    src = (load(spark, tiny, "organisation").where(F.col("snapshot_date") == dt.date(2021, 5, 2))
           .dropDuplicates().withColumn("org_key", F.upper("org_key")))
    cols = csv_export.EXPORT_COLUMNS

    def expect(v):
        if isinstance(v, str):
            v = v.replace("\r\n", " ").replace("\r", " ").replace("\n", " ")
            return v if v != "" else None
        return v
    assert rows(back, cols) == sorted((tuple(expect(r[c]) for c in cols) for r in src.collect()), key=repr)
    lines = [l for f in os.listdir(f"{scratch_dir}/csv") if f.endswith(".csv")
             for l in open(f"{scratch_dir}/csv/{f}", encoding="utf-8")]
    assert len(lines) - sum(1 for l in lines if l.startswith("org_key,")) == back.count()


def test_refresh_resumes_and_is_idempotent(spark, tiny, scratch_dir):
    dates = refresh.snapshot_dates(spark, tiny)
    out = f"{scratch_dir}/panel"
    refresh.engagement_panel_refresh(spark, tiny, out, dates=dates[:5], dates_per_step=2)
    assert refresh.committed_dates(spark, out) == set(dates[:5])
    expected = panel_each_date(spark, tiny, dates)
    assert rows(refresh.engagement_panel_refresh(spark, tiny, out, dates_per_step=7)) == rows(expected)
    again = refresh.engagement_panel_refresh(spark, tiny, out, dates=dates[3:6], dates_per_step=1)
    assert rows(again) == rows(expected)


def test_stream_restart_neither_loses_nor_doubles(spark, sf001, scratch_dir):
    src = f"{scratch_dir}/responses"
    resp = load(spark, sf001, "survey_response").orderBy("response_id")
    parts = resp.randomSplit([1.0, 1.0, 1.0], seed=11)
    parts[0].write.parquet(f"{src}/part0")
    parts[1].write.parquet(f"{src}/part1")
    out = f"{scratch_dir}/out"
    responses.run_response_stream(spark, f"{src}/*/*.parquet", src, out)
    parts[2].write.parquet(f"{src}/part2")
    responses.run_response_stream(spark, f"{src}/*/*.parquet", src, out)
    final = responses.run_response_stream(spark, f"{src}/*/*.parquet", src, out)
    expected = latest_responses(spark, sf001)
    assert rows(final) == rows(expected.select(*final.columns))


def test_schemas_are_declared_for_every_source_table():
    assert set(SCHEMAS) >= {"organisation", "action", "outcome", "objective", "fund",
                            "customer_market", "survey_invite", "survey_response", "survey_answer",
                            "intensity_score"}


def test_upsert_replaces_touched_partitions_at_once(spark, scratch_dir, monkeypatch):
    schema = "contact_key string, wave int, fiscal_year int, score int"
    keys, partitions = ["contact_key", "wave", "fiscal_year"], ["fiscal_year", "wave"]
    table = lambda: sorted(map(tuple, parts.read_parts(spark, scratch_dir, "t", first.schema).collect()))
    first = spark.createDataFrame([("a", 1, 2020, 1), ("b", 1, 2020, 2), ("a", 2, 2021, 3), ("d", 3, 2021, 3)], schema)
    upsert_partitions(scratch_dir, "t", first, keys, partitions)
    untouched = parts.stored_parts(spark, scratch_dir)["t", "fiscal_year=2021/wave=3"]
    before = table()
    second = spark.createDataFrame([("a", 1, 2020, 9), ("c", 1, 2020, 4), ("a", 2, 2021, 5)], schema)

    # The job stops when its rows are written but not yet listed.
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        upsert_partitions(scratch_dir, "t", second, keys, partitions)
    monkeypatch.undo()
    # And once more while it writes the list.
    os.makedirs(f"{scratch_dir}/_parts/{len(os.listdir(f'{scratch_dir}/_parts')) + 1:08d}")
    assert table() == before

    for _ in range(2):  # a replayed batch changes nothing
        upsert_partitions(scratch_dir, "t", second, keys, partitions)
        assert table() == [("a", 1, 2020, 9), ("a", 2, 2021, 5), ("b", 1, 2020, 2), ("c", 1, 2020, 4), ("d", 3, 2021, 3)]
    assert parts.stored_parts(spark, scratch_dir)["t", "fiscal_year=2021/wave=3"] == untouched
    assert len(parts.unused_versions(spark, scratch_dir, "t")) == 2


def test_refresh_empties_a_date_without_focus_organisations(spark, tiny, scratch_dir):
    dates = refresh.snapshot_dates(spark, tiny)[:2]
    full = refresh.engagement_panel_refresh(spark, tiny, f"{scratch_dir}/out", dates=dates)
    assert {r.snapshot_date for r in full.collect()} == set(dates)
    source = f"{scratch_dir}/source"
    for table in ("action", "objective", "fund"):
        load(spark, tiny, table).write.parquet(f"{source}/{table}.parquet")
    left = F.when(F.col("snapshot_date") == dates[0], "Grow").otherwise(F.col("segment"))
    load(spark, tiny, "organisation").withColumn("segment", left).write.parquet(f"{source}/organisation.parquet")
    again = refresh.engagement_panel_refresh(spark, source, f"{scratch_dir}/out", dates=dates[:1])
    assert {r.snapshot_date for r in again.collect()} == {dates[1]}
    assert refresh.committed_dates(spark, f"{scratch_dir}/out") == set(dates)
