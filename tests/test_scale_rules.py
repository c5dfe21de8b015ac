"""Results that must not depend on size, order or spelling."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import exprs as X
from cohortlens.operators import frames
from cohortlens.operators.cleaning import present
from cohortlens.operators.frames import positions_within
from cohortlens.plans.engagement import action_grain
from cohortlens.sources import loaders
from cohortlens.streaming import refresh


def test_positions_of_large_strata_are_gapless(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("order"), (F.col("id") % 3).alias("stratum"))
    placed = positions_within(rows, ["stratum"], "order", "place", partitions=16)
    found = placed.groupBy("stratum").agg(F.min("place").alias("low"), F.max("place").alias("high"),
                                          F.countDistinct("place").alias("places")).collect()
    assert {(r.low, r.high, r.places) for r in found} == {(1, 100_000, 100_000)}


def test_refresh_takes_dates_in_any_order(spark, tiny, scratch_dir):
    dates = refresh.snapshot_dates(spark, tiny)[:3]
    refresh.engagement_panel_refresh(spark, tiny, scratch_dir, dates=dates[2:])
    later = refresh.engagement_panel_refresh(spark, tiny, scratch_dir, dates=dates)
    once = refresh.engagement_panel_refresh(spark, tiny, f"{scratch_dir}/once", dates=dates)
    assert later.exceptAll(once).count() == once.exceptAll(later).count() == 0


def test_more_actions_go_to_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 100)
    day = F.lit("2021-05-02").cast("date")
    spark.range(5_000).select(
        F.col("id").alias("action_id"), F.lit("A").alias("org_key"), F.lit("Agreed").alias("status"),
        day.alias("start_date"), day.alias("end_date"), day.alias("snapshot_date")).write.parquet(f"{scratch_dir}/action.parquet")
    tasks = action_grain(spark, scratch_dir, [X.POST], 12).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 5_000 and max(t["count"] for t in tasks) < 200


def test_snapshots_of_an_action_stay_together(spark, scratch_dir):
    spark.range(100).select(
        F.col("id").alias("action_id"), F.lit("A").alias("org_key"), F.lit("Agreed").alias("status"),
        F.explode(F.array(F.lit(X.PREV), F.lit(X.POST))).alias("snapshot_date")).withColumn(
            "start_date", F.col("snapshot_date")).write.parquet(f"{scratch_dir}/action.parquet")
    grain = action_grain(spark, scratch_dir, [X.PREV, X.POST], 12)
    assert grain.count() == 200
    assert grain.select("action_id", F.spark_partition_id()).distinct().count() == 100


def test_refresh_of_large_extracts_has_more_partitions(spark, tiny, scratch_dir, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 10)
    own, write, during = spark.conf.get(refresh.PARTITIONS), refresh.replace_parts, []
    monkeypatch.setattr(refresh, "replace_parts", lambda *given: (during.append(spark.conf.get(refresh.PARTITIONS)), write(*given)))
    refresh.engagement_panel_refresh(spark, tiny, scratch_dir, dates=refresh.snapshot_dates(spark, tiny)[-1:])
    assert int(during[0]) > int(own) == int(spark.conf.get(refresh.PARTITIONS))


@pytest.mark.parametrize("text, expected", [
    ("wave 3 - 2021", 3), ("wave 3", 3), ("wave 3x - 2021", None), ("wave - 2021", None)])
def test_wave_number_ends_at_a_space(spark, text, expected):
    assert spark.range(1).select(X.wave_of(F.lit(text))).first()[0] == expected


def test_text_and_numbers_can_be_present(spark):
    rows = spark.createDataFrame([("a", 1.0), ("NaN", float("nan")), (None, None)], "t string, n double")
    assert rows.select(present("t"), present("n")).collect() == [(True, True), (True, False), (False, False)]


def test_title_case_keeps_dotted_capital_whole(spark):
    assert spark.range(1).select(X.title_case(F.lit("DEM\u0130R o'BRIEN"))).first()[0] == "Demi\u0307r O'Brien"
