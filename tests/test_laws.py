"""Laws of queries without a fixed result: sampling, keys, statistics, flows."""

import inspect
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans import engagement, markets, survey

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_sample_rows_is_repeatable_subset(spark, sf001):
    a = survey.sample_rows(spark, sf001, n=500, seed=7)
    b = survey.sample_rows(spark, sf001, n=500, seed=7)
    c = survey.sample_rows(spark, sf001, n=500, seed=8)
    ids = [r.response_id for r in a.collect()]
    assert len(ids) == 500 == len(set(ids))
    assert sorted(ids) == sorted(r.response_id for r in b.collect())
    assert sorted(ids) != sorted(r.response_id for r in c.collect())
    src = {r.response_id for r in spark.read.parquet(f"{sf001}/survey_response.parquet").collect()}
    assert set(ids) <= src
    assert survey.sample_rows(spark, sf001, n=10 ** 6).count() == len(src)


def test_one_per_group_covers_every_contact(spark, sf001):
    picked = survey.sample_one_per_group(spark, sf001, seed=7)
    contacts = survey.responses(spark, sf001).select("contact_key").distinct()
    assert picked.count() == contacts.count() == picked.select("contact_key").distinct().count()
    again = survey.sample_one_per_group(spark, sf001, seed=7)
    assert sorted(map(tuple, picked.collect())) == sorted(map(tuple, again.collect()))


def test_surrogate_keys(spark, sf001):
    keys = survey.surrogate_keys(spark, sf001).collect()
    assert len({r.row_key for r in keys}) == len(keys)
    assert all(UUID.match(r.row_key) and UUID.match(r.group_key) for r in keys)
    groups = {}
    for r in keys:
        groups.setdefault(r.contact_key, set()).add(r.group_key)
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_replay_wave_one_row_per_contact(spark, sf001):
    rows = survey.replay_wave(spark, sf001).collect()
    assert len({r.contact_key for r in rows}) == len(rows) > 0
    assert all(r.wave_year == "wave 1 - 2022" and r.contact_wave_year == r.contact_key + "-wave 1 - 2022"
               and UUID.match(r.response_key) for r in rows)


def test_service_long_sums_to_service_total(spark, sf001):
    long = engagement.service_long(spark, sf001).groupBy("org_key", "snapshot_date").agg(
        F.sum("svc_action_count").alias("s"))
    feat = engagement.snapshot_feature_table(spark, sf001).select("org_key", "snapshot_date", "service_total")
    bad = feat.join(long, ["org_key", "snapshot_date"], "left").where(
        F.coalesce("s", F.lit(0)) != F.col("service_total"))
    assert bad.count() == 0


def test_service_long_is_the_same_over_many_slots(spark, sf001, monkeypatch):
    found = lambda: sorted(map(tuple, engagement.service_long(spark, sf001).collect()), key=repr)
    one = found()
    monkeypatch.setattr(engagement, "TYPES_PER_SLOT", 2)
    assert one and found() == one
