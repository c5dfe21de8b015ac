"""Histories of organisations and target markets against rows worked out by hand."""

import datetime as dt

from cohortlens.plans import markets, segment
from cohortlens.sources.tables import SCHEMAS

JAN, FEB, MAR, APR = (dt.date(2021, m, 2) for m in (1, 2, 3, 4))


def save(spark, folder, table, rows):
    names = SCHEMAS[table].names
    data = [tuple(row.get(c) for c in names) for row in rows]
    spark.createDataFrame(data, SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")


def test_organisation_history(spark, scratch_dir):
    def row(key, date, name="One", sector="Food"):
        return {"org_key": key, "snapshot_date": date, "org_name": name, "sector": sector, "segment": "Focus"}

    save(spark, scratch_dir, "organisation", [
        row("a", JAN), row("A", FEB, "One "), row("A", FEB, "One "), row("a", MAR, sector="Wood"), row("a", APR, sector="Wood"),
        row("b", JAN), row("b", MAR)])
    got = {(r.org_key, r.valid_from, r.valid_to, r.sector, r.snapshots, r.is_current, r.reason)
           for r in segment.organisation_history(spark, scratch_dir).collect()}
    assert got == {
        ("A", JAN, FEB, "Food", 2, False, "first"), ("A", MAR, APR, "Wood", 2, True, "changed"),
        ("B", JAN, JAN, "Food", 1, False, "first"), ("B", MAR, MAR, "Food", 1, False, "returned")}


def test_target_markets_over_time(spark, scratch_dir):
    def row(key, date, start, end=None, market="Peru"):
        return {"org_key": key, "market": market, "target_flag": "Target Market", "tm_start": start,
                "tm_end": end, "snapshot_date": date}

    save(spark, scratch_dir, "customer_market", [
        row("a", FEB, JAN, FEB), row("A", APR, MAR, market=" Peru"), row("b", APR, JAN), row("b", APR, JAN),
        row("c", APR, None, market="Chile")])
    got = markets.toggled_markets(spark, scratch_dir).collect()
    assert [tuple(r) for r in got] == [("Peru", 2, 1, 1, 0.5)]
    got = {(r.start_month.month, r.months_since): (r.started, r.active)
           for r in markets.target_market_retention(spark, scratch_dir).collect()}
    assert got == {(1, 0): (2, 2), (1, 1): (2, 1), (1, 2): (2, 1), (1, 3): (2, 1), (3, 0): (1, 1), (3, 1): (1, 1)}


def test_focus_outcomes_sum_to_the_yearly_counts(spark, sf001):
    by_year = lambda rows: {r[0]: r[1] for r in rows.groupBy("outcome_year").sum("outcomes").collect()}
    listed = segment.focus_outcome_list(spark, sf001)
    assert by_year(listed) == by_year(segment.outcome_flags(spark, sf001)) != {}
    assert listed.count() == listed.select("org_key", "outcome_year", "market").distinct().count()
