"""Incremental maintenance of the engagement panel, one snapshot date at a time.

Every snapshot date's panel rows depend only on that date's extracts, and the
panel is stored partitioned by snapshot_date, so upserting the rows keyed by
(org_key, snapshot_date) of a date is replacing that date's part. A step's parts
are replaced in one commit, which also records that its dates are done; a date that
has no rows any more is recorded as empty. A restart processes the dates that are not
recorded, in whatever order extracts arrive, and a date asked for by name is
always processed, so a reloaded extract replaces its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.frames import tasks_for
from cohortlens.operators.reshape import union_all
from cohortlens.plans.engagement import panel_each_date
from cohortlens.session import shared_dir
from cohortlens.sources.parts import read_parts, replace_parts, stored_parts
from cohortlens.sources.tables import load

PARTITIONS = "spark.sql.shuffle.partitions"


def committed_dates(spark: SparkSession, out_dir: str) -> set[dt.date]:
    """The snapshot dates whose steps committed."""
    return {dt.date.fromisoformat(part.split("=")[1]) for name, part in stored_parts(spark, out_dir) if name == "panel"}


def snapshot_dates(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """Distinct snapshot dates of the organisation table (one per extract)."""
    rows = load(spark, data_dir, "organisation").select("snapshot_date").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def refresh_step(spark: SparkSession, data_dir: str, out_dir: str, dates: list[dt.date]) -> None:
    """Compute the panel rows of ``dates`` and put them in the place of the stored ones.

    Shuffles have as many partitions as the extracts of these dates need, so that a
    task's memory doesn't grow with them; the session's own number holds again afterwards.
    """
    extracts = [load(spark, data_dir, table).where(F.col("snapshot_date").isin(*dates)).select("snapshot_date")
                for table in ("organisation", "action", "objective", "fund")]
    partitions = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(max(int(partitions), tasks_for(union_all(extracts)))))
    try:
        replace_parts(spark, out_dir, {"panel": panel_each_date(spark, data_dir, dates)}, ["snapshot_date"],
                      [f"snapshot_date={date}" for date in dates])
    finally:
        spark.conf.set(PARTITIONS, partitions)


def engagement_panel_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             dates: list[dt.date] | None = None,
                             dates_per_step: int = 12) -> DataFrame:
    """Bring the stored panel up to date and return it.

    Dates given by name, or else all that are not committed, are processed in
    ascending order, ``dates_per_step`` of them per write and commit; the stored rows
    are the same as processing each date on its own, since a date's rows do
    not depend on any other date.
    """
    out = (out_dir or shared_dir(spark, "engagement_panel_refresh")).rstrip("/")
    wanted = sorted(dates) if dates is not None else snapshot_dates(spark, data_dir)
    done = set() if dates is not None else committed_dates(spark, out)
    pending = [d for d in wanted if d not in done]
    for i in range(0, len(pending), max(1, dates_per_step)):
        refresh_step(spark, data_dir, out, pending[i:i + max(1, dates_per_step)])
    schema = panel_each_date(spark, data_dir, wanted[:1] or [dt.date(1970, 1, 1)]).schema
    return read_parts(spark, out, "panel", schema)
