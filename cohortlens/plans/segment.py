"""Focus-segment membership over snapshots and table profiles.

Each query is a filter plus one aggregation on small keys (snapshot date,
segment, sector), so the only shuffle moves partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlens.functions import exprs as X
from cohortlens.operators.frames import positions_within
from cohortlens.plans.engagement import latest_snapshot, org_rows
from cohortlens.sources.tables import drop_copies, load, load_distinct, load_keyed


def segment_trend(spark: SparkSession, data_dir: str, segment: str = "Focus") -> DataFrame:
    """Organisations in ``segment`` per snapshot and change from the previous snapshot."""
    counts = (load_keyed(spark, data_dir, "organisation").groupBy("snapshot_date")
              .agg(F.count_distinct(F.when(F.col("segment") == segment, F.col("org_key")))
                   .cast("bigint").alias("customer_count")))
    # One row per snapshot date: the window runs over a few dozen rows.
    w = Window.orderBy("snapshot_date")
    return counts.withColumn("change", F.col("customer_count") - F.lag("customer_count").over(w))


def segment_source_matrix(spark: SparkSession, data_dir: str, segment: str = "Focus") -> DataFrame:
    """Organisations in ``segment`` per previous segment and snapshot."""
    return (load_keyed(spark, data_dir, "organisation")
            .where((F.col("segment") == segment) & F.col("prev_segment").isNotNull())
            .groupBy("prev_segment", "snapshot_date")
            .agg(F.count_distinct("org_key").cast("bigint").alias("customers")))


def _latest_focus(spark, data_dir, segment="Focus") -> DataFrame:
    s = latest_snapshot(spark, data_dir)
    return org_rows(spark, data_dir, [s]).where(F.col("segment") == segment)


def new_entrants_from(spark: SparkSession, data_dir: str, since: dt.date = X.FOCUS_CUTOFF,
                      source: str = "Grow") -> DataFrame:
    """Organisations that entered Focus after ``since`` coming from ``source``."""
    return (_latest_focus(spark, data_dir)
            .where((F.col("prev_segment") == source) & (F.col("entry_date") > X.d(since)))
            .select("org_key", X.trimmed("org_name").alias("org_name"), "entry_date", "sector"))


def _focus_outcomes(spark, data_dir, snapshot) -> DataFrame:
    """Completed deals and investment outcomes of focus organisations with their
    fiscal year (1 July to 30 June) of approval."""
    focus = org_rows(spark, data_dir, [snapshot]).where(F.col("segment") == "Focus").select("org_key")
    return (load_distinct(spark, data_dir, "outcome", [snapshot])
            .where((F.col("status") == "Complete") & F.col("stage").isin("Deal", "IGO")
                   & F.col("approval_date").isNotNull())
            .join(focus, "org_key", "left_semi")
            .withColumn("outcome_year", X.fiscal_year_july("approval_date").cast("int")))


def outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed deals and investment outcomes of focus organisations per stage
    and fiscal year (1 July to 30 June) of approval."""
    outs = _focus_outcomes(spark, data_dir, latest_snapshot(spark, data_dir))
    return (outs.groupBy("stage", "outcome_year")
            .agg(F.count_distinct("org_key").cast("bigint").alias("customers"),
                 F.count_distinct("outcome_id").cast("bigint").alias("outcomes")))


def focus_outcome_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed deals and investment outcomes of each focus organisation by fiscal
    year and market; outcomes without a market stand in a row of their own."""
    s = latest_snapshot(spark, data_dir)
    counts = (_focus_outcomes(spark, data_dir, s)
              .groupBy("org_key", "outcome_year", X.trimmed("market").alias("market"))
              .agg(F.count_distinct("outcome_id").alias("outcomes")))
    names = org_rows(spark, data_dir, [s]).select(
        "org_key", X.trimmed("org_name").alias("org_name"), "entry_date", "sector")
    return counts.join(names, "org_key").select(
        "org_key", "org_name", "entry_date", "sector", "outcome_year", "market", "outcomes")


def organisation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per organisation and unbroken run of snapshots with the same name,
    sector, segment and entry date.

    ``reason`` tells whether a run is the organisation's first, follows an absence
    (returned) or a change of state (changed).
    """
    state = ["org_name", "sector", "segment", "entry_date"]
    rows = org_rows(spark, data_dir, columns=state).withColumn("org_name", X.trimmed("org_name"))
    # One row per snapshot date: this window runs over a few dozen rows.
    dates = (load(spark, data_dir, "organisation").select("snapshot_date").distinct()
             .withColumn("previous", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
             .withColumn("newest", F.lead("snapshot_date", 1).over(Window.orderBy("snapshot_date")).isNull()))
    own = Window.partitionBy("org_key").orderBy("snapshot_date")
    before = F.lag(F.struct("snapshot_date", F.struct(*state).alias("state"))).over(own)
    rows = rows.join(dates, "snapshot_date").withColumn("before", before)
    reason = (F.when(F.col("before").isNull(), "first")
              .when(~F.col("before.snapshot_date").eqNullSafe(F.col("previous")), "returned")
              .when(~F.col("before.state").eqNullSafe(F.struct(*state)), "changed"))
    rows = rows.withColumn("reason", reason).withColumn("run", F.count("reason").over(own))
    first = lambda c: F.min_by(c, "snapshot_date").alias(c)
    return rows.groupBy("org_key", "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
        *(first(c) for c in state), F.count(F.lit(1)).alias("snapshots"),
        F.max("newest").alias("is_current"), first("reason")).drop("run")


def sector_new_split(spark: SparkSession, data_dir: str,
                     cutoff: dt.date = X.FOCUS_CUTOFF) -> DataFrame:
    """Focus organisations per sector, new entrants (since ``cutoff``) and existing."""
    return (_latest_focus(spark, data_dir)
            .withColumn("is_new", X.is_new("entry_date", cutoff))
            .groupBy("sector", "is_new")
            .agg(F.count_distinct("org_key").cast("bigint").alias("customers")))


def stratified_wave_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate organisations of the latest snapshot between two survey waves
    inside each (segment, sector) stratum, in org_key order."""
    s = latest_snapshot(spark, data_dir)
    rows = org_rows(spark, data_dir, [s]).select("org_key", "segment", "sector")
    placed = positions_within(rows, ["segment", "sector"], "org_key", "_pos")
    return placed.select("org_key", "segment", "sector",
                         (F.col("_pos") % 2 + 1).cast("int").alias("survey_wave"))


def null_profile(spark: SparkSession, data_dir: str, table: str = "organisation") -> DataFrame:
    """Nulls and share of nulls in every column of a table, in one scan."""
    df = load(spark, data_dir, table)
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"))
                                for i, c in enumerate(cols)]))
    long = wide.select("_rows", pairs.alias("_p"))
    return long.select("_p.column", F.col("_p.nulls").cast("bigint").alias("nulls"),
                       (F.col("_p.nulls") / F.col("_rows")).alias("share"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each action status spelling per snapshot, most frequent first."""
    rows = drop_copies(load(spark, data_dir, "action"), "action")
    counts = (rows.groupBy("snapshot_date", "status")
              .agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    per_snap = Window.partitionBy("snapshot_date")
    ranked = Window.partitionBy("snapshot_date").orderBy(F.desc("count"), F.asc("status"))
    return counts.select("snapshot_date", "status", "count",
                         (F.col("count") / F.sum("count").over(per_snap)).alias("share"),
                         F.row_number().over(ranked).cast("int").alias("rank"))
