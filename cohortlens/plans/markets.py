"""Target markets of organisations over snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import exprs as X
from cohortlens.plans.engagement import latest_snapshot
from cohortlens.sources.tables import load_keyed


def _target_rows(spark, data_dir) -> DataFrame:
    return (load_keyed(spark, data_dir, "customer_market")
            .withColumn("market", X.trimmed("market"))
            .where(F.col("tm_start").isNotNull()))


def target_market_toggles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation-market pairs with their distinct start and end dates; a pair
    with more than one start was switched off and on again."""
    return (_target_rows(spark, data_dir).groupBy("org_key", "market")
            .agg(F.count_distinct("tm_start").cast("bigint").alias("start_count"),
                 F.count_distinct("tm_end").cast("bigint").alias("end_count"))
            .withColumn("toggled", F.col("start_count") > 1))


def target_market_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One span per (organisation, market, start) with its end, the snapshots it
    was seen at, and start and end months."""
    spans = (_target_rows(spark, data_dir).groupBy("org_key", "market", "tm_start")
             .agg(F.max("tm_end").alias("tm_end"),
                  F.min("snapshot_date").alias("first_seen"),
                  F.max("snapshot_date").alias("last_seen")))
    return spans.select("org_key", "market", "tm_start", "tm_end", "first_seen", "last_seen",
                        F.trunc("tm_start", "month").alias("start_month"),
                        F.trunc("tm_end", "month").alias("end_month"))


def customer_market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (organisation, market, snapshot) merging repeated listings."""
    rows = load_keyed(spark, data_dir, "customer_market").withColumn("market", X.trimmed("market"))
    return (rows.groupBy("org_key", "market", "snapshot_date")
            .agg(F.when(F.max((F.col("target_flag") == "Target Market").cast("int")) == 1,
                        F.lit("Target Market")).otherwise(F.max("target_flag")).alias("target_flag"),
                 F.max("market_stage").alias("market_stage"),
                 F.max("tm_start").alias("tm_start"),
                 F.max("tm_end").alias("tm_end"),
                 F.count(F.lit(1)).cast("bigint").alias("rows")))


def target_markets_at(spark: SparkSession, data_dir: str, snapshot: dt.date) -> DataFrame:
    """Each organisation's target markets at the snapshot with stage and start date."""
    return (customer_market_rows(spark, data_dir)
            .where((F.col("snapshot_date") == X.d(snapshot)) & (F.col("target_flag") == "Target Market"))
            .select("org_key", "market", "market_stage", "tm_start"))


def toggled_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, the organisations that switched it off and on again as a target
    market, and how many of these target it at the latest snapshot."""
    latest = latest_snapshot(spark, data_dir, "customer_market")
    open_now = (F.col("snapshot_date") == X.d(latest)) & F.col("tm_end").isNull()
    pairs = _target_rows(spark, data_dir).groupBy("org_key", "market").agg(
        ((F.count_distinct("tm_start") > 1) & (F.count_distinct("tm_end") > 0)).alias("toggled"),
        F.max(open_now).alias("open_now"))
    return (pairs.groupBy("market")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_if("toggled").alias("toggled_pairs"),
                 F.count_if(F.col("toggled") & F.col("open_now")).alias("active_now"))
            .withColumn("toggled_share", F.col("toggled_pairs") / F.col("pairs")))


def target_market_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the target-market spans begun in a month that are still on after each
    further month, per market.

    Spans are first counted by start and end month, so only these counts are repeated
    for every month.
    """
    latest = F.trunc(X.d(latest_snapshot(spark, data_dir, "customer_market")), "month")
    counts = (target_market_spans(spark, data_dir).where(F.col("start_month") <= latest)
              .groupBy("market", "start_month", "end_month").agg(F.count(F.lit(1)).alias("spans")))
    months = F.months_between(latest, "start_month").cast("int")
    still_on = F.col("end_month").isNull() | (
        F.col("end_month") > F.add_months("start_month", F.col("months_since")))
    return (counts.withColumn("months_since", F.explode(F.sequence(F.lit(0), months)))
            .groupBy("market", "start_month", "months_since")
            .agg(F.sum("spans").alias("started"),
                 F.sum(F.when(still_on, F.col("spans")).otherwise(0)).alias("active"))
            .withColumn("retention", F.col("active") / F.col("started")))
