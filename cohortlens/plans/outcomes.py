"""Outcomes over time: how reported figures are revised, and which services come before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import exprs as X
from cohortlens.plans.engagement import OUTCOME_STAGES, latest_snapshot
from cohortlens.plans.load_check import next_snapshot, snapshots_of
from cohortlens.sources.tables import load_distinct, load_keyed


def _reported(outcomes: DataFrame) -> DataFrame:
    """Completed deals and investment outcomes with a date of approval."""
    return outcomes.where((F.col("status") == "Complete") & F.col("stage").isin(*OUTCOME_STAGES)
                          & F.col("approval_date").isNotNull())


def outcome_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year of approval and snapshot: reported outcomes and their amount, and what was
    added, dropped and revised since the previous snapshot.

    Every outcome is marked at the next snapshot too, so one aggregate per outcome and
    date compares both. A year stands at every snapshot, with zeros where nothing is reported.
    """
    dates = snapshots_of(load_keyed(spark, data_dir, "outcome"))
    rows = _reported(load_distinct(spark, data_dir, "outcome")).select(
        X.fiscal_year_july("approval_date").cast("int").alias("outcome_year"), "outcome_id", "snapshot_date",
        F.coalesce("amount", F.lit(0)).alias("value"), F.struct("amount").alias("amount"), next_snapshot(dates).alias("_next"))
    side = lambda date, value, now, before: F.struct(
        F.col(date).alias("snapshot_date"), (F.col("value") * value).alias("value"), now.alias("now"), before.alias("before"))
    none = F.lit(None).cast(rows.schema["amount"].dataType)
    marks = rows.select("outcome_year", "outcome_id", F.inline(F.array(
        side("snapshot_date", 1, F.col("amount"), none), side("_next", -1, none, F.col("amount"))))).where(
        F.col("snapshot_date").isNotNull())
    each = marks.groupBy("outcome_year", "outcome_id", "snapshot_date").agg(
        F.max("now").alias("now"), F.max("before").alias("before"),
        F.sum(F.when(F.col("now").isNotNull(), F.col("value"))).alias("amount"), F.sum("value").alias("change"))
    here, before = F.col("now").isNotNull(), F.col("before").isNotNull()
    counted = each.groupBy("outcome_year", "snapshot_date").agg(
        F.count_if(here).alias("outcomes"), F.sum("amount").alias("amount"), F.count_if(here & ~before).alias("added"),
        F.count_if(before & ~here).alias("dropped"),
        F.count_if(here & before & ~F.col("now.amount").eqNullSafe(F.col("before.amount"))).alias("revised"),
        F.sum("change").alias("amount_change"))
    grid = counted.select("outcome_year").distinct().select("outcome_year", F.explode(F.array(
        *[F.lit(date) for date in dates]).cast("array<date>")).alias("snapshot_date"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    since = lambda name: F.when(F.col("snapshot_date") > F.lit(dates[0] if dates else None).cast("date"), zero(name))
    money = "decimal(28,2)"
    return grid.join(counted, ["outcome_year", "snapshot_date"], "left").select(
        "outcome_year", "snapshot_date", zero("outcomes").alias("outcomes"), zero("amount").cast(money).alias("amount"),
        *[since(name).alias(name) for name in ("added", "dropped", "revised")],
        since("amount_change").cast(money).alias("amount_change"))


def services_before_outcomes(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Which services organisations used in the ``months`` before their completed deals and
    investment outcomes, and how long before; a null service stands for outcomes without any.

    Only the latest service of each type before an outcome matters. Services and outcomes are
    first reduced to one row per date, then one pass along each organisation's dates finds it,
    so an organisation with very many of both is no larger than the calendar.
    """
    s = latest_snapshot(spark, data_dir, "outcome")
    outcomes = _reported(load_distinct(spark, data_dir, "outcome", [s])).groupBy(
        "org_key", "stage", F.col("approval_date").alias("date")).agg(F.count_distinct("outcome_id").alias("outcomes"))
    used = (load_keyed(spark, data_dir, "action")
            .where((F.col("snapshot_date") == X.d(s)) & X.is_live_status("status") & F.col("service_type").isNotNull())
            .select("org_key", "service_type", F.col("start_date").alias("date")).where(F.col("date").isNotNull()).distinct())

    asked = outcomes.join(used.select("org_key", "service_type").distinct(), "org_key")
    along = Window.partitionBy("org_key", "service_type").orderBy("date", F.col("started").isNotNull())
    found = used.withColumn("started", F.col("date")).unionByName(asked, allowMissingColumns=True).withColumn(
        "latest", F.last("started", ignorenulls=True).over(along)).where(
        F.col("stage").isNotNull() & (F.col("latest") >= X.months_before("date", months)))
    found = found.select("org_key", "stage", "date", "service_type", "outcomes", F.datediff("date", "latest").alias("days"))
    without = outcomes.join(found, ["org_key", "stage", "date"], "left_anti")
    total = outcomes.groupBy("stage").agg(F.sum("outcomes").alias("total"))
    return (found.unionByName(without, allowMissingColumns=True).groupBy("stage", "service_type")
            .agg(F.sum("outcomes").alias("outcomes"), F.count_distinct("org_key").alias("organisations"),
                 (F.sum(F.col("days") * F.col("outcomes")) / F.sum("outcomes")).alias("mean_days"))
            .join(total, "stage")
            .select("stage", "service_type", "outcomes", "organisations",
                    (F.col("outcomes") / F.col("total")).alias("share"), "mean_days"))
