"""Traffic-light status of focus organisations across three snapshots.

The panel has at most three rows per organisation, so every step after it
is an aggregate over organisations (one shuffle on org_key, combined
map-side) and a few small groupings of the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlens.functions import exprs as X
from cohortlens.operators.frames import pivot_unique
from cohortlens.operators.reshape import top_k_per_group, union_all
from cohortlens.plans.engagement import (ACTION_MONTHS, action_grain, funds_summary,
                                         objectives_category, service_action_wide)
from cohortlens.session import materialize
from cohortlens.sources.tables import load_keyed

STATES = (("Pre", X.PREV), ("Mid", X.MID), ("Post", X.POST))


def _state_of(snapshot: F.Column, states) -> F.Column:
    expr = None
    for name, date in states:
        cond = snapshot == X.d(date)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def traffic_light_panel(spark: SparkSession, data_dir: str, states=STATES) -> DataFrame:
    """Light id and state per focus organisation (Focus at the last state,
    present at the first) at each state's snapshot where it has a row."""
    dates = [d for _, d in states]
    first, last = dates[0], dates[-1]
    rows = (load_keyed(spark, data_dir, "organisation")
            .where(F.col("snapshot_date").isin(*dates))
            .select("org_key", "snapshot_date", "org_name", "sector", "segment", "entry_date",
                    "traffic_light")
            .distinct())
    flags = rows.groupBy("org_key").agg(
        F.max((F.col("snapshot_date") == X.d(last)) & (F.col("segment") == "Focus")).alias("_focus"),
        F.max(F.col("snapshot_date") == X.d(first)).alias("_has_first"),
        F.max_by(F.struct("org_name", "sector", "entry_date"),
                 F.when(F.col("snapshot_date") == X.d(last), F.struct("org_name", "sector", "entry_date"))
                 ).alias("_post"))
    base = flags.where(F.col("_focus") & F.col("_has_first")).select(
        "org_key", F.col("_post.org_name").alias("org_name"), F.col("_post.sector").alias("sector"),
        X.cohort(F.col("_post.entry_date")).alias("cohort"))
    panel = rows.select("org_key", "snapshot_date", "traffic_light").join(base, "org_key")
    panel = panel.withColumn(
        "snapshot_count", F.count(F.lit(1)).over(Window.partitionBy("org_key")).cast("int"))
    return panel.select(
        "org_key", "snapshot_date", _state_of(F.col("snapshot_date"), states).alias("state"),
        "org_name", "sector", "cohort", "traffic_light",
        X.light_id("traffic_light").cast("int").alias("light_id"), "snapshot_count")


def _pre_post(spark, data_dir, states=STATES) -> DataFrame:
    """Per panel organisation: sector and light id at the first and last state."""
    panel = traffic_light_panel(spark, data_dir, states)
    first, last = states[0][0], states[-1][0]
    return panel.groupBy("org_key").agg(
        F.max("sector").alias("sector"),
        F.max(F.when(F.col("state") == first, F.col("light_id"))).alias("pre"),
        F.max(F.when(F.col("state") == last, F.col("light_id"))).alias("post"))


def pivot_unique_check(spark: SparkSession, data_dir: str, states=STATES) -> DataFrame:
    """Light id per state as columns; fails if one state holds two different lights."""
    panel = traffic_light_panel(spark, data_dir, states)
    names = [n for n, _ in states]
    return pivot_unique(panel, ["org_key"], "state", "light_id", names,
                        [f"light_{n.lower()}" for n in names])


def traffic_light_transition(spark: SparkSession, data_dir: str, states=STATES) -> DataFrame:
    """Organisations per (light before, light after) with the row total of each before."""
    pairs = (_pre_post(spark, data_dir, states).groupBy("pre", "post")
             .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))
    return pairs.withColumn(
        "pre_total", F.sum("customers").over(Window.partitionBy("pre")).cast("bigint"))


def _status_cohort(pre: F.Column, post: F.Column) -> F.Column:
    same = (F.when(post == 3, F.lit("no change green")).when(post == 2, F.lit("no change orange"))
            .when(post == 1, F.lit("no change red")).when(post == 0, F.lit("no change black")))
    return (F.when(pre == X.LIGHT_MISSING, F.lit("no pre data"))
            .when(pre > post, F.lit("worse")).when(pre < post, F.lit("better"))
            .when(pre == post, same))


def status_cohort(spark: SparkSession, data_dir: str, states=STATES) -> DataFrame:
    """Worse, better, no change (by colour) or no prior data, per organisation."""
    return (_pre_post(spark, data_dir, states)
            .select("org_key", "sector", F.col("pre").cast("int"), F.col("post").cast("int"),
                    _status_cohort(F.col("pre"), F.col("post")).alias("status_cohort")))


def status_by_snapshot(spark: SparkSession, data_dir: str, states=STATES) -> DataFrame:
    """Organisations per (snapshot, light id)."""
    return (traffic_light_panel(spark, data_dir, states).groupBy("snapshot_date", "light_id")
            .agg(F.count_distinct("org_key").cast("bigint").alias("customers")))


def cohort_sector_share(spark: SparkSession, data_dir: str, states=STATES) -> DataFrame:
    """Share of each status-change cohort within each sector."""
    counts = (status_cohort(spark, data_dir, states).where(F.col("status_cohort").isNotNull())
              .groupBy("sector", "status_cohort")
              .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))
    return counts.withColumn(
        "share", F.col("customers") / F.sum("customers").over(Window.partitionBy("sector")))


def cohort_measure_distribution(spark: SparkSession, data_dir: str, states=STATES,
                                snapshot: dt.date = X.POST) -> DataFrame:
    """Organisations per value of funds, cashflow clinics and services at
    ``snapshot``, by status-change cohort."""
    keys = ["org_key"]
    orgs = (status_cohort(spark, data_dir, states).where(F.col("status_cohort").isNotNull())
            .select("org_key", "status_cohort"))
    funds = (funds_summary(spark, data_dir, [snapshot]).groupBy("org_key")
             .agg(F.sum("active_funds").alias("funds")))
    clinics = objectives_category(spark, data_dir, [snapshot]).select(
        "org_key", F.col("obj_all").alias("clinics"))
    services = (service_action_wide(spark, data_dir, [snapshot]).groupBy("org_key")
                .agg(F.max("service_total").alias("services")))
    joined = (orgs.join(funds, keys, "left").join(clinics, keys, "left")
              .join(services, keys, "left"))
    measures = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("value"))
        for m in ("funds", "clinics", "services")]))
    long = joined.select("org_key", "status_cohort", measures.alias("_m")).select(
        "_m.measure", "_m.value", "status_cohort", "org_key")
    return (long.groupBy("measure", "value", "status_cohort")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))


def _support_used(spark: SparkSession, data_dir: str, snapshots) -> DataFrame:
    """What each organisation used at each snapshot: ``kind`` (service, other actions,
    clinics, funds, fund amount), ``service_type`` of services, and ``used``."""
    keys = ["org_key", "snapshot_date"]
    other = F.col("service_type").isNull()
    actions = (action_grain(spark, data_dir, snapshots, ACTION_MONTHS).groupBy(*keys, "service_type")
               .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("action_id").alias("actions"))
               .select(*keys, F.when(other, "other actions").otherwise("service").alias("kind"), "service_type",
                       F.when(other, F.col("actions")).otherwise(F.col("pairs")).alias("used")))
    clinics = objectives_category(spark, data_dir, snapshots).select(
        *keys, F.lit("clinics").alias("kind"), F.col("obj_all").alias("used"))
    funds = funds_summary(spark, data_dir, snapshots).groupBy(*keys).agg(
        F.sum("active_funds").alias("funds"), F.sum("amount").alias("fund amount")).unpivot(
        keys, ["funds", "fund amount"], "kind", "used")
    return union_all([actions, clinics, funds])


def status_cohort_changes(spark: SparkSession, data_dir: str, states=STATES) -> DataFrame:
    """Mean use of support at the first and last state per traffic-light change cohort;
    organisations that used none count as zero."""
    first, last = states[0][1], states[-1][1]
    measures = {"services": "service", "other actions": "other actions", "clinics": "clinics", "fund amount": "fund amount"}

    def at(kind, date):
        hit = (F.col("kind") == kind) & (F.col("snapshot_date") == X.d(date))
        return F.coalesce(F.sum(F.when(hit, F.col("used"))), F.lit(0)).cast("double")

    used = _support_used(spark, data_dir, [first, last]).groupBy("org_key").agg(F.array(*[
        F.struct(F.lit(name).alias("measure"), at(kind, first).alias("pre"), at(kind, last).alias("post"))
        for name, kind in measures.items()]).alias("used"))
    none = F.array(*[F.struct(F.lit(name).alias("measure"), F.lit(0.0).alias("pre"), F.lit(0.0).alias("post"))
                     for name in measures])
    orgs = status_cohort(spark, data_dir, states).where(F.col("status_cohort").isNotNull())
    rows = orgs.join(used, "org_key", "left").select("status_cohort", F.inline(F.coalesce("used", none)))
    return rows.groupBy("status_cohort", "measure").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("pre").alias("mean_pre"), F.avg("post").alias("mean_post"),
        F.avg(F.col("post") - F.col("pre")).alias("mean_change"))


def status_cohort_unused_support(spark: SparkSession, data_dir: str, states=STATES, k: int = 5) -> DataFrame:
    """Support that organisations of each traffic-light change cohort did not use at the last
    state: every organisation against the ``k`` services most used in its cohort,
    cashflow clinics, funds and other actions."""
    name = lambda kind, service_type: F.concat_ws(":", kind, service_type)
    used = _support_used(spark, data_dir, [states[-1][1]]).groupBy("org_key").agg(F.map_from_entries(
        F.collect_list(F.struct(name("kind", "service_type"), F.col("used").cast("bigint")))).alias("_used"),
        F.collect_list(F.when(F.col("kind") == "service", F.struct("service_type", "used"))).alias("_services"))
    orgs = materialize(status_cohort(spark, data_dir, states).where(F.col("status_cohort").isNotNull())
                       .select("org_key", "status_cohort").join(used, "org_key", "left"))

    # The ranking sorts one row per service type of a cohort, never its organisations.
    totals = orgs.select("status_cohort", F.inline("_services")).groupBy("status_cohort", "service_type").agg(
        F.sum("used").alias("total"))
    ranked = top_k_per_group(totals, ["status_cohort"], k, [F.desc("total"), F.asc("service_type")], "service_rank")
    services = ranked.groupBy("status_cohort").agg(F.collect_list(F.struct(
        F.lit("service").alias("kind"), "service_type", "service_rank")).alias("_services"))
    others = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("service_type"),
                                F.lit(None).cast("int").alias("service_rank"))
                       for kind in ("clinics", "funds", "other actions")])

    # One row per cohort, of which there are eight at most, so this side is always small.
    grid = orgs.drop("_services").join(F.broadcast(services), "status_cohort", "left").select(
        "status_cohort", "org_key", F.transform(
            F.concat(F.coalesce("_services", F.filter(others, lambda i: F.lit(False))), others),
            lambda i: F.struct(i.kind.alias("kind"), i.service_type.alias("service_type"), i.service_rank.alias("service_rank"),
                               F.coalesce(F.try_element_at("_used", name(i.kind, i.service_type)), F.lit(0)).alias("used"))
        ).alias("_items"))
    unused_items = F.size(F.filter("_items", lambda i: i.used == 0)).alias("unused_items")
    return grid.select("status_cohort", "org_key", unused_items, F.inline("_items")).select(
        "status_cohort", "org_key", "kind", "service_type", "service_rank", "used",
        (F.col("used") == 0).alias("unused"), "unused_items")


def flow_edges_two_step(spark: SparkSession, data_dir: str, states=STATES) -> DataFrame:
    """Edges of light states first->middle and middle->last with organisation counts."""
    panel = traffic_light_panel(spark, data_dir, states)
    (a, _), (b, _), (c, _) = states
    per_org = panel.groupBy("org_key").agg(*[
        F.max(F.when(F.col("state") == s, F.col("traffic_light"))).alias(s) for s in (a, b, c)])

    def node(s):
        return F.concat(F.coalesce(F.col(s), F.lit("undefined")), F.lit(f"_{s}"))

    edges = F.explode(F.array(
        F.struct(node(a).alias("source"), node(b).alias("target")),
        F.struct(node(b).alias("source"), node(c).alias("target"))))
    return (per_org.select(edges.alias("_e")).select("_e.source", "_e.target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).cast("bigint").alias("value")))
