"""Engagement of focus organisations at dated snapshots.

Counts of distinct ids are first reduced to one row per id, which both removes
reloaded duplicates and spreads the one very large organisation over many tasks
(its rows hash by id, not by organisation). They are then counted per date, since
only dates are compared with an organisation's entry date; the counts of all source
tables are stacked and meet the organisation's attributes in one join of a few
rows per key. Snapshot dates and statuses reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlens.functions import exprs as X
from cohortlens.operators.frames import global_row, latest_per_key, pct_rank_average, tasks_for
from cohortlens.operators.reshape import union_all
from cohortlens.session import materialize
from cohortlens.sources.tables import load, load_distinct, load_keyed

STUDY_SNAPSHOTS = (X.PREV, X.POST)
ACTION_MONTHS = 12
OUTCOME_MONTHS = 36
CLINIC_MONTHS = 15
OUTCOME_STAGES = ("Deal", "IGO")
CLINIC_TEXT = "cashflow clinic"
MEASURES = ("actions_all", "service_actions_all", "objectives_all", "active_funds", "outcome_all")


# --------------------------------------------------------------------------- shared inputs

ORG_COLUMNS = ["org_name", "sector", "segment", "prev_segment", "entry_date"]


def org_rows(spark: SparkSession, data_dir: str, snapshots=None,
             columns: list[str] | None = None) -> DataFrame:
    """One organisation row per (org_key, snapshot_date); the latest load wins.

    Only ``columns`` (default: the attributes the analyses use) are carried
    through the de-duplicating shuffle, so long free text is never moved.
    """
    org = load_keyed(spark, data_dir, "organisation")
    if snapshots is not None:
        org = org.where(F.col("snapshot_date").isin(*snapshots))
    keep = ORG_COLUMNS if columns is None else columns
    org = org.select("org_key", "snapshot_date", *[c for c in keep if c != "loaded_at"], "loaded_at")
    picked = latest_per_key(org, ["org_key", "snapshot_date"], ["loaded_at"])
    return picked if columns is not None and "loaded_at" in columns else picked.drop("loaded_at")


def org_entry(spark: SparkSession, data_dir: str, snapshots) -> DataFrame:
    """(org_key, snapshot_date, entry_date) of the organisation at each snapshot."""
    return org_rows(spark, data_dir, snapshots, ["entry_date"])


def latest_snapshot(spark: SparkSession, data_dir: str, table: str = "organisation") -> dt.date:
    """The greatest snapshot date of a table (one scalar; only that column is read)."""
    return load_keyed(spark, data_dir, table).agg(F.max("snapshot_date")).collect()[0][0]


def recent_actions(spark: SparkSession, data_dir: str, snapshots, months: int) -> DataFrame:
    """Live actions at the snapshots whose start or end lies in the look-back."""
    acts = load_keyed(spark, data_dir, "action").where(F.col("snapshot_date").isin(*snapshots))
    return (acts.where(X.is_live_status("status"))
            .where(X.in_lookback("start_date", "end_date", "snapshot_date", months))
            .select("org_key", "snapshot_date", "action_id", "service_type",
                    X.norm_text("status").alias("status"), "start_date"))


def action_grain(spark: SparkSession, data_dir: str, snapshots, months: int) -> DataFrame:
    """One row per (org, snapshot, action, service type, status) of the recent
    actions, with the action's latest start date.

    Rows are dealt by action first, so this aggregate and any coarser one that
    still has the action among its keys run where the rows already are. An action's
    snapshots stay together: they repeat its long keys, so they shrink when compressed.
    More actions go to more tasks, as each holds all of its own in memory.
    """
    tasks = tasks_for(load(spark, data_dir, "action").where(F.col("snapshot_date").isin(*snapshots)))
    return (recent_actions(spark, data_dir, snapshots, months)
            .repartition(tasks, "org_key", "action_id")
            .groupBy("org_key", "snapshot_date", "action_id", "service_type", "status")
            .agg(F.max("start_date").alias("start_max")))


def focus_base(spark: SparkSession, data_dir: str, base_date: dt.date) -> DataFrame:
    """Organisations whose row at ``base_date`` is in the Focus segment,
    with the attributes the panels take from that row."""
    return (org_rows(spark, data_dir, [base_date])
            .where(F.col("segment") == "Focus")
            .select("org_key", "org_name", "sector", "entry_date"))


def active_fund_rows(spark: SparkSession, data_dir: str, snapshots=None) -> DataFrame:
    funds = load_keyed(spark, data_dir, "fund")
    if snapshots is not None:
        funds = funds.where(F.col("snapshot_date").isin(*snapshots))
    return funds.where((F.col("status") == "Active") & F.col("fund_type").startswith("IGF"))


# --------------------------------------------------------------------------- per-topic measures

def actions_by_type_status(spark: SparkSession, data_dir: str, snapshots=STUDY_SNAPSHOTS,
                           months: int = ACTION_MONTHS) -> DataFrame:
    """Distinct recent actions per (org, service type, snapshot, status), overall
    and started after the organisation's entry date at that snapshot."""
    # Only the start date is compared with the entry date, so actions are
    # first counted per start date: an organisation with very many actions
    # reaches the join with one row per (type, status, start date).
    per_date = (action_grain(spark, data_dir, snapshots, months)
                .groupBy("org_key", "snapshot_date", "service_type", "status", "start_max")
                .agg(F.count(F.lit(1)).alias("_n")))
    joined = per_date.join(org_entry(spark, data_dir, snapshots),
                           ["org_key", "snapshot_date"], "left")
    after = F.sum(F.when(F.col("start_max") > F.col("entry_date"), F.col("_n")))
    return (joined.groupBy("org_key", "service_type", "snapshot_date", "status")
            .agg(F.sum("_n").alias("actions_all"), F.coalesce(after, F.lit(0)).alias("actions_aftr"))
            .select("org_key", "service_type", "snapshot_date", "status",
                    F.col("actions_all").cast("bigint"), F.col("actions_aftr").cast("bigint")))


def outcome_dates(spark: SparkSession, data_dir: str, snapshots, months: int = OUTCOME_MONTHS,
                  stages=OUTCOME_STAGES) -> DataFrame:
    """Completed outcomes in the look-back, summed per (org, snapshot, stage, approval date)."""
    since = X.months_before("snapshot_date", months)
    rows = (load_distinct(spark, data_dir, "outcome", snapshots)
            .where((F.col("status") == "Complete") & F.col("stage").isin(*stages))
            .where(F.coalesce(F.col("approval_date") >= since, F.lit(False))
                   | F.coalesce(F.col("created_date") >= since, F.lit(False))))
    return rows.groupBy("org_key", "snapshot_date", "stage", "approval_date").agg(
        F.sum("amount").alias("_amount"), F.sum("outcome_count").alias("_count"),
        F.count(F.lit(1)).alias("_n"))


def outcomes_summary(spark: SparkSession, data_dir: str, snapshots=STUDY_SNAPSHOTS,
                     months: int = OUTCOME_MONTHS, stages=OUTCOME_STAGES) -> DataFrame:
    """Twelve completed-outcome measures per (org, snapshot) over the look-back."""
    # Only the approval date is compared with the entry date, so outcomes reach
    # the join summed per date.
    rows = outcome_dates(spark, data_dir, snapshots, months, stages).join(org_entry(spark, data_dir, snapshots), ["org_key", "snapshot_date"], "left")
    aftr = F.coalesce(F.col("approval_date") > F.col("entry_date"), F.lit(False))

    def stage_count(stage, cond=None):
        c = F.col("stage") == stage
        hits = F.sum(F.when(c if cond is None else c & cond, F.col("_n")))
        return F.coalesce(hits, F.lit(0)).cast("bigint")

    return (rows.groupBy("org_key", "snapshot_date").agg(
        F.sum("_amount").cast("decimal(18,2)").alias("amount_all"),
        F.sum(F.when(aftr, F.col("_amount")).otherwise(F.lit(0))).cast("decimal(18,2)")
        .alias("amount_aftr"),
        F.sum("_count").cast("bigint").alias("outcome_all"),
        F.sum(F.when(aftr, F.col("_count")).otherwise(F.lit(0))).cast("bigint")
        .alias("outcome_aftr"),
        stage_count("Deal").alias("deals_all"), stage_count("Deal", aftr).alias("deals_aftr"),
        stage_count("IGO").alias("igos_all"), stage_count("IGO", aftr).alias("igos_aftr"),
        stage_count("Introduction").alias("intro_all"),
        stage_count("Introduction", aftr).alias("intro_aftr"),
        stage_count("Lead").alias("leads_all"), stage_count("Lead", aftr).alias("leads_aftr")))


def _distinct_funds(spark: SparkSession, data_dir: str, snapshots=None) -> DataFrame:
    """One row per active IGF fund and snapshot, with its kind and amount."""
    return (active_fund_rows(spark, data_dir, snapshots)
            .groupBy("org_key", "snapshot_date", "fund_type", "fund_id")
            .agg(F.max("amount_approved").alias("amount")))


def funds_summary(spark: SparkSession, data_dir: str, snapshots=None) -> DataFrame:
    """Active IGF funds and approved amount per (org, snapshot, fund type)."""
    return (_distinct_funds(spark, data_dir, snapshots)
            .groupBy("org_key", "snapshot_date", "fund_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("active_funds"),
                 F.sum("amount").cast("decimal(18,2)").alias("amount")))


def funds_pivot(spark: SparkSession, data_dir: str, snapshots=None) -> DataFrame:
    """Approved amount per fund kind (text after the first '-') with the
    organisation's total of distinct active funds at the snapshot."""
    funds = _distinct_funds(spark, data_dir, snapshots)
    pos = F.instr("fund_type", "-")
    funds = funds.withColumn("fund_kind", F.when(pos > 0, F.expr("substring(fund_type, instr(fund_type, '-') + 1)")))
    per_kind = (funds.groupBy("org_key", "snapshot_date", "fund_kind")
                .agg(F.sum("amount").cast("decimal(18,2)").alias("amount")))
    totals = (funds.groupBy("org_key", "snapshot_date")
              .agg(F.count_distinct("fund_id").cast("bigint").alias("total_active")))
    return per_kind.join(totals, ["org_key", "snapshot_date"], "left")


def objectives_category(spark: SparkSession, data_dir: str, snapshots=STUDY_SNAPSHOTS,
                        months: int = CLINIC_MONTHS, text: str = CLINIC_TEXT) -> DataFrame:
    """Cashflow-clinic objectives per (org, snapshot) in the look-back, overall
    and created after the organisation's entry date."""
    rows = (load_distinct(spark, data_dir, "objective", snapshots)
            .where(X.collapse_spaces("objective_name").contains(text))
            .where(X.is_live_status("status"))
            .where(F.col("created_on") >= X.months_before("snapshot_date", months)))
    # Summed per creation date first: the entry date is compared with it alone.
    per_date = (rows.groupBy("org_key", "snapshot_date", "created_on")
                .agg(F.sum("objective_count").alias("_count")))
    rows = per_date.join(org_entry(spark, data_dir, snapshots), ["org_key", "snapshot_date"], "left")
    aftr = F.coalesce(F.col("created_on") > F.col("entry_date"), F.lit(False))
    return (rows.groupBy("org_key", "snapshot_date")
            .agg(F.sum("_count").cast("bigint").alias("obj_all"),
                 F.sum(F.when(aftr, F.col("_count")).otherwise(F.lit(0)))
                 .cast("bigint").alias("obj_aftr")))


def status_action_wide(spark: SparkSession, data_dir: str, snapshots=STUDY_SNAPSHOTS,
                       months: int = ACTION_MONTHS) -> DataFrame:
    """Recent actions per (org, snapshot) by status with active and total counts."""
    abts = actions_by_type_status(spark, data_dir, snapshots, months)

    def status_sum(status, col):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col(col))), F.lit(0)).cast("bigint")

    wide = abts.groupBy("org_key", "snapshot_date").agg(
        status_sum("proposed", "actions_all").alias("proposed"),
        status_sum("agreed", "actions_all").alias("agreed"),
        status_sum("complete", "actions_all").alias("complete"),
        status_sum("proposed", "actions_aftr").alias("proposed_aftr"),
        status_sum("agreed", "actions_aftr").alias("agreed_aftr"),
        status_sum("complete", "actions_aftr").alias("complete_aftr"))
    return wide.select(
        "org_key", "snapshot_date", "proposed", "agreed", "complete",
        (F.col("proposed") + F.col("agreed")).alias("active"),
        (F.col("proposed") + F.col("agreed") + F.col("complete")).alias("all_actions"),
        "proposed_aftr", "agreed_aftr", "complete_aftr",
        (F.col("proposed_aftr") + F.col("agreed_aftr")).alias("active_aftr"),
        (F.col("proposed_aftr") + F.col("agreed_aftr") + F.col("complete_aftr")).alias("all_aftr"))


def service_action_wide(spark: SparkSession, data_dir: str, snapshots=STUDY_SNAPSHOTS,
                        months: int = ACTION_MONTHS) -> DataFrame:
    """Recent service actions per (org, snapshot, service type) with the
    organisation's service total at that snapshot."""
    per_type = (action_grain(spark, data_dir, snapshots, months)
                .where(F.col("service_type").isNotNull())
                .groupBy("org_key", "snapshot_date", "service_type")
                .agg(F.count(F.lit(1)).alias("actions")))
    w = Window.partitionBy("org_key", "snapshot_date")
    return per_type.withColumn("service_total", F.sum("actions").over(w).cast("bigint"))


def nonservice_actions(spark: SparkSession, data_dir: str, snapshots=STUDY_SNAPSHOTS,
                       months: int = ACTION_MONTHS) -> DataFrame:
    """Distinct recent actions without a service type per (org, snapshot)."""
    return (recent_actions(spark, data_dir, snapshots, months)
            .where(F.col("service_type").isNull())
            .groupBy("org_key", "snapshot_date")
            .agg(F.count_distinct("action_id").cast("bigint").alias("nonservice_actions")))


# --------------------------------------------------------------------------- panels

#: What a panel can measure; each topic reads one source table.
PANEL_TOPICS = ("actions", "objectives", "funds")
FEATURE_TOPICS = (*PANEL_TOPICS, "outcomes")


def _action_dates(spark: SparkSession, data_dir: str, snapshots, months: int) -> DataFrame:
    """Recent actions counted per (org, snapshot, start date, start date as a service)."""
    is_service = F.col("service_type").isNotNull()
    per_action = (action_grain(spark, data_dir, snapshots, months)
                  .groupBy("org_key", "snapshot_date", "action_id")
                  .agg(F.max("start_max").alias("started"),
                       F.max(F.when(is_service, F.col("start_max"))).alias("service_started"),
                       F.max(is_service).alias("is_service"),
                       # (service type, status) pairs of the action, counted so that
                       # the totals by status and of services sum them exactly.
                       F.count_if(F.col("status").isin("proposed", "agreed")).alias("_active"),
                       F.count_if(F.col("status") == "complete").alias("_complete"),
                       F.count_if(is_service).alias("_services")))
    return per_action.groupBy("org_key", "snapshot_date", "started", "service_started").agg(
        F.count(F.lit(1)).alias("n_actions"), F.count_if("is_service").alias("n_service_actions"),
        F.sum("_active").alias("n_active"), F.sum("_complete").alias("n_complete"),
        F.sum("_services").alias("n_services"))


def _dated_measures(spark: SparkSession, data_dir: str, snapshots, months: int, topics) -> DataFrame:
    """The topics' counts stacked, each per organisation, snapshot and the dates that an
    entry date can be compared with.

    An organisation with a tenth of all actions leaves here with a row per date,
    so the join by organisation that follows has no hot key.
    """
    def objectives():
        return (load_distinct(spark, data_dir, "objective", snapshots).where(X.is_live_status("status"))
                .groupBy("org_key", "snapshot_date", F.col("created_on").alias("created"))
                .agg(F.sum("objective_count").alias("n_objectives")))

    def funds():
        return _distinct_funds(spark, data_dir, snapshots).groupBy("org_key", "snapshot_date").agg(
            F.count_distinct("fund_id").alias("n_funds"), F.sum("amount").alias("funds_sum"))

    def outcomes():
        return outcome_dates(spark, data_dir, snapshots).select(
            "org_key", "snapshot_date", F.col("_count").alias("n_outcomes"), F.col("_amount").alias("outcomes_sum"),
            F.when(F.col("stage") == "Deal", F.col("_n")).otherwise(0).alias("n_deals"))

    read = {"actions": lambda: _action_dates(spark, data_dir, snapshots, months),
            "objectives": objectives, "funds": funds, "outcomes": outcomes}
    return union_all([read[topic]() for topic in topics])


def _measure_columns(topics) -> list[Column]:
    """Aggregates of the stacked counts per organisation and snapshot; null where a
    topic has no rows."""
    def after(date, count):
        counted = F.when(F.col(date) > F.col("entry_date"), F.col(count)).otherwise(F.lit(0))
        return F.sum(F.when(F.col(count).isNotNull(), counted))

    columns = {
        "actions": {
            "actions_all": F.sum("n_actions"), "actions_aftr": after("started", "n_actions"),
            "service_actions_all": F.sum("n_service_actions"),
            "service_actions_aftr": after("service_started", "n_service_actions"),
            "active": F.sum("n_active"), "complete": F.sum("n_complete"), "service_total": F.sum("n_services")},
        "objectives": {"objectives_all": F.sum("n_objectives"), "objectives_aftr": after("created", "n_objectives")},
        "funds": {"active_funds": F.sum("n_funds"), "fund_amount": F.sum("funds_sum").cast("decimal(18,2)")},
        "outcomes": {"outcome_all": F.sum("n_outcomes"), "deals_all": F.sum("n_deals"),
                     "amount_all": F.sum("outcomes_sum").cast("decimal(18,2)")}}
    return [column.alias(name) for topic in topics for name, column in columns[topic].items()]


def measured(spark: SparkSession, data_dir: str, rows: DataFrame, snapshots, topics=PANEL_TOPICS,
             months: int = ACTION_MONTHS) -> DataFrame:
    """``rows``, one per (org_key, snapshot_date) with an entry_date, and the topics' measures."""
    dated = _dated_measures(spark, data_dir, snapshots, months, topics)
    return (rows.join(dated, ["org_key", "snapshot_date"], "left").groupBy(*rows.columns)
            .agg(*_measure_columns(topics)))


def focus_rows(spark: SparkSession, data_dir: str, snapshots, base_date: dt.date) -> DataFrame:
    """Rows at the snapshots of organisations in Focus at ``base_date``, with that
    date's name, sector and entry date and the number of the snapshots they are at.
    Reads the organisation table once."""
    org = org_rows(spark, data_dir, sorted({*snapshots, base_date}), ["org_name", "sector", "segment", "entry_date"])
    at_base = (F.col("snapshot_date") == X.d(base_date)) & (F.col("segment") == "Focus")
    wanted = F.col("snapshot_date").isin(*snapshots)
    own = Window.partitionBy("org_key")
    return (org.select("org_key", "snapshot_date", "segment",
                       F.max(F.when(at_base, F.struct("org_name", "sector", "entry_date"))).over(own).alias("_base"),
                       F.count_if(wanted).over(own).cast("int").alias("snapshot_count"))
            .where(F.col("_base").isNotNull() & wanted)
            .select("org_key", "snapshot_date", "_base.org_name", "_base.sector", "segment", "_base.entry_date",
                    "snapshot_count"))


PANEL_COLUMNS = ["org_key", "snapshot_date", "org_name", "sector", "segment", "entry_date",
                 "is_new", "cohort", "actions_all", "actions_aftr", "service_actions_all",
                 "service_actions_aftr", "objectives_all", "objectives_aftr", "active_funds"]


def _finish_panel(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    return panel.withColumns({"is_new": X.is_new("entry_date", cutoff), "cohort": X.cohort("entry_date")}).select(
        *PANEL_COLUMNS)


def engagement_panel(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                     post: dt.date = X.POST, cutoff: dt.date = X.FOCUS_CUTOFF,
                     months: int = ACTION_MONTHS) -> DataFrame:
    """Per focus organisation (Focus at ``post``) and each of ``prev``/``post``
    where it has a row: recent actions, service actions, objectives and active
    funds, overall and after segment entry. Missing measures stay null."""
    snapshots = sorted({prev, post})
    rows = focus_rows(spark, data_dir, snapshots, post)
    return _finish_panel(measured(spark, data_dir, rows, snapshots, months=months), cutoff)


def panel_each_date(spark: SparkSession, data_dir: str, snapshots,
                    cutoff: dt.date = X.FOCUS_CUTOFF, months: int = ACTION_MONTHS) -> DataFrame:
    """The single-date engagement panel of every snapshot in ``snapshots``:
    each date's base is the organisations in Focus at that date, with that
    row's attributes, as if the panel were built for that date alone."""
    snapshots = list(snapshots)
    rows = (org_rows(spark, data_dir, snapshots, ["org_name", "sector", "segment", "entry_date"])
            .where(F.col("segment") == "Focus"))
    return _finish_panel(measured(spark, data_dir, rows, snapshots, months=months), cutoff)


def engagement_current(spark: SparkSession, data_dir: str, cutoff: dt.date = X.FOCUS_CUTOFF,
                       snapshot: dt.date | None = None) -> DataFrame:
    """Current-state summary per focus organisation at the latest snapshot:
    actions, service actions and objectives since the cutoff, active funds,
    completed deals and investment outcomes approved since the cutoff."""
    s = snapshot or latest_snapshot(spark, data_dir)
    base = focus_base(spark, data_dir, s)
    since = X.d(cutoff)
    acts = (load_keyed(spark, data_dir, "action").where(F.col("snapshot_date") == X.d(s))
            .where(X.is_live_status("status")).where(F.col("start_date") >= since)
            .groupBy("org_key", "action_id")
            .agg(F.max(F.col("service_type").isNotNull()).alias("is_service"))
            .groupBy("org_key").agg(
                F.count(F.lit(1)).alias("actions_since"),
                F.count(F.when(F.col("is_service"), 1)).alias("service_actions_since")))
    objs = (load_distinct(spark, data_dir, "objective", [s])
            .where(X.is_live_status("status")).where(F.col("created_on") >= since)
            .groupBy("org_key").agg(F.sum("objective_count").alias("objectives_since")))
    funds = (active_fund_rows(spark, data_dir, [s])
             .groupBy("org_key").agg(F.count_distinct("fund_id").alias("active_funds")))
    outs = (load_distinct(spark, data_dir, "outcome", [s])
            .where((F.col("status") == "Complete") & F.col("stage").isin("Deal", "IGO")
                   & (F.col("approval_date") >= since))
            .groupBy("org_key", "outcome_id", "stage").agg(F.sum("amount").alias("amount"))
            .groupBy("org_key").agg(
                F.count(F.when(F.col("stage") == "Deal", 1)).alias("deals"),
                F.count(F.when(F.col("stage") == "IGO", 1)).alias("igos"),
                F.sum(F.when(F.col("stage") == "Deal", F.col("amount"))).alias("deal_amount")))
    out = (base.join(acts, "org_key", "left").join(objs, "org_key", "left")
           .join(funds, "org_key", "left").join(outs, "org_key", "left"))

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "org_key", "org_name", "sector", "entry_date",
        X.is_new("entry_date", cutoff).alias("is_new"), X.cohort("entry_date").alias("cohort"),
        zero("actions_since"), zero("service_actions_since"), zero("objectives_since"),
        zero("active_funds"), zero("deals"), zero("igos"),
        F.col("deal_amount").cast("decimal(18,2)").alias("deal_amount"))


# --------------------------------------------------------------------------- feature table

def feature_rows(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                 post: dt.date = X.POST) -> DataFrame:
    """Panel rows with status, service, outcome and fund measures; nulls as 0.

    Keeps org_name and entry_date (from the post row) for the before/after
    tables built on it.
    """
    snaps = sorted({prev, post})
    panel = measured(spark, data_dir, focus_rows(spark, data_dir, snaps, post), snaps, FEATURE_TOPICS)
    counts = ["actions_all", "actions_aftr", "service_actions_all", "service_actions_aftr",
              "objectives_all", "objectives_aftr", "active_funds", "active", "complete",
              "service_total", "outcome_all", "deals_all"]
    return panel.select(
        "org_key", "snapshot_date", "org_name", "sector", "segment", "entry_date",
        X.is_new("entry_date").alias("is_new"), X.cohort("entry_date").alias("cohort"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c)
          for c in ("amount_all", "fund_amount")], "snapshot_count")


FEATURE_COLUMNS = ["org_key", "snapshot_date", "sector", "cohort", "actions_all", "actions_aftr",
                   "service_actions_all", "objectives_all", "active_funds", "active", "complete",
                   "service_total", "outcome_all", "deals_all", "amount_all", "fund_amount",
                   "snapshot_count"]


def snapshot_feature_table(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                           post: dt.date = X.POST) -> DataFrame:
    """One feature row per focus organisation and snapshot, nulls as zero,
    with the number of snapshots the organisation is present at."""
    return feature_rows(spark, data_dir, prev, post).select(*FEATURE_COLUMNS)


def action_pairs(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                 post: dt.date = X.POST) -> DataFrame:
    """One row per organisation present at both snapshots: its recent actions at each
    and the percentile rank of those at ``prev``. Only actions and organisations are read."""
    snaps = sorted({prev, post})
    rows = focus_rows(spark, data_dir, snaps, post).where(F.col("snapshot_count") == 2)
    counted = measured(spark, data_dir, rows, snaps, ["actions"])

    def at(date):
        return F.max(F.when(F.col("snapshot_date") == X.d(date), F.coalesce("actions_all", F.lit(0))))

    wide = counted.groupBy("org_key").agg(at(prev).alias("a_prev"), at(post).alias("a_aftr"))
    return pct_rank_average(wide, "a_prev", "pct_rank")


def _cluster_wide(spark: SparkSession, data_dir: str, prev: dt.date, post: dt.date,
                  cuts=X.CLUSTER_CUTS) -> DataFrame:
    """``action_pairs`` with cluster and label at each snapshot and the change code."""
    wide = action_pairs(spark, data_dir, prev, post)
    # One projection for every derived column (each withColumn would analyse
    # the whole plan again).
    c_prev, c_aftr = X.bucket("a_prev", cuts), X.bucket("a_aftr", cuts)
    l_prev, l_aftr = X.label_of(c_prev), X.label_of(c_aftr)
    return wide.select(
        "org_key", "a_prev", "a_aftr", "pct_rank", c_prev.alias("c_prev"), c_aftr.alias("c_aftr"),
        l_prev.alias("cluster_prev"), l_aftr.alias("cluster_aftr"),
        F.concat(F.substring(l_prev, 1, 1), F.substring(l_aftr, 1, 1)).alias("change_code"))


def intensity_clusters(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                       post: dt.date = X.POST, cuts=X.CLUSTER_CUTS) -> DataFrame:
    """Low/Medium/High cluster per snapshot for organisations present at both,
    the average-tie percentile rank at ``prev`` and a two-letter change code."""
    wide = _cluster_wide(spark, data_dir, prev, post, cuts)
    sides = F.explode(F.array(
        F.struct(X.d(prev).alias("snapshot_date"), F.col("a_prev").alias("actions_all"),
                 F.col("pct_rank"), F.col("c_prev").alias("cluster"),
                 F.col("cluster_prev").alias("cluster_label")),
        F.struct(X.d(post).alias("snapshot_date"), F.col("a_aftr").alias("actions_all"),
                 F.lit(None).cast("double").alias("pct_rank"), F.col("c_aftr").alias("cluster"),
                 F.col("cluster_aftr").alias("cluster_label"))))
    return (wide.select("org_key", "change_code", sides.alias("_s"))
            .select("org_key", "_s.snapshot_date", "_s.actions_all", "_s.pct_rank",
                    F.col("_s.cluster").cast("int").alias("cluster"), "_s.cluster_label",
                    "change_code"))


def cluster_thresholds_by_quantile(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV, post: dt.date = X.POST,
                                   low: float = 34, high: float = 67) -> DataFrame:
    """Engagement clusters whose cuts come from the data: the least numbers of recent actions
    at ``prev`` whose percentile ranks reach ``low`` and ``high``.

    The cuts hold for both snapshots and stand on every row. Without a number that ranks
    high enough there is no upper cut, and no organisation is High.
    """
    wide = materialize(action_pairs(spark, data_dir, prev, post))
    cuts = global_row(wide, *[F.min(F.when(F.col("pct_rank") >= rank, F.col("a_prev"))).alias(name)
                              for name, rank in (("low_cut", low), ("high_cut", high))])
    low_cut, high_cut = (F.lit(cuts[name]).cast("bigint") for name in ("low_cut", "high_cut"))

    def cluster(actions):
        return (F.when(F.col(actions) < low_cut, 0).when(high_cut.isNull() | (F.col(actions) < high_cut), 1)
                .otherwise(2))

    sides = F.explode(F.array(*[F.struct(X.d(date).alias("snapshot_date"), F.col(a).alias("actions_all"),
                                         cluster(a).alias("cluster"))
                                for date, a in ((prev, "a_prev"), (post, "a_aftr"))]))
    code = F.concat(*[F.substring(X.label_of(cluster(a)), 1, 1) for a in ("a_prev", "a_aftr")])
    return wide.select("org_key", code.alias("change_code"), sides.alias("_s")).select(
        "org_key", "_s.snapshot_date", "_s.actions_all", low_cut.alias("low_cut"), high_cut.alias("high_cut"),
        "_s.cluster", X.label_of(F.col("_s.cluster")).alias("cluster_label"), "change_code")


def before_after_wide(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                      post: dt.date = X.POST) -> DataFrame:
    """One row per organisation present at both snapshots: each measure before
    and after, outcome growth percent and growth cohort."""
    rows = feature_rows(spark, data_dir, prev, post).where(F.col("snapshot_count") == 2)
    is_prev = F.col("snapshot_date") == X.d(prev)
    is_post = F.col("snapshot_date") == X.d(post)
    aggs = [F.max(F.when(is_post, F.col(c))).alias(c)
            for c in ("org_name", "sector", "entry_date", "cohort")]
    aggs.append(F.max(F.when(is_prev, F.col("cluster_label_prev"))).alias("_lp"))
    aggs.append(F.max(F.when(is_post, F.col("cluster_label_prev"))).alias("_la"))
    for m in MEASURES:
        aggs.append(F.max(F.when(is_prev, F.col(m))).alias(f"{m}_prev"))
        aggs.append(F.max(F.when(is_post, F.col(m))).alias(f"{m}_aftr"))
    rows = rows.withColumn("cluster_label_prev", X.label_of(X.bucket("actions_all")))
    wide = rows.groupBy("org_key").agg(*aggs)
    wide = wide.withColumn("change_code", F.concat(F.substring("_lp", 1, 1), F.substring("_la", 1, 1)))
    wide = wide.withColumn("growth_pct", X.growth_pct("outcome_all_prev", "outcome_all_aftr"))
    return wide.select(
        "org_key", "org_name", "sector", "entry_date", "cohort", "change_code",
        *[f"{m}_{s}" for m in MEASURES for s in ("prev", "aftr")],
        "growth_pct", X.growth_cohort("growth_pct").alias("growth_cohort"))


def cluster_pairs(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                  post: dt.date = X.POST) -> DataFrame:
    """Per organisation of the clusters: (cluster, label) at prev and at post."""
    return _cluster_wide(spark, data_dir, prev, post).select(
        "org_key", "c_prev", "c_aftr", "cluster_prev", "cluster_aftr", "change_code")


def cluster_transition(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                       post: dt.date = X.POST) -> DataFrame:
    """How many organisations moved from each cluster at prev to each at post."""
    return (cluster_pairs(spark, data_dir, prev, post)
            .groupBy("cluster_prev", "cluster_aftr")
            .agg(F.count_distinct("org_key").cast("bigint").alias("customers")))


def cluster_change_counts(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                          post: dt.date = X.POST) -> DataFrame:
    """Organisations per (snapshot, cluster) and the change from the earlier snapshot."""
    counts = (intensity_clusters(spark, data_dir, prev, post)
              .groupBy("snapshot_date", "cluster_label")
              .agg(F.count_distinct("org_key").cast("bigint").alias("customers")))
    w = Window.partitionBy("cluster_label").orderBy("snapshot_date")
    earlier = F.lag("customers").over(w)
    lag_date = F.lag("snapshot_date").over(w)
    return counts.select(
        "snapshot_date", "cluster_label", "customers",
        F.when(lag_date == X.d(prev), F.col("customers") - earlier).cast("bigint").alias("change"))


def cohort_action_summary(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                          post: dt.date = X.POST) -> DataFrame:
    """Action, service and objective totals per (entry cohort, snapshot) with
    percent change from the earlier snapshot."""
    sums = (snapshot_feature_table(spark, data_dir, prev, post)
            .groupBy("cohort", "snapshot_date")
            .agg(F.sum("actions_all").cast("bigint").alias("actions"),
                 F.sum("service_actions_all").cast("bigint").alias("services"),
                 F.sum("objectives_all").cast("bigint").alias("objectives")))
    w = Window.partitionBy("cohort").orderBy("snapshot_date")

    def pct(c):
        before = F.lag(c).over(w)
        return F.when(before != 0, F.col(c) / before - 1.0).alias(f"{c}_pct")

    return sums.select("cohort", "snapshot_date", "actions", "services", "objectives",
                       pct("actions"), pct("services"), pct("objectives"))


def group_change_means(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                       post: dt.date = X.POST) -> DataFrame:
    """Mean before-to-after change of each measure and organisation count per
    sector, growth cohort and entry cohort, computed in one pass."""
    wide = before_after_wide(spark, data_dir, prev, post)
    diffs = [(F.col(f"{m}_aftr") - F.col(f"{m}_prev")).alias(f"d_{m}") for m in MEASURES]
    groupings = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group"))
        for g in ("sector", "growth_cohort", "cohort")]))
    long = wide.select("org_key", *diffs, groupings.alias("_g")).select(
        "org_key", "_g.grouping", "_g.group", *[f"d_{m}" for m in MEASURES])
    return (long.where(F.col("group").isNotNull()).groupBy("grouping", "group")
            .agg(F.count(F.lit(1)).cast("bigint").alias("cust_count"),
                 *[F.avg(f"d_{m}").alias(f"mean_{m}") for m in MEASURES]))


def _both_snapshot_orgs(spark, data_dir, prev, post) -> DataFrame:
    return (focus_rows(spark, data_dir, sorted({prev, post}), post)
            .where((F.col("snapshot_count") == 2) & (F.col("snapshot_date") == X.d(post))).select("org_key"))


def service_usage_change(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                         post: dt.date = X.POST) -> DataFrame:
    """Total actions per service type at both snapshots for organisations
    present at both, with difference and growth percent."""
    svc = (service_action_wide(spark, data_dir, sorted({prev, post}))
           .join(_both_snapshot_orgs(spark, data_dir, prev, post), "org_key", "left_semi"))
    per_type = svc.groupBy("service_type").agg(
        F.coalesce(F.sum(F.when(F.col("snapshot_date") == X.d(prev), F.col("actions"))), F.lit(0))
        .cast("bigint").alias("prev"),
        F.coalesce(F.sum(F.when(F.col("snapshot_date") == X.d(post), F.col("actions"))), F.lit(0))
        .cast("bigint").alias("aftr"))
    return per_type.select("service_type", "prev", "aftr",
                           (F.col("aftr") - F.col("prev")).alias("diff"),
                           X.growth_pct("prev", "aftr").alias("diff_pct"))


def top_services_usage(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                       post: dt.date = X.POST, k: int = 5) -> DataFrame:
    """The ``k`` most used service types at ``post`` within each growth cohort,
    with how many of the cohort's organisations did not use each."""
    orgs = (before_after_wide(spark, data_dir, prev, post)
            .where(F.col("growth_cohort").isNotNull()).select("org_key", "growth_cohort"))
    sizes = orgs.groupBy("growth_cohort").agg(F.count(F.lit(1)).alias("_orgs"))
    svc = (service_action_wide(spark, data_dir, sorted({prev, post}))
           .where(F.col("snapshot_date") == X.d(post)).join(orgs, "org_key"))
    per_type = svc.groupBy("growth_cohort", "service_type").agg(
        F.sum("actions").cast("bigint").alias("total"),
        F.count_distinct(F.when(F.col("actions") > 0, F.col("org_key"))).alias("_users"))
    w = Window.partitionBy("growth_cohort").orderBy(F.desc("total"), F.asc("service_type"))
    ranked = per_type.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(sizes, "growth_cohort")
            .select("growth_cohort", F.col("rank").cast("int"), "service_type", "total",
                    (F.col("_orgs") - F.col("_users")).cast("bigint").alias("unused")))


#: Service types that one slot of ``service_long`` holds on average.
TYPES_PER_SLOT = 1000


def service_long(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                 post: dt.date = X.POST) -> DataFrame:
    """Actions per (org, snapshot, service type) for every feature row and every
    service type seen, zeros included."""
    svc = materialize(service_action_wide(spark, data_dir, sorted({prev, post})))
    # Types are dealt over slots and every feature row visits each slot, so the
    # list of types stays a table however long it grows.
    types = materialize(svc.where(F.col("service_type").isNotNull()).select("service_type").distinct())
    slots = types.count() // TYPES_PER_SLOT + 1
    types = types.withColumn("_slot", F.pmod(F.hash("service_type"), F.lit(slots)))
    rows = snapshot_feature_table(spark, data_dir, prev, post).select(
        "org_key", "snapshot_date", "cohort", "sector")
    spread = rows.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))).join(types, "_slot")
    counts = svc.select("org_key", "snapshot_date", "service_type", "actions")
    return (spread.join(counts, ["org_key", "snapshot_date", "service_type"], "left")
            .select("org_key", "snapshot_date", "cohort", "sector", "service_type",
                    F.coalesce("actions", F.lit(0)).cast("bigint").alias("svc_action_count")))


def column_totals(spark: SparkSession, data_dir: str, snapshots=STUDY_SNAPSHOTS) -> DataFrame:
    """Sum of actions per (snapshot, service type) plus an 'all' row per snapshot."""
    svc = service_action_wide(spark, data_dir, snapshots)
    rolled = (svc.rollup("snapshot_date", "service_type")
              .agg(F.sum("actions").cast("bigint").alias("total"),
                   F.grouping("snapshot_date").alias("_gs"), F.grouping("service_type").alias("_gt")))
    return (rolled.where(F.col("_gs") == 0)
            .select("snapshot_date",
                    F.when(F.col("_gt") == 1, F.lit("all")).otherwise(F.col("service_type"))
                    .alias("service_type"), "total"))


def share_zero(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
               post: dt.date = X.POST) -> DataFrame:
    """Percent of organisations with zero actions per (cohort, snapshot)."""
    return (snapshot_feature_table(spark, data_dir, prev, post)
            .groupBy("cohort", "snapshot_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 (F.avg(F.when(F.col("actions_all") == 0, 100.0).otherwise(0.0))).alias("pct_zero"),
                 (F.avg(F.when(F.col("service_actions_all") == 0, 100.0).otherwise(0.0)))
                 .alias("pct_zero_service")))


def flow_edges_colored(spark: SparkSession, data_dir: str, prev: dt.date = X.PREV,
                       post: dt.date = X.POST) -> DataFrame:
    """Flow edges between clusters before and after with node ids (before 0..2,
    after 3..5) and an up/down/same colour."""
    pairs = cluster_pairs(spark, data_dir, prev, post)
    edges = (pairs.groupBy("c_prev", "c_aftr", "cluster_prev", "cluster_aftr")
             .agg(F.count(F.lit(1)).cast("bigint").alias("value")))
    n = len(X.CLUSTER_LABELS)
    return edges.select(
        F.col("c_prev").cast("int").alias("source_id"),
        (F.col("c_aftr") + n).cast("int").alias("target_id"),
        F.col("cluster_prev").alias("source"), F.col("cluster_aftr").alias("target"), "value",
        F.when(F.col("c_aftr") > F.col("c_prev"), F.lit("up"))
        .when(F.col("c_aftr") < F.col("c_prev"), F.lit("down")).otherwise(F.lit("same"))
        .alias("colour"))
