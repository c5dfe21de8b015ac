"""The contact list for the next survey.

Three tables make up the list: the contacts, the target markets of each
organisation ranked by actions, and the members of the customer groups it leads.

The contacts: one row per invited contact of an organisation at the latest snapshot, with
the organisation's stratified survey wave, its counts of target markets,
live actions and live objectives at that snapshot, and the contact's rank
among the organisation's contacts (most invitations first). Per-organisation
counts are aggregated before they are joined; the contact ranking numbers
the contacts of each organisation without sorting one organisation in a
single task (see ``positions_within``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import exprs as X
from cohortlens.operators.frames import positions_within
from cohortlens.plans.engagement import latest_snapshot, org_rows
from cohortlens.plans.markets import target_markets_at
from cohortlens.plans.segment import stratified_wave_split
from cohortlens.plans.survey import invites
from cohortlens.sources.tables import load, load_distinct, load_keyed


def survey_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts to survey next, with their organisation's wave and engagement counts."""
    s = latest_snapshot(spark, data_dir)
    orgs = (org_rows(spark, data_dir, [s])
            .select("org_key", X.trimmed("org_name").alias("org_name"), "sector", "segment"))
    waves = stratified_wave_split(spark, data_dir).select("org_key", "survey_wave")
    markets = (load_keyed(spark, data_dir, "customer_market")
               .where((F.col("snapshot_date") == X.d(s)) & (F.col("target_flag") == "Target Market"))
               .groupBy("org_key")
               .agg(F.count_distinct(X.trimmed("market")).cast("bigint").alias("target_markets")))
    actions = (load_keyed(spark, data_dir, "action").where(F.col("snapshot_date") == X.d(s))
               .where(X.is_live_status("status")).groupBy("org_key")
               .agg(F.count_distinct("action_id").cast("bigint").alias("live_actions")))
    objectives = (load_distinct(spark, data_dir, "objective", [s])
                  .where(X.is_live_status("status")).groupBy("org_key")
                  .agg(F.sum("objective_count").cast("bigint").alias("live_objectives")))
    contacts = (invites(spark, data_dir).groupBy("org_key", "contact_key")
                .agg(F.count(F.lit(1)).alias("invitations"),
                     F.max_by(F.struct("contact_name", "email", "contact_type"),
                              F.struct("fiscal_year", "wave", "invite_id")).alias("_c")))
    ranked = positions_within(contacts, ["org_key"], [F.desc("invitations"), "contact_key"], "contact_rank")
    out = (ranked.join(orgs, "org_key").join(waves, "org_key", "left")
           .join(markets, "org_key", "left").join(actions, "org_key", "left")
           .join(objectives, "org_key", "left"))

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "org_key", "org_name", "sector", "segment", "survey_wave", "contact_key",
        F.col("_c.contact_name").alias("contact_name"), F.col("_c.email").alias("email"),
        F.col("_c.contact_type").alias("contact_type"),
        F.col("invitations").cast("bigint").alias("invitations"),
        F.col("contact_rank").cast("int").alias("contact_rank"),
        zero("target_markets"), zero("live_actions"), zero("live_objectives"))


#: Actions that ended after this date count towards a market's rank.
ACTIONS_SINCE = dt.date(2019, 7, 1)


def _listed(spark: SparkSession, data_dir: str, snapshot: dt.date) -> DataFrame:
    """Focus organisations at the snapshot, whose contacts the next survey asks."""
    return (org_rows(spark, data_dir, [snapshot], ["org_name", "sector", "segment"])
            .where(F.col("segment") == "Focus")
            .select("org_key", X.trimmed("org_name").alias("org_name"), "sector"))


def contact_list_market_ranking(spark: SparkSession, data_dir: str,
                                since: dt.date = ACTIONS_SINCE) -> DataFrame:
    """Target markets of every listed organisation, the market with most actions first.

    An action counts if it ended after ``since`` and isn't withdrawn. Markets without
    actions come last; an organisation without target markets keeps one row.
    """
    s = latest_snapshot(spark, data_dir)
    targets = target_markets_at(spark, data_dir, s)
    totals = targets.groupBy("org_key").agg(F.count(F.lit(1)).alias("target_markets"))
    region = load(spark, data_dir, "market").select(X.trimmed("market").alias("market"), "region")
    actions = (load_keyed(spark, data_dir, "action")
               .where((F.col("snapshot_date") == X.d(s)) & (F.col("end_date") > X.d(since))
                      & (X.norm_text("status") != "withdrawn"))
               .groupBy("org_key", X.trimmed("market").alias("market"))
               .agg(F.count_distinct("action_id").alias("actions")))
    rows = (_listed(spark, data_dir, s).join(targets, "org_key", "left").join(totals, "org_key", "left")
            .join(region, "market", "left").join(actions, ["org_key", "market"], "left"))
    ranked = positions_within(rows, ["org_key"], [F.desc_nulls_last("actions"), "market"], "action_rank")
    return ranked.select("org_key", "org_name", "market", "region", "market_stage", "tm_start", "target_markets",
                         "actions", F.col("action_rank").cast("int").alias("action_rank"))


def contact_list_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members of the active customer groups that each listed organisation leads.

    Copies and members who left and joined again count once; an organisation without
    members keeps one row.
    """
    members = (load(spark, data_dir, "customer_group")
               .where((X.norm_text("group_status") == "active") & (X.norm_text("member_status") == "coalition member"))
               .select(F.upper("primary_org_key").alias("org_key"), "group_key",
                       X.trimmed("group_name").alias("group_name"), X.trimmed("member_name").alias("member_name"))
               .distinct())
    return (_listed(spark, data_dir, latest_snapshot(spark, data_dir)).join(members, "org_key", "left")
            .select("org_key", "org_name", "sector", "group_key", "group_name", "member_name"))


def group_member_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The organisation behind each group member, found by any name it ever bore (ignoring case
    and white space), with its latest segment and sector.

    Names are counted before members meet them, so a name that many organisations share
    stays one row, and such a member is ambiguous.
    """
    orgs = load_keyed(spark, data_dir, "organisation")
    name = X.collapse_spaces
    named = orgs.select(name("org_name").alias("_name"), "org_key").groupBy("_name").agg(
        F.count_distinct("org_key").alias("candidates"), F.min("org_key").alias("member_key"))
    latest = orgs.groupBy(F.col("org_key").alias("member_key")).agg(
        F.max_by(F.struct("segment", "sector"), F.struct("snapshot_date", "loaded_at")).alias("_latest"))
    members = contact_list_group_members(spark, data_dir).where(F.col("member_name").isNotNull())
    found = (members.withColumn("_name", name("member_name")).join(named, "_name", "left")
             .withColumn("member_key", F.when(F.col("candidates") == 1, F.col("member_key")))
             .join(latest, "member_key", "left"))
    return found.select(
        "org_key", "group_key", "group_name", "member_name", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates").isNull(), "none").when(F.col("candidates") == 1, "unique").otherwise("ambiguous").alias("match"),
        "member_key", F.col("_latest.segment").alias("member_segment"), F.col("_latest.sector").alias("member_sector"))
