"""Loaders that turn raw extracts into clean, keyed tables.

Each loader reads with the declared schema, normalises keys and text,
routes rows with missing keys to a quarantine folder, keeps one row per key
(exact copies once, otherwise the latest ``loaded_at``) and writes the result.
Snapshot tables are stored partitioned by snapshot_date: loading some snapshots again
replaces exactly those parts of the table and of its quarantine in one commit, and
a stopped load leaves both as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import exprs as X
from cohortlens.operators.frames import latest_per_key
from cohortlens.plans.survey import (INVITE_COLUMNS, RESPONSE_COLUMNS, dedupe_invites,
                                    parse_responses)
from cohortlens.session import shared_dir
from cohortlens.sources.parts import read_parts, replace_parts
from cohortlens.sources.tables import SCHEMAS, load


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or shared_dir(spark, job)).rstrip("/")


def _load_snapshot(spark: SparkSession, data_dir: str, table: str, out: str,
                   clean: list[Column], keys: list[str], required: list[str],
                   snapshots: list[dt.date] | None) -> DataFrame:
    raw = load(spark, data_dir, table)
    if snapshots is not None:
        raw = raw.where(F.col("snapshot_date").isin(*snapshots))
    valid = F.lit(True)
    for c in required:
        valid = valid & F.col(c).isNotNull()
    rows = raw.select(*clean, valid.alias("_valid"))
    good = rows.where("_valid").drop("_valid")
    # One aggregate per key: exact copies collapse into one row and, of rows
    # that differ, the latest load wins (ties broken by the row's values).
    picked = latest_per_key(good, keys, ["loaded_at"]).select(*good.columns)
    parts = None if snapshots is None else [f"snapshot_date={date}" for date in snapshots]
    replace_parts(spark, out, {"table": picked, "quarantine": rows.where(~F.col("_valid")).drop("_valid")},
                  ["snapshot_date"], parts)
    return read_parts(spark, out, "table", picked.schema)


def org_snapshot_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      snapshots: list[dt.date] | None = None) -> DataFrame:
    """Clean organisation table, one row per (org_key, snapshot_date)."""
    out = _out(spark, out_dir, "org_snapshot_load")
    clean = [F.upper("org_key").alias("org_key"), "snapshot_date",
             X.trimmed("org_name").alias("org_name"), "sector", "segment", "prev_segment",
             "entry_date", "age_months", "manager", "traffic_light",
             X.scrub_newlines("covid_update").alias("covid_update"), "loaded_at"]
    return _load_snapshot(spark, data_dir, "organisation", out, clean,
                          ["org_key", "snapshot_date"], ["org_key", "snapshot_date"], snapshots)


def action_snapshot_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         snapshots: list[dt.date] | None = None) -> DataFrame:
    """Clean action table, one row per (action_id, snapshot_date), with a
    case-folded status so spellings agree."""
    out = _out(spark, out_dir, "action_snapshot_load")
    clean = ["action_id", "snapshot_date", F.upper("org_key").alias("org_key"), "plan_key",
             X.trimmed("market").alias("market"), "action_type", "service_type", "status",
             X.norm_text("status").alias("status_norm"), "start_date", "end_date", "loaded_at"]
    return _load_snapshot(spark, data_dir, "action", out, clean, ["action_id", "snapshot_date"],
                          ["action_id", "org_key", "snapshot_date"], snapshots)


def outcome_snapshot_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          snapshots: list[dt.date] | None = None) -> DataFrame:
    """Clean outcome table, one row per (outcome_id, snapshot_date)."""
    out = _out(spark, out_dir, "outcome_snapshot_load")
    clean = ["outcome_id", "snapshot_date", F.upper("org_key").alias("org_key"), "stage",
             "status", "amount", "outcome_count", "approval_date", "created_date",
             X.trimmed("market").alias("market"), "loaded_at"]
    return _load_snapshot(spark, data_dir, "outcome", out, clean, ["outcome_id", "snapshot_date"],
                          ["outcome_id", "org_key", "snapshot_date"], snapshots)


def customer_market_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per (org_key, market, snapshot_date), repeated listings merged."""
    from cohortlens.plans.markets import customer_market_rows
    out = _out(spark, out_dir, "customer_market_load")
    columns = ["org_key", "market", "snapshot_date", "target_flag", "market_stage", "tm_start",
               "tm_end", "rows"]
    result = customer_market_rows(spark, data_dir).select(*columns)
    replace_parts(spark, out, {"table": result}, ["snapshot_date"])
    return read_parts(spark, out, "table", result.schema)


def survey_response_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed responses (contact, wave, fiscal year, promoter category); rows
    whose wave labels do not parse go to quarantine."""
    out = _out(spark, out_dir, "survey_response_load")
    parsed = parse_responses(load(spark, data_dir, "survey_response"))
    (parsed.where(~F.col("_valid"))
     .select(*SCHEMAS["survey_response"].fieldNames())
     .write.mode("overwrite").parquet(f"{out}/_quarantine"))
    parsed.where("_valid").select(*RESPONSE_COLUMNS).write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table").select(*RESPONSE_COLUMNS)


def survey_invite_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invitations without duplicates, one row per (contact, fiscal year, wave).

    Writes the invites table and a one-row report of how many invitations
    were dropped (flagged duplicates and repeated triples).
    """
    out = _out(spark, out_dir, "survey_invite_load")
    raw = load(spark, data_dir, "survey_invite")
    kept = dedupe_invites(raw)
    kept.write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    # One aggregate over both inputs gives the report row without a join.
    tallies = (raw.select(F.lit(1).alias("read"), (F.col("is_duplicate") == 1).cast("int")
                          .alias("flagged"), F.lit(0).alias("kept"))
               .unionByName(table.select(F.lit(0).alias("read"), F.lit(0).alias("flagged"),
                                         F.lit(1).alias("kept"))))
    report = tallies.agg(F.sum("read").alias("rows_read"),
                         F.sum("flagged").alias("flagged_duplicates"),
                         F.sum("kept").alias("rows_kept"),
                         (F.sum("read") - F.sum("kept")).alias("dropped"))
    report.write.mode("overwrite").json(f"{out}/_report")
    return table.select(*INVITE_COLUMNS)
