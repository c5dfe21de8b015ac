"""Declared schemas of the source tables and their readers.

Every table is read with an explicit schema (no inference), so a changed
extract fails loudly instead of silently shifting types. Filters and column
choices made later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L = T.StringType(), T.DateType(), T.IntegerType(), T.LongType()
TS, DEC, DBL, B = T.TimestampNTZType(), T.DecimalType(18, 2), T.DoubleType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "organisation": _schema(
        ("org_key", S), ("snapshot_date", D), ("org_name", S), ("sector", S), ("segment", S),
        ("prev_segment", S), ("entry_date", D), ("age_months", I), ("manager", S),
        ("traffic_light", S), ("covid_update", S), ("loaded_at", TS)),
    "action": _schema(
        ("action_id", L), ("org_key", S), ("plan_key", S), ("market", S), ("action_type", S),
        ("service_type", S), ("status", S), ("start_date", D), ("end_date", D),
        ("snapshot_date", D), ("loaded_at", TS)),
    "outcome": _schema(
        ("outcome_id", L), ("org_key", S), ("stage", S), ("status", S), ("amount", DEC),
        ("outcome_count", I), ("approval_date", D), ("created_date", D), ("market", S),
        ("snapshot_date", D), ("loaded_at", TS)),
    "objective": _schema(
        ("objective_id", L), ("org_key", S), ("category", S), ("objective_name", S),
        ("status", S), ("objective_count", I), ("created_on", D), ("snapshot_date", D)),
    "fund": _schema(
        ("fund_id", L), ("org_key", S), ("fund_type", S), ("status", S),
        ("amount_approved", DEC), ("approved_on", D), ("snapshot_date", D)),
    "customer_market": _schema(
        ("org_key", S), ("market", S), ("market_stage", S), ("target_flag", S),
        ("tm_start", D), ("tm_end", D), ("snapshot_date", D)),
    "market": _schema(
        ("market", S), ("region", S), ("market_stage", S), ("is_priority", B)),
    "survey_invite": _schema(
        ("invite_id", L), ("contact_key", S), ("contact_name", S), ("contact_type", S),
        ("email", S), ("org_key", S), ("org_name", S), ("fiscal_year", I), ("wave", I),
        ("is_duplicate", I), ("market", S), ("focus_group", S)),
    "survey_response": _schema(
        ("response_id", L), ("contact_wave_year", S), ("wave_year", S),
        ("respondent_name", S), ("nps_code", I), ("raw_score", I), ("comment", S),
        ("submitted_at", TS)),
    "survey_answer": _schema(
        ("answer_id", L), ("org_key", S), ("contact_key", S), ("respondent_name", S),
        ("wave_year", S), ("question", S), ("answer", S)),
    "intensity_score": _schema(
        ("org_key", S), ("model", S), ("org_name", S), ("sector", S), ("label", S),
        ("final_score", DBL), ("market_count", I), ("fund", S)),
    "customer_group": _schema(
        ("member_id", L), ("group_key", L), ("group_name", S), ("group_status", S),
        ("primary_org_key", S), ("member_name", S), ("member_status", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_keyed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with ``org_key`` upper-cased, the form every join uses.

    Keys are GUID text whose case differs between extracts, so they are
    compared case-insensitively by upper-casing them once at the scan.
    """
    df = load(spark, data_dir, name)
    return df.withColumn("org_key", F.upper("org_key"))


# The key of a reloaded copy: rows of a snapshot table that agree on these
# columns are copies of one record (the extracts are reloaded whole).
COPY_KEYS: dict[str, list[str]] = {
    "organisation": ["org_key", "snapshot_date"],
    "action": ["action_id", "snapshot_date"],
    "outcome": ["outcome_id", "snapshot_date"],
    "objective": ["objective_id", "snapshot_date"],
    "fund": ["fund_id", "snapshot_date"],
}


def drop_copies(df: DataFrame, name: str) -> DataFrame:
    """Reloaded copies of one record counted once.

    De-duplicating on the copy key instead of the whole row lets Catalyst
    prune the columns a query does not use (the de-duplication becomes an
    aggregate whose unused ``first`` values are dropped), so the Parquet
    scan reads only what the query needs.
    """
    return df.dropDuplicates(COPY_KEYS[name])


def load_distinct(spark: SparkSession, data_dir: str, name: str,
                  snapshots: list | None = None) -> DataFrame:
    """Keyed rows with reloaded copies counted once.

    ``snapshots`` restricts the snapshot dates first; the filter is applied
    before the de-duplication so it reaches the Parquet scan and the
    de-duplicating shuffle only moves the chosen snapshots.
    """
    df = load_keyed(spark, data_dir, name)
    if snapshots is not None:
        df = df.where(F.col("snapshot_date").isin(*snapshots))
    return drop_copies(df, name)
