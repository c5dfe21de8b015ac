"""Parameterised SQL over the source tables.

Snapshot dates, look-back months and status lists are passed as named
parameters (``:snapshot``), never pasted into the text, so a value cannot
change the statement and Catalyst sees literals it can push to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.tables import SCHEMAS, load


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register each source table of ``data_dir`` as a temporary view under its name."""
    chosen = names or list(SCHEMAS)
    for name in chosen:
        load(spark, data_dir, name).createOrReplaceTempView(name)
    return chosen


def run_sql(spark: SparkSession, data_dir: str, text: str, args: dict | None = None,
            tables: list[str] | None = None) -> DataFrame:
    """Run ``text`` with named parameters ``args`` over the tables of ``data_dir``."""
    register_tables(spark, data_dir, tables)
    return spark.sql(text, args=args or {})
