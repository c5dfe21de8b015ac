"""CSV export of one organisation snapshot for spreadsheet users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import exprs as X
from cohortlens.session import shared_dir
from cohortlens.sources.tables import SCHEMAS, drop_copies, load

EXPORT_COLUMNS = ["org_key", "snapshot_date", "org_name", "sector", "segment", "prev_segment",
                  "entry_date", "age_months", "traffic_light", "covid_update"]

# Standard CSV: comma separated, quotes doubled inside quoted fields, dates
# as YYYY-MM-DD, null and empty text both written as an empty field, and
# leading or trailing spaces of a value kept (Spark trims them by default).
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "sep": ",", "quote": '"', "escape": '"',
               "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_schema() -> T.StructType:
    fields = {f.name: f for f in SCHEMAS["organisation"].fields}
    return T.StructType([fields[c] for c in EXPORT_COLUMNS])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header; every string column has its line
    breaks replaced by a space so each record is one line."""
    cols = [X.scrub_newlines(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
            else F.col(f.name) for f in df.schema.fields]
    df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_as(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(path)


def snapshot_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        snapshot: dt.date = X.POST) -> DataFrame:
    """Write the organisation rows of ``snapshot`` (copies once, keys upper-cased)
    as CSV and return the file read back with the export schema."""
    out = (out_dir or shared_dir(spark, "snapshot_csv_export")).rstrip("/")
    rows = load(spark, data_dir, "organisation").where(F.col("snapshot_date") == X.d(snapshot))
    rows = (drop_copies(rows, "organisation").withColumn("org_key", F.upper("org_key"))
            .select(*EXPORT_COLUMNS))
    write_csv(rows, f"{out}/csv")
    return read_csv_as(spark, f"{out}/csv", export_schema())
