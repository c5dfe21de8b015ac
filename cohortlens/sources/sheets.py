"""Sheets and dated extracts delivered as CSV, read by their column names.

People reorder columns, mistype numbers and break lines inside cells. Columns are therefore
found by the names in each file's header, and a record that doesn't fit the declared
types is kept whole, as it was delivered, in a column of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import exprs as X
from cohortlens.operators.reshape import union_all
from cohortlens.session import shared_dir
from cohortlens.sources.csv_export import CSV_OPTIONS
from cohortlens.sources.tables import SCHEMAS

#: Holds the original text of a record that could not be read, else null.
REJECTED = "rejected_record"


def read_sheet(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """The columns of ``schema`` and ``rejected_record``, without records whose every cell is empty.

    Columns may come in any order, and others are ignored; a declared one that the header
    lacks is an error. With ``line_breaks`` in cells a file is read by one task; large
    files without them are split among tasks if it is False.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=line_breaks)
    header = reader.csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    types = {field.name: field.dataType for field in schema}
    in_file = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])
    rows = (reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=REJECTED)
            .schema(in_file.add(REJECTED, T.StringType())).csv(path))
    return rows.select(*schema.names, REJECTED).dropna(how="all")


def dated_path(template: str, date: dt.date) -> str:
    """The path of a dated extract from a name template such as
    ``'/landing/organisation_{date:%Y%m%d}.csv'``."""
    return template.format(date=date)


def read_dated_csv(spark: SparkSession, template: str, date: dt.date, schema: T.StructType,
                   line_breaks: bool = False) -> DataFrame:
    """The CSV extract of ``date`` named by ``template``, read as ``read_sheet`` does."""
    return read_sheet(spark, dated_path(template, date), schema, line_breaks)


def load_survey_sheets(spark: SparkSession, sheets: list[str], out_dir: str | None = None) -> DataFrame:
    """Survey answers from sheets with a header each, as one table.

    Line breaks in texts become spaces. Records that can't be read are set aside under
    ``rejected`` with the sheet they come from and their original text.
    """
    out = (out_dir or shared_dir(spark, "survey_sheets")).rstrip("/")
    schema = SCHEMAS["survey_response"]
    rows = union_all([read_sheet(spark, path, schema).withColumn("sheet", F.lit(path)) for path in sheets])
    (rows.where(F.col(REJECTED).isNotNull()).select("sheet", REJECTED)
     .write.mode("overwrite").parquet(f"{out}/rejected"))
    texts = [X.scrub_newlines(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
             for f in schema]
    rows.where(F.col(REJECTED).isNull()).select(*texts).write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.schema(schema).parquet(f"{out}/table")
