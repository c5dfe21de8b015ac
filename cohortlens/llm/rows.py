"""Reading text tables and handing their rows to Python in bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 1000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and text of each row as ``doc_id`` and ``text``, for Python functions.

    Texts are long, so Arrow batches of the session are cut to ``BATCH_ROWS`` rows.
    Other columns, whatever their names, stay behind.
    """
    conf = docs.sparkSession.conf
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(setting)) <= BATCH_ROWS:
        conf.set(setting, str(BATCH_ROWS))
    return docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))


def key_type(docs: DataFrame, key: str = "doc_id") -> str:
    return docs.schema[key].dataType.simpleString()


def tables(rows: Iterable[tuple], schema: pa.Schema, size: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """Rows made one by one in Python, as Arrow batches."""
    rows = iter(rows)
    while held := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def one_of_each(docs: DataFrame, key: str, content: Column) -> DataFrame:
    """The rows without those that repeat both key and content of another. Keys are seldom
    repeated, and only rows of those that are move."""
    again = docs.groupBy(F.col(key).alias("_again")).count().where("count > 1").select("_again").checkpoint()
    if again.isEmpty():
        return docs
    same = docs[key].eqNullSafe(again["_again"])
    repeated = docs.join(again, same, "left_semi").withColumn("_content", content).dropDuplicates([key, "_content"])
    return docs.join(again, same, "left_anti").unionByName(repeated.drop("_content"))


def arrow_type(docs: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(docs.schema[column].dataType)
