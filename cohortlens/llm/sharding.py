"""Shards of near equal bytes whose texts resemble each other in size and form.

A k-d tree over metadata of the texts: every cell is split at its weighted median
along its widest dimension until the leaves hold the wanted bytes. Medians are found
by summing bytes per digit of the order keys, so no cell is sorted or collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.grams import to_all
from cohortlens.llm.rows import read

#: An order key is a dimension's value (20 bits) and then a hash of the text (32 bits),
#: which parts texts with equal values but keeps equal texts together.
VALUE_BITS, HASH_BITS, DIGIT_BITS = 20, 32, 13
#: Rows numbered by one task.
BLOCK_ROWS = 20_000


def dimensions(text: Column) -> list[Column]:
    """Size, share of characters beyond ASCII and share of line breaks, each 0 to 1."""
    size, length = F.octet_length(text), F.greatest(F.length(text), F.lit(1))
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return [F.least(F.log2(size + 1) / 32, F.lit(1.0)), F.least((size - F.length(text)) / length, F.lit(1.0)), breaks / length]


def _split(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` with each cell halved: by bytes, along its widest dimension."""
    value = lambda k: F.shiftright(F.col("keys")[k], HASH_BITS)
    spread = F.array(*(F.struct((F.max(value(k)) - F.min(value(k))).alias("width"), F.lit(-k).alias("k")) for k in range(count)))
    cells = rows.groupBy("cell").agg(F.array_max(spread)["k"].alias("k"), (F.sum("size") / 2).alias("left"))
    cells = cells.select("cell", (-F.col("k")).alias("k"), "left", F.lit(0).cast("long").alias("cut"))
    for shift in range(VALUE_BITS + HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        cells = to_all(cells.checkpoint())
        key = F.get("keys", F.col("k"))
        digits = rows.join(cells, "cell").where(F.shiftright(key, shift + DIGIT_BITS) == F.col("cut")).groupBy(
            "cell", "k", "left", "cut", F.shiftright(key, shift).alias("digit")).agg(F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("cell").orderBy("digit"))
        digits = digits.withColumn("before", upto - F.col("bytes")).where("before < left")
        cells = digits.groupBy("cell", "k").agg(F.max_by(F.struct("digit", (F.col("left") - F.col("before")).alias("left")), "digit").alias("at"))
        cells = cells.select("cell", "k", "at.left", F.col("at.digit").alias("cut"))
    cells = to_all(cells.select("cell", "k", "cut").checkpoint())
    return rows.join(cells, "cell").withColumn(
        "cell", 2 * F.col("cell") + (F.get("keys", F.col("k")) > F.col("cut")).cast("int")).drop("k", "cut").checkpoint()


def shard(docs: DataFrame, target_bytes: int | None = None, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Cells are split until they hold ``target_bytes``, by default the total over
    ``shards`` (a power of two). Equal texts share a shard; a null text counts as an
    empty one. ``slot`` numbers the rows of a shard from 0; repeated rows get one each.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spread = dimensions(F.col("body"))
    order = [F.shiftleft((d * (2**VALUE_BITS - 1)).cast("long"), HASH_BITS) + F.col("mark") for d in spread]
    rows = docs.select(F.col(key).alias("doc_id"), body.alias("body")).select(
        "doc_id", "body", F.crc32("body").alias("text_crc32"), F.pmod(F.xxhash64("body"), F.lit(2**HASH_BITS)).alias("mark")).select(
        "doc_id", (F.octet_length("body") + 1).cast("long").alias("size"), "text_crc32", F.array(*order).alias("keys"),
        F.lit(0).alias("cell")).checkpoint()
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    wanted = target_bytes or max(1, total / shards)
    for _ in range(math.ceil(math.log2(max(1.0, total / wanted)) - 0.01)):
        rows = _split(rows, len(spread))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(count // BLOCK_ROWS + 1)))
    before = rows.groupBy("cell", "block").agg(F.count("*").alias("rows"))
    before = before.withColumn("first", F.sum("rows").over(Window.partitionBy("cell").orderBy("block")) - F.col("rows"))
    place = F.row_number().over(Window.partitionBy("cell", "block").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("place", place).join(to_all(before.drop("rows").checkpoint()), ["cell", "block"]).select(
        "doc_id", "size", "text_crc32", F.col("cell").alias("shard"), (F.col("first") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of documents with near equal bytes."""
    return shard(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
