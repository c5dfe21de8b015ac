"""Exact duplicates: texts equal up to white space, found in radix tries.

Whole texts go to partitions by length and content hash and are compared byte by
byte in a compressed trie; the node where a text ends keeps the owner of all its
copies. Every task first folds its own copies, so a text that a third of all rows
share reaches its partition once per task, not once per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.radix_trie import RadixTrie
from cohortlens.llm.rows import key_type, one_of_each, read, texts

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes of text a trie holds before finished parts are handed on.
HELD_BYTES = 32 << 20


def _normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").translate(None, WHITE_SPACE)


def _rank(points: int, key) -> tuple:
    """Smallest for the row that stays: most code points, then smallest key, null last."""
    return (-points, key is None, key)


def _emit(entries: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*((len(text), hashlib.sha256(text).digest(), text, -rank[0], rank[2], count)
                         for text, rank, count in entries)))
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _batches(found: Iterator, schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    held = []
    for entry in found:
        held.append(entry)
        if len(held) == size:
            yield _emit(held, schema)
            held = []
    if held:
        yield _emit(held, schema)


def owners(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256 of the text without white
    space), ``keep_id`` (the row that stays) and ``group_size``."""
    kind = key_type(docs, key)
    spark_schema = f"length long, digest binary, content binary, points long, keep_id {kind}, rows long"
    arrow = pa.schema([("length", pa.int64()), ("digest", pa.binary()), ("content", pa.binary()),
                       ("points", pa.int64()), ("keep_id", _arrow(docs, key)), ("rows", pa.int64())])

    def fold(batches):
        """The distinct texts of one task's rows, in any order."""
        trie = RadixTrie()
        for batch in batches:
            for row_key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                trie.insert(_normalised(value), _rank(len(value or ""), row_key))
                if trie.held > HELD_BYTES:
                    yield from _batches(trie.drain(), arrow)
        yield from _batches(trie.drain(), arrow)

    def merge(batches):
        """All rows of a text are here, in byte order, so finished subtrees can go."""
        trie = RadixTrie()
        for batch in batches:
            for content, points, keep, rows in zip(*(batch.column(n).to_pylist() for n in
                                                     ("content", "points", "keep_id", "rows"))):
                trie.insert(content, _rank(points, keep), rows)
                if trie.held > HELD_BYTES:
                    yield from _batches(trie.drain(after=content), arrow)
        yield from _batches(trie.drain(), arrow)

    folded = texts(docs, key, text).mapInArrow(fold, spark_schema)
    return (folded.repartition("length", "digest").sortWithinPartitions("content")
            .mapInArrow(merge, spark_schema)
            .select("digest", "keep_id", F.col("rows").alias("group_size")))


def _arrow(docs: DataFrame, key: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(docs.schema[key].dataType)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    A null text counts as an empty one. Rows that repeat a key with the same text
    share its fate; a null key stays only where no copy has a key.
    """
    kind = key_type(docs, key)
    arrow = pa.schema([("doc_id", _arrow(docs, key)), ("digest", pa.binary())])

    def digests(batches):
        for batch in batches:
            values = [hashlib.sha256(_normalised(v)).digest() for v in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.binary())], schema=arrow)

    rows = texts(docs, key, text).mapInArrow(digests, f"doc_id {kind}, digest binary")
    return rows.join(owners(docs, key, text), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each distinct text, with all its columns: the one that ``exact_duplicates``
    keeps, or any of several with its key."""
    bare = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), WHITE_SPACE.decode(), "")
    digest = F.unhex(F.sha2(bare, 256))
    docs = one_of_each(docs, key, digest)
    keep = owners(docs, key, text).select(F.col("keep_id").alias("_kept_key"), F.col("digest").alias("_kept_digest"))
    return docs.join(keep, docs[key].eqNullSafe(keep["_kept_key"]) & (digest == keep["_kept_digest"]), "left_semi")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another up to white space, and which one stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))
