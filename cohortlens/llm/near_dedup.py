"""Near duplicates by compressed minimum hashes of word shingles.

Each text gets one 16-bit register per hash function (leading zeros and ten more
bits of the smallest hash). Runs of registers are band keys; texts that share one
are candidates. A collision-corrected estimate from all registers drops hopeless
pairs, and the full shingle sets decide on the rest.

Candidates are compared through the smallest member of each bucket first, so a group
of copies costs one comparison a member. Members that this leaves apart are all
compared in small buckets. Those of large buckets meet by their rarest shingles: two
similar sets always share one of the first few when both are ordered from rare to
common, so no similar pair among them is missed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components, held
from cohortlens.llm.grams import to_all
from cohortlens.llm.rows import key_type, one_of_each, read, texts
from cohortlens.llm.shingles import MANTISSA_BITS, Powers, registers, shingle_set

#: Registers a band: four of two bytes are one 64-bit key.
BAND_BYTES = 8
#: Members up to which all those left apart in a bucket are compared with each other.
SMALL_BUCKET = 12
#: Counters, each for the shingles with the same lowest bits, that tell rare from common.
COUNTERS = 1 << 20
#: Shingle sets, or pairs of them, that one task handles.
TASK_SETS = 10_000
#: Rows with registers that one task handles.
TASK_SKETCHES = 100_000
#: Standard deviations by which an estimate may fall short before a pair is dropped.
SLACK = 5


def _sketches(docs: DataFrame, key: str, text: str, words: int, bands: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the shingle set and ``registers``."""

    def sketch(batches):
        powers = Powers()
        for batch in batches:
            sets = [shingle_set(value, words, powers) for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([registers(s, bands * BAND_BYTES // 2).tobytes() if len(s) else None for s in sets],
                         pa.binary())], ["doc_id", "n_shingles", "digest", "registers"])

    return texts(docs, key, text).mapInArrow(
        sketch, f"doc_id {key_type(docs, key)}, n_shingles long, digest binary, registers binary")


def _sets(docs: DataFrame, key: str, text: str, words: int, wanted: DataFrame) -> DataFrame:
    """The shingle sets (packed, ascending) of the wanted keys."""

    def sets(batches):
        powers = Powers()
        for batch in batches:
            found = [shingle_set(value, words, powers).tobytes() for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["node", "shingles"])

    rows = texts(docs, key, text)
    return rows.join(wanted, rows["doc_id"] == wanted["node"], "left_semi").mapInArrow(
        sets, f"node {key_type(docs, key)}, shingles binary")


def _chance_matches(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Share of registers in which unrelated sets of n and m shingles agree: equal
    leading zeros, then equal mantissas by chance."""
    total = np.zeros(len(n))
    for zeros in range(64):
        high, low = 2.0**-zeros, 2.0 ** -(zeros + 1)
        total += ((1 - low) ** n - (1 - high) ** n) * ((1 - low) ** m - (1 - high) ** m)
    return total / 2**MANTISSA_BITS


def _promising(threshold: int):
    """Whether the similarity estimated from registers may reach the threshold."""

    def promising(a: pd.Series, b: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        one, other = (np.frombuffer(b"".join(s), "<u2").reshape(len(s), -1) for s in (a, b))
        chance = _chance_matches(n.to_numpy(), m.to_numpy())
        estimate = ((one == other).mean(axis=1) - chance) / (1 - chance)
        least = threshold / 100
        return pd.Series(estimate >= least - SLACK * np.sqrt(least * (1 - least) / one.shape[1]))

    return F.pandas_udf(promising, "boolean")


def _similar(threshold: int):
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for one, other in zip(a, b):
            x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= threshold * (len(x) + len(y) - shared))
        return pd.Series(out, dtype=bool)

    return F.pandas_udf(similar, "boolean")


def _band_key(band, registers_column):
    return F.xxhash64(band, registers_column.substr(band * BAND_BYTES + 1, F.lit(BAND_BYTES)))


def _shared(rows: DataFrame) -> DataFrame:
    """Rows of (bucket, node, band) whose bucket has several nodes, and its ``first``."""
    buckets = rows.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where(
        "first < last").drop("last")
    return rows.join(buckets, "bucket")


def _commonness(sets: DataFrame) -> np.ndarray:
    """About how many of the sets hold a shingle, by its lowest bits."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            total += np.bincount((shingles % COUNTERS).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "sets"])

    counted = sets.select("shingles").mapInArrow(count, "counter long, sets long").groupBy("counter").agg(
        F.sum("sets").alias("sets")).toArrow()
    total = np.zeros(COUNTERS, np.uint32)
    total[counted["counter"].to_numpy()] = counted["sets"].to_numpy()
    return total


def _rarest(sets: DataFrame, threshold: int) -> DataFrame:
    """The rarest shingles of each set, of which similar sets share one, with their
    ``place`` from rare to common. Any order that is the same for all sets would do;
    this one brings the fewest together."""
    commonness = _commonness(sets)

    def rarest(batches):
        for batch in batches:
            row, size, place, shingle = [], [], [], []
            for at, packed in enumerate(batch.column(1).to_pylist()):
                each = np.frombuffer(packed, np.uint64)
                first = len(each) - -(-threshold * len(each) // 100) + 1
                order = np.argsort(commonness[(each % COUNTERS).astype(np.int64)], kind="stable")[:first]
                row.append(np.full(len(order), at))
                size.append(np.full(len(order), len(each)))
                place.append(np.arange(len(order)))
                shingle.append(each[order].view(np.int64))
            if row:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(row))),
                     *(pa.array(np.concatenate(c)) for c in (size, place, shingle))], ["node", "size", "place", "shingle"])

    return sets.select("node", "shingles").mapInArrow(
        rarest, f"node {key_type(sets, 'node')}, size long, place long, shingle long")


def _meeting(rarest: DataFrame, threshold: int) -> DataFrame:
    """Pairs of sets, the smaller one as ``a``, with each of their rarest shingles in common.

    All that two similar sets share follows their first common shingle. This is a larger
    part of the smaller set than of the other, so its shingles beyond that place stay out.
    Texts that fill in one template without being similar differ in all that are left, and
    do not meet.
    """
    smaller, larger = (rarest.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in rarest.columns if c != "shingle"))
                       for side in ("a", "b"))
    smaller = smaller.where((F.col("size_a") - F.col("place_a")) * (100 + threshold) >= 2 * threshold * F.col("size_a"))
    return smaller.join(larger, "shingle").where("size_a < size_b or size_a = size_b and node_a < node_b")


def _sharing_rare(sets: DataFrame, component: DataFrame, threshold: int) -> DataFrame:
    """All pairs (a, b) from different components whose sets may be similar: they share
    one of their rarest shingles, and enough shingles follow it in both."""
    rows = held(_rarest(sets, threshold).join(component, "node"))
    mixed = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = held(rows.join(mixed.select("shingle"), "shingle"))
    follow = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return _meeting(rows, threshold).where(
        (F.col("component_a") != F.col("component_b"))
        & (follow * (100 + threshold) >= threshold * (F.col("size_a") + F.col("size_b")))
    ).select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def similar_pairs(sketches: DataFrame, sets_of, bands: int, threshold: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar nodes.

    ``sketches`` has one row a node: node, n_shingles, registers. ``sets_of`` gives
    the shingle sets of a DataFrame of nodes.
    """
    rows = sketches.select("node", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda band: _band_key(band, F.col("registers")))).alias("band", "bucket"))
    members = held(_shared(rows))
    nodes = to_all(held(members.select("node").distinct()))
    sets = held(sets_of(nodes), TASK_SETS)
    sketches = held(sketches.select("node", "registers", "n_shingles").join(nodes, "node", "left_semi"), TASK_SKETCHES)

    def beside(pairs: DataFrame, table: DataFrame, task_rows: int) -> DataFrame:
        """``pairs`` with the table's columns for a and for b. Only rows of nodes in
        pairs move, and none are shuffled where the pairs fit one task."""
        pairs = held(pairs, task_rows)
        nodes = to_all(held(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
        table = table.join(nodes, "node", "left_semi")
        if pairs.count() < task_rows:
            table = held(table, 2 * task_rows)
        for name in ("a", "b"):
            side = table.select(*(F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in table.columns))
            pairs = pairs.join(side, name)
        return pairs

    def confirmed(pairs: DataFrame) -> DataFrame:
        hopeful = beside(held(pairs).distinct(), sketches, TASK_SKETCHES).where(
            _promising(threshold)("registers_a", "registers_b", "n_shingles_a", "n_shingles_b")).select("a", "b")
        return held(beside(hopeful, sets, TASK_SETS).where(_similar(threshold)("shingles_a", "shingles_b")).select("a", "b"))

    stars = lambda rows: confirmed(rows.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")))
    links = held(connected_components(stars(members)).where("node <> component").select(
        F.col("component").alias("a"), F.col("node").alias("b")))
    component = held(nodes.join(links.withColumnRenamed("b", "node"), "node", "left").select(
        "node", F.coalesce("a", "node").alias("component")))
    placed = members.join(component, "node")
    apart = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("component").alias("low"),
                                         F.max("component").alias("high")).where("low < high")
    placed = held(placed.join(apart, "bucket").select("bucket", "size", "node", "component"))
    few = placed.where(F.col("size") <= SMALL_BUCKET)
    others = few.select("bucket", F.col("node").alias("b"), F.col("component").alias("component_b"))
    pairs = few.join(others, "bucket").where("node < b and component <> component_b").select(F.col("node").alias("a"), "b")
    links = links.unionByName(confirmed(pairs))
    many = held(placed.where(F.col("size") > SMALL_BUCKET).select("node", "component").distinct())
    if many.isEmpty():
        return links
    wanted = sets.join(to_all(many.select("node")), "node", "left_semi")
    return links.unionByName(confirmed(_sharing_rare(wanted, many, threshold)))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    threshold: int = 80, bands: int = 20) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Texts are linked when their sets of ``words``-word shingles have at least
    ``threshold`` percent in common; ``component_id`` is the smallest key reachable
    over links. A null or empty text has no shingles and stays alone. Rows that repeat
    a key count as one document with several texts. A row without a key stays alone,
    with a null component, and is kept.
    """
    sketches = _sketches(docs, key, text, words, bands).checkpoint()
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"))
    classes = classes.checkpoint()
    links = similar_pairs(classes, lambda wanted: _sets(docs, key, text, words, wanted), bands, threshold)
    # Every member hangs on the node of its class.
    same = sketches.where("n_shingles > 0").join(classes.select("digest", "node"), "digest").where(
        "doc_id <> node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    component = connected_components(links.unionByName(same))
    rows = sketches.select("doc_id", "n_shingles").join(
        component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The first document of each group of near duplicates, with all its columns. A key with
    several texts stays with each of them once."""
    docs = one_of_each(docs, key, F.col(text))
    dropped = near_duplicates(docs, key, text, **options).where("not kept").select(F.col("doc_id").alias("_dropped_key"))
    return docs.join(dropped, docs[key] == dropped["_dropped_key"], "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), words=2)
