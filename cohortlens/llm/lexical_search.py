"""Ranked search for texts by weighted terms.

For a set of items, every document is cut down to the items' terms it holds. Each item
then groups the documents by which of its terms they hold (a bit mask). The highest
score that a mask allows is known from its terms, so masks are scored from the highest
down and the rest is left once they cannot reach the item's best documents any more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import held
from cohortlens.llm.grams import words
from cohortlens.llm.rows import arrow_type, key_type, read, tables, texts

TOP = 20
#: Terms of items that are searched for together, in one pass over the documents.
BLOCK_TERMS = 100_000
#: Documents one task ranks, documents grouped at once, and documents scored at once.
TASK_DOCS, GROUPED_DOCS, SCORED_DOCS = 20_000, 8_192, 256
#: Bytes of terms stay, A-Z in lower case; all others part them.
BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(BYTES).split()


def _postings(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` in terms, and places and counts (packed) of the vocabulary's
    terms in each document that has terms."""
    schema = pa.schema([("doc_id", arrow_type(docs, key)), ("length", pa.int64()), ("places", pa.binary()), ("counts", pa.binary())])

    def rows(batches):
        for batch in batches:
            for row_key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = terms(value)
                if found:
                    counts = Counter(found)
                    known = sorted((vocabulary[term], counts[term]) for term in vocabulary.keys() & counts.keys())
                    places, times = np.array(known, np.int64).reshape(-1, 2).T
                    yield row_key, len(found), places.astype("<i4").tobytes(), times.astype("<i8").tobytes()

    return texts(docs, key, text).mapInArrow(
        lambda batches: tables(rows(batches), schema), f"doc_id {key_type(docs, key)}, length long, places binary, counts binary")


def _holders(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["place", "docs"])

    counted = postings.select("places").mapInArrow(count, "place long, docs long").groupBy("place").agg(
        F.sum("docs").alias("docs")).toArrow()
    total = np.zeros(size, np.int64)
    total[counted["place"].to_numpy()] = counted["docs"].to_numpy()
    return total


class _Documents:
    """The postings of some documents, by document and by term."""

    def __init__(self, keys: list, lengths: np.ndarray, places: list[bytes], counts: list[bytes], size: int,
                 docs: int, length: int) -> None:
        self.keys = keys
        self.places, times = np.frombuffer(b"".join(places), "<i4"), np.frombuffer(b"".join(counts), "<i8")
        held_terms = np.array([len(p) // 4 for p in places])
        self.ends = np.cumsum(held_terms)
        self.starts = self.ends - held_terms
        document = np.repeat(np.arange(len(keys)), held_terms)
        damping = 75 + 25 * lengths * docs // length
        self.parts = 1_000_000_000 * times // (1000 * times + 12 * damping[document])
        self.by_term = document[np.argsort(self.places, kind="stable")]
        self.bounds = np.concatenate(([0], np.cumsum(np.bincount(self.places, minlength=size))))
        self.highest = np.zeros(size, np.int64)
        np.maximum.at(self.highest, self.places, self.parts)

    def masks(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted terms each document holds: its group, and the groups' masks."""
        bits = np.zeros((len(wanted) // 64 + 1, len(self.keys)), np.uint64)
        for at, term in enumerate(wanted):
            bits[at // 64, self.by_term[self.bounds[term] : self.bounds[term + 1]]] |= np.uint64(1 << at % 64)
        group = np.zeros(len(self.keys), np.int64)
        for part in bits:
            _, within = np.unique(part, return_inverse=True)
            _, first, group = np.unique(group * (within.max() + 1) + within, return_index=True, return_inverse=True)
        return group, bits[:, first]

    def scores(self, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self.ends[chosen] - self.starts[chosen]
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1]) + np.repeat(self.starts[chosen] - (ends - sizes), sizes)
        return np.add.reduceat(weights[self.places[rows]] * self.parts[rows], ends - sizes)


def _rank(best: list[tuple], documents: _Documents, wanted: np.ndarray, weights: np.ndarray, top: int) -> list[tuple]:
    """``best`` (score, key), highest first, with the documents that belong there."""
    group, masks = documents.masks(wanted)
    limits = np.zeros(masks.shape[1], np.int64)
    for at, term in enumerate(wanted):
        limits += (masks[at // 64] >> np.uint64(at % 64) & np.uint64(1)).astype(np.int64) * (weights[term] * documents.highest[term])
    limit = limits[group]
    order = np.argsort(-limit, kind="stable")
    order = order[: np.count_nonzero(limit)]
    while len(order):
        least = best[-1][0] if len(best) == top else 1
        chosen = order[:SCORED_DOCS]
        chosen = chosen[limit[chosen] >= least]
        if not len(chosen):
            break
        scores = documents.scores(chosen, weights)
        near = scores >= least
        found = zip(scores[near].tolist(), [documents.keys[d] for d in chosen[near]])
        best = sorted([*best, *found], key=lambda row: (-row[0], row[1] is not None, row[1]))[:top]
        order = order[SCORED_DOCS:]
    return best


def _search(postings: DataFrame, items: list[tuple[object, np.ndarray, np.ndarray]], size: int, schema: pa.Schema,
            docs: int, length: int, top: int, columns: str) -> DataFrame:
    """The best documents of every task for each item (key, places and weights of its terms)."""

    def grouped(batches) -> Iterator[_Documents]:
        rows = [[], [], [], []]
        for batch in batches:
            for column, values in zip(rows, batch.columns):
                column += values.to_pylist()
            while len(rows[0]) >= GROUPED_DOCS:
                yield _Documents(*_columns(rows, GROUPED_DOCS), size, docs, length)
                rows = [column[GROUPED_DOCS:] for column in rows]
        if rows[0]:
            yield _Documents(*_columns(rows, GROUPED_DOCS), size, docs, length)

    def ranked(batches):
        best = [[] for _ in items]
        weights = np.zeros(size, np.int64)
        for documents in grouped(batches):
            for at, (_, places, heavy) in enumerate(items):
                weights[places] = heavy
                best[at] = _rank(best[at], documents, places, weights, top)
                weights[places] = 0
        for (key, _, _), found in zip(items, best):
            for score, doc in found:
                yield key, doc, score

    return postings.mapInArrow(lambda batches: tables(ranked(batches), schema), columns)


def _columns(rows: list[list], count: int) -> tuple:
    keys, lengths, places, counts = (column[:count] for column in rows)
    return keys, np.array(lengths, np.int64), places, counts


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
           item_text: str = "text", top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    Rare terms weigh more, repeats in a document count ever less, and long documents less.
    Equal scores are in order of ``doc_id``, null first. Documents without a common term are not
    ranked, nor are items without terms (null texts have none). Repeated rows of documents
    are ranked each; rows of an item with the same text count once, others add up.
    """
    wanted = items.select(F.col(item).alias("item_id"), F.col(item_text).alias("text")).distinct()
    wanted = wanted.select("item_id", F.explode(words(F.col("text"))).alias("term")).groupBy("item_id", "term").agg(
        F.count("*").alias("times")).checkpoint()
    blocks = wanted.count() // block_terms + 1
    columns = f"item_id {key_type(items, item)}, doc_id {key_type(docs, key)}, score long"
    schema = pa.schema([("item_id", arrow_type(items, item)), ("doc_id", arrow_type(docs, key)), ("score", pa.int64())])
    found = docs.sparkSession.createDataFrame([], columns)
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        vocabulary = {term: at for at, term in enumerate(sorted({row.term.encode() for row in rows}))}
        postings = held(_postings(docs, key, text, vocabulary), TASK_DOCS)
        count, length = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        holders = _holders(postings, len(vocabulary)).tolist()
        weight = [math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holders]
        heavy = {}
        for row in rows:
            at = vocabulary[row.term.encode()]
            if holders[at] and weight[at]:
                heavy.setdefault(row.item_id, []).append((at, weight[at] * row.times))
        each = [(name, *np.array(sorted(pairs), np.int64).T) for name, pairs in heavy.items()]
        found = found.unionByName(_search(postings, each, len(vocabulary), schema, count, max(length, 1), top, columns))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
