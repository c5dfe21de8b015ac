"""Repeated lines across documents, up to a few changed characters.

Short lines may differ by fewer edits than long ones. A line within ``edits`` of
another shares one of its edits-plus-one segments with it.
Distinct lines are therefore cut into segments; each line probes, for every length its
partner may have, the few places where a segment can have moved. Pairs that meet are
confirmed by bit-parallel edit distance.

Many lines made from one template share a segment without being alike. They all meet
the first line that has it, and each other only through pieces that are rare among them
(see ``marks``). Only lines that leave the template in one place, by three characters or
so, have too few of these, and still meet all others.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.grams import to_all
from cohortlens.llm.rows import read
from cohortlens.llm.shingles import Powers, mixed

EDITS = 2
#: Length from which lines may differ by all edits.
LONG_LINE = 30
#: Length from which they may differ by one. Shorter lines must be equal: an edit would
#: make them any other one.
LEAST_LENGTH = 12
#: Lines with a segment in common that are all compared with each other.
FEW = 8
#: Beyond, lines are told apart by pieces of these sizes, rare ones among so many samples first.
PIECES, SAMPLES = (2, 5), 8
#: Lines described and pairs compared by one task: rows are small, but not the work they make.
TASK_LINES, TASK_PAIRS = 2_000, 20_000
#: Characters compared at once where lines may be equal.
BLOCK = 32


def allowed(length: int, edits: int) -> int:
    """Edits by which a line may differ from a longer one."""
    return edits if length >= LONG_LINE else min(edits, 1) if length >= LEAST_LENGTH else 0


def segments(length: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the even segments of lines of the given lengths, one row a line."""
    parts = edits + 1
    short, longer = length // parts, length % parts
    sizes = short[:, None] + (np.arange(parts)[None, :] >= (parts - longer)[:, None])
    return np.cumsum(sizes, axis=1) - sizes, sizes


def within(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance is at most ``edits``. One bit of an integer stands for
    each of the 2 * edits + 1 diagonals, and a step along a run of equal characters
    moves them all at once. Blocks that are equal at both ends are passed over."""
    if abs(len(a) - len(b)) > edits:
        return False
    start, end = 0, 0
    while start < len(a) and a[start : start + BLOCK] == b[start : start + BLOCK]:
        start += BLOCK
    a, b = a[start:], b[start:]
    while end + BLOCK <= min(len(a), len(b)) and a[len(a) - end - BLOCK : len(a) - end] == b[len(b) - end - BLOCK : len(b) - end]:
        end += BLOCK
    a, b = a[: len(a) - end], b[: len(b) - end]
    full = (1 << (2 * edits + 1)) - 1
    places = {}
    for at, char in enumerate(b, edits):
        places[char] = places.get(char, 0) | 1 << at
    # reach[e] has bit d set if a[:i] can become b[:i + d - edits] with e edits.
    reach = [((1 << (edits + e + 1)) - (1 << edits)) & full for e in range(edits + 1)]
    for i, char in enumerate(a):
        same, before = places.get(char, 0) >> i & full, 0
        for e in range(edits + 1):
            old = reach[e]
            now = old & same
            if e:
                now |= before | before >> 1 | (reach[e - 1] << 1)
            reach[e], before = now & full, old
        if not any(reach):
            return False
    return bool(reach[edits] >> (len(b) - len(a) + edits) & 1)


def _pieces(line: str, places: int) -> dict[str, list[int]]:
    """Every run of characters of the sizes ``PIECES`` and where it first stands, up to so many times."""
    found: dict[str, list[int]] = {}
    for size in PIECES:
        for at in range(len(line) - size + 1):
            known = found.setdefault(line[at : at + size], [])
            if len(known) < places:
                known.append(at)
    return found


@lru_cache(2)
def _commonness(samples: tuple[str, ...]) -> Counter:
    """How many samples have each piece, kept while lines of one segment follow each other."""
    return Counter(piece for sample in samples for piece in _pieces(sample, 0))


def marks(line: str, samples: list[str], edits: int) -> list[str]:
    """Pieces of a line that tell it from others with the same segment.

    Pieces are taken in an order that is the same for all these lines, from those that the
    fewest ``samples`` of them have, until more than ``edits`` of their places don't
    overlap. As many edits can't change them all, so two lines within ``edits`` of
    each other have a mark in common.
    """
    places, common = _pieces(line, 2 * edits + 3), _commonness(tuple(samples))
    levels: list[list[str]] = [[] for _ in range(len(samples) + 1)]
    for piece in places:
        levels[common[piece]].append(piece)
    found, taken = [], []
    for piece in chain.from_iterable(sorted(level, key=lambda piece: (-len(piece), piece)) for level in levels):
        found.append(piece)
        taken += [(at + len(piece), at) for at in places[piece]]
        apart = last = 0
        for end, at in sorted(taken):
            if at >= last:
                apart, last = apart + 1, end
        if apart > edits:
            break
    return found


def _segment_keys(lines: DataFrame, edits: int, probes: bool) -> DataFrame:
    """``key`` (length, number and content of a segment), the ``line``'s hash and whether the
    segment is its ``own``: only those, or all places where the segments of a partner up
    to ``edits`` shorter may stand in it."""

    def keys(batches):
        powers = Powers()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            data = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
            length = np.array([len(t) for t in texts], np.int64)
            begin, line = np.cumsum(length) - length, np.asarray(batch.column(0))
            sums = powers.sums(data)
            found = []
            for most, least, below in ((min(edits, 1), LEAST_LENGTH, LONG_LINE), (edits, LONG_LINE, np.inf)):
                for shorter in range(most + 1 if probes else 1):
                    other = length - shorter
                    starts, sizes = segments(other, most)
                    for part in range(most + 1):
                        low = max(-part, shorter - (most - part)) if probes else 0
                        high = min(part, shorter + (most - part)) if probes else 0
                        for shift in range(low, high + 1):
                            at = starts[:, part] + shift
                            fits = (at >= 0) & (at + sizes[:, part] <= length) & (other >= least) & (other < below)
                            first = (begin + at)[fits]
                            hashed = powers.between(sums, first, first + sizes[fits, part])
                            place = mixed((other[fits] * (edits + 1) + part).astype(np.uint64))
                            found.append((mixed(hashed ^ place).view(np.int64), line[fits],
                                          np.full(len(first), shorter == shift == 0)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "line", "own"])

    return lines.select("line", "text").mapInArrow(keys, "key long, line long, own boolean")


def _pair(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _told(rows: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the text of the lines in ``columns``, as ``text_`` and the column's name."""
    for name in columns:
        rows = rows.join(texts.select(F.col("line").alias(name), F.col("text").alias(f"text_{name}")), name)
    return rows


def _meetings(distinct: DataFrame, edits: int) -> DataFrame:
    """The ``key`` of every segment that several lines share, with each ``line``, whether it is
    its ``own`` segment, the number of ``owners`` and the ``first`` of them."""
    firsts = _segment_keys(distinct, edits, False).groupBy("key").agg(
        F.min("line").alias("first"), F.count("*").alias("owners"))
    return _segment_keys(distinct, edits, True).join(firsts, "key").where("owners > 1 or line <> first").distinct()


def _candidates(met: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of lines that may be within ``edits`` of each other; together they join
    all lines that are."""
    pairs = met.where("line <> first").select(*_pair("line", "first"))
    few = met.where(F.col("owners").between(2, FEW))
    pairs = pairs.unionByName(few.where("own").select("key", F.col("line").alias("owner")).join(
        few, "key").where("line <> owner").select(*_pair("line", "owner")))

    # Lines near the first one are joined through it, so only others look for partners.
    many = met.where(F.col("owners") > FEW)
    tasks = many.count() // TASK_LINES + 1
    some = [F.min(F.when(F.pmod("line", F.lit(SAMPLES)) == n, F.col("line"))) for n in range(SAMPLES)]
    samples = many.where("own").groupBy("key").agg(F.array(*some).alias("some")).select("key", F.explode("some").alias("line"))
    samples = _told(samples.where("line is not null"), texts, "line").groupBy("key").agg(
        F.sort_array(F.collect_list("text_line")).alias("samples"))
    near = F.udf(lambda line, first: within(line, first, allowed(min(len(line), len(first)), edits)), "boolean", useArrow=True)
    marked = F.udf(lambda line, samples: marks(line, samples, edits), "array<string>", useArrow=True)
    many = _told(many, texts, "line", "first").join(samples, "key").repartitionByRange(
        tasks, "key", "line").sortWithinPartitions("key").select(
        "key", "line", "own", near("text_line", "text_first").alias("near"),
        F.explode(marked("text_line", "samples")).alias("mark")).checkpoint()
    others = many.select("key", "mark", F.col("line").alias("other"), F.col("own").alias("other_own"))
    return pairs.unionByName(many.where("not near").join(others, ["key", "mark"]).where(
        "line <> other and (own or other_own)").select(*_pair("line", "other"))).distinct()


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS) -> DataFrame:
    """One row per key and text: ``doc_id``, ``n_lines``, ``repeated`` (numbers from 0 of the
    lines that repeat an earlier one).

    Earlier means a smaller key, then a smaller number; the first of each class stays.
    Lines are known by 64-bit hashes. Blank lines never repeat; a null text counts as an
    empty one, and rows that repeat both key and text give one row.
    """
    lines = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("content"),
                        F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("number", "text"))
    lines = lines.withColumn("line", F.when(F.col("text").rlike(r"\S"), F.xxhash64("text")))
    distinct = lines.where(F.col("line").isNotNull() & (F.length("text") >= LEAST_LENGTH)).select("line", "text").distinct()
    met = _meetings(distinct, edits).checkpoint()
    wanted = to_all(met.select(F.explode(F.array("line", "first")).alias("line")).distinct().checkpoint())
    texts = lines.select("line", "text").join(wanted, "line").distinct().checkpoint()
    near = F.udf(lambda a, b: within(a, b, allowed(min(len(a), len(b)), edits)), "boolean", useArrow=True)
    pairs = _candidates(met, texts, edits).checkpoint()
    pairs = pairs.repartition(pairs.count() // TASK_PAIRS + 1)
    links = _told(pairs, texts, "a", "b").where(near("text_a", "text_b")).select("a", "b")
    component = connected_components(links).withColumnRenamed("node", "line")
    placed = lines.drop("text").join(component, "line", "left").withColumn("class", F.coalesce("component", "line")).checkpoint()
    place = F.struct("doc_id", "number")
    first = placed.where("class is not null").groupBy("class").agg(F.min(place).alias("first"))
    return placed.join(first, "class", "left").groupBy("doc_id", "content").agg(
        (F.max("number") + 1).cast("long").alias("n_lines"),
        F.array_sort(F.collect_set(F.when(place != F.col("first"), F.col("number")))).alias("repeated")).drop("content")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat a line of an earlier one within two edits."""
    return repeated_lines(read(spark, data_dir, "documents"))
