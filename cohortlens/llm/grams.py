"""Words and rolling word windows as column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII characters that belong to no word once A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows up to which a table is sent to every executor; beyond, Spark joins by shuffle.
BROADCAST_ROWS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of letters and digits; A-Z are lower-cased and nothing else is changed."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def windows(of: Column, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` words, by the place of its first word.

    Runs double in length step by step (1, 2, 4, ... words) and the parts that make
    up ``size`` are joined, so the work for a word grows with the logarithm of it.
    """

    def longer(runs: Column, length: int, done: Column | None, covered: int) -> Column:
        """``runs`` hashes ``length`` words from each place; ``done`` the first ``covered``."""
        if size & length:
            joined = runs if done is None else F.transform(
                done, lambda h, at: F.xxhash64(h, F.get(runs, at + covered)))
            if covered + length == size:
                return joined
            return let(joined, lambda now: double(runs, length, now, covered + length))
        return double(runs, length, done, covered)

    def double(runs: Column, length: int, done: Column | None, covered: int) -> Column:
        twice = F.transform(runs, lambda h, at: F.xxhash64(h, F.get(runs, at + length)))
        return let(twice, lambda now: longer(now, 2 * length, done, covered))

    hashed = lambda w: let(F.transform(w, lambda word: F.xxhash64(word)), lambda runs: longer(runs, 1, None, 0))
    return let(of, lambda w: F.slice(hashed(w), 1, F.greatest(F.size(w) - (size - 1), F.lit(0))))


def to_all(table: DataFrame) -> DataFrame:
    """A computed (checkpointed) table, broadcast when its rows are few enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
