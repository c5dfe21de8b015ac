"""Pivots, unions, group-wise values and top-k over DataFrames.

Pivots take their column values explicitly (or from ``category_values``,
which bounds how many there may be), so Spark plans one aggregation with a
known output schema instead of first running a job to find the values.
Group-wise values use aggregates joined back on the group key, which
combine map-side; nothing here sorts a whole group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlens.functions.exprs import row_sum


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "left") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (as table merges
    outside SQL do); the keys appear once in the result."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys])
    joined = left.join(r, cond, how)
    if how in ("right", "right_outer"):
        keep = [F.col(f"_r_{c}").alias(c) for c in keys]
    elif how in ("full", "outer", "full_outer"):
        keep = [F.coalesce(left[c], F.col(f"_r_{c}")).alias(c) for c in keys]
    else:
        keep = [left[c] for c in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*keep, *rest)


def group_nunique(df: DataFrame, part: list[str], col: str, name: str) -> DataFrame:
    """Add the number of distinct non-null ``col`` values of each group.

    Counted as an aggregate (partial per task) and joined back, instead of a
    window holding every value of a group in memory.
    """
    counts = df.groupBy(*part).agg(F.count_distinct(col).cast("bigint").alias(name))
    return df.join(counts, part, "left")


def keep_group_max(df: DataFrame, part: list[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the greatest value of their group; ties are
    all kept. The maximum is an aggregate joined back on the group key."""
    top = df.groupBy(*part).agg(F.max(col).alias("_max"))
    return (df.join(top, part).where(F.col(col) == F.col("_max")).drop("_max"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing in a frame is null
    there, and repeated rows are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def pivot_counts(df: DataFrame, index: list[str], column: str, values: list,
                 count_col: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Per index row, the number of rows (or distinct ``count_col``) for each
    value of ``column``; a missing combination is 0."""
    names = names or [str(v) for v in values]

    def cell(v):
        hit = F.col(column) == F.lit(v)
        if count_col is None:
            return F.count(F.when(hit, 1))
        return F.count_distinct(F.when(hit, F.col(count_col)))

    return df.groupBy(*index).agg(*[cell(v).cast("bigint").alias(n) for v, n in zip(values, names)])


def pivot_means(df: DataFrame, index: list[str], column: str, value: str, values: list,
                names: list[str] | None = None) -> DataFrame:
    """Per index row, the mean of ``value`` for each value of ``column``
    (null where the combination has no rows)."""
    names = names or [str(v) for v in values]
    return df.groupBy(*index).agg(*[
        F.avg(F.when(F.col(column) == F.lit(v), F.col(value))).alias(n)
        for v, n in zip(values, names)])


def with_row_total(df: DataFrame, cols: list[str], name: str = "total") -> DataFrame:
    """Add the sum of ``cols`` (nulls as 0) as a column."""
    return df.withColumn(name, row_sum(cols))


def zero_matrix(df: DataFrame, ids: list[str], cols: list[str],
                name: str = "zeros") -> DataFrame:
    """Whether each of ``cols`` is 0 (null stays null), with the number of zeros."""
    flags = [(F.col(c) == 0).alias(c) for c in cols]
    count = reduce(lambda a, b: a + b,
                   [F.coalesce((F.col(c) == 0).cast("int"), F.lit(0)) for c in cols])
    return df.select(*ids, *flags, count.cast("int").alias(name))


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (give a unique last key to make it
    deterministic). Planned as a per-task top-k merged once, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, part: list[str], k: int, order: list[Column],
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their 1-based rank.

    For groups of bounded size (categories inside a cohort); the window sorts
    one group in one task.
    """
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
