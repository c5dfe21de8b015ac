"""Frame operators: de-duplication, pivots with checks, small global values.

Each takes and returns a DataFrame (or a few driver-side scalars whose size
is bounded by the number of columns or categories, never by rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlens.operators.reshape import join_null_safe
from cohortlens.session import materialize

# The most distinct values a category may have when its values become
# columns or are spread over every row; the same bound Spark applies to
# pivot values (spark.sql.pivotMaxValues).
MAX_CATEGORY_VALUES = 10_000
# Rows that one task is given to group or sort, so that its memory stays the same
# however many rows there are.
TASK_ROWS = 500_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks to deal ``rows`` to: one per core, or more where each would get over ``TASK_ROWS``."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS + 1)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the row greatest by ``order``, then by its own values.

    Done as an aggregate so it combines map-side before the shuffle and a hot
    key is reduced in pieces, not sorted in one task. The greatest struct of
    order and row is the answer itself, so each row is held once.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    row = F.struct(*[F.col(c) for c in rest]).alias("_row")
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order_cols, row)).alias("_top"))
    return picked.select(*keys, *[F.col(f"_top._row.{c}").alias(c) for c in rest])


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the row smallest by ``order`` (then by its own values)."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    row = F.struct(*[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.min_by(row, F.struct(*order_cols, row)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def first_present_per_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """Per key, for each column independently, the value of the first row
    (by ``order``) where that column is not null; null when none."""
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    return df.groupBy(key).agg(*aggs)


def category_values(df: DataFrame, col: str, limit: int = MAX_CATEGORY_VALUES) -> list:
    """Sorted distinct non-null values of a category column.

    Used where the values become columns or are spread over rows, exactly as
    ``pivot`` does without explicit values; fails when the column has more than
    ``limit`` values instead of pulling an unbounded list to the driver.
    """
    rows = (df.where(F.col(col).isNotNull()).select(col).distinct()
            .orderBy(col).limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError(f"{col} has more than {limit} distinct values")
    return [r[0] for r in rows]


def global_row(df: DataFrame, *aggs: Column) -> dict:
    """A one-row global aggregate (min, max, moments) as a dict.

    The aggregate is partial per task and merged once, so only one row of a
    few numbers reaches the driver whatever the input size.
    """
    row = df.agg(*aggs).collect()[0]
    return row.asDict()


def with_group_count(df: DataFrame, part: list[str], name: str,
                     col: str | None = None) -> DataFrame:
    """Add the number of rows (or non-null ``col``) of each group to its rows."""
    target = F.lit(1) if col is None else F.col(col)
    return df.withColumn(name, F.count(target).over(Window.partitionBy(*part)).cast("int"))


def pivot_unique(df: DataFrame, index: list[str], column: str, value: str,
                 values: list, names: list[str] | None = None) -> DataFrame:
    """Pivot one value per cell; fails when a cell would hold two different values.

    Exact duplicates are not a conflict. The check runs as a distributed
    aggregate and raises on the driver before any pivoted row is returned.
    """
    distinct_cells = df.select(*index, column, value).distinct()
    clash = (distinct_cells.groupBy(*index, column).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1).limit(1).collect())
    if clash:
        raise ValueError(f"duplicate cell in pivot of {value} by {column}: {clash[0].asDict()}")
    names = names or [str(v) for v in values]
    aggs = [F.max(F.when(F.col(column) == F.lit(v), F.col(value))).alias(n)
            for v, n in zip(values, names)]
    return distinct_cells.groupBy(*index).agg(*aggs)


def stack_columns(df: DataFrame, ids: list[str], cols: list[str], var: str, val: str) -> DataFrame:
    """Wide to long: one row per id row and chosen column."""
    return df.unpivot(ids, cols, var, val)


def lag_change(df: DataFrame, part: list[str], order: str, col: str, name: str) -> DataFrame:
    """``col`` minus its value on the previous row of the group (null on the first)."""
    w = Window.partitionBy(*part).orderBy(order)
    return df.withColumn(name, F.col(col) - F.lag(col).over(w))


def pct_change(df: DataFrame, part: list[str], order: str, col: str, name: str) -> DataFrame:
    """``col / previous - 1`` within the group; null on the first row or after a 0."""
    w = Window.partitionBy(*part).orderBy(order)
    prev = F.lag(col).over(w)
    return df.withColumn(name, F.when(prev != 0, F.col(col).cast("double") / prev - 1.0))


def positions_within(df: DataFrame, strata: list[str], order: str | list[str | Column], name: str,
                     partitions: int | None = None) -> DataFrame:
    """1-based position of each row inside its stratum, ordered by ``order``: a column or
    several, each of them possibly descending or with nulls last (``F.desc_nulls_last``).

    A window partitioned by the stratum would sort a whole stratum in one
    task; strata here are few and large (segment x sector). Instead the rows
    are range-partitioned on (strata, order), each partition numbers its own
    rows, and a small table of per-partition counts (strata x partitions)
    gives each partition's offset. Boundaries of the ranges are sampled anew by
    every run, so the ranged rows are stored once and both sides read them.
    ``order`` must be unique within a stratum; rows with a null in ``strata`` form
    strata of their own.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(c) if isinstance(c, str) else c for c in ([order] if isinstance(order, (str, Column)) else order)]
    ranged = materialize(df.repartitionByRange(n, *[F.col(c) for c in strata], *by)
                         .withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*strata, "_pid").orderBy(*by)))
    counts = ranged.groupBy(*strata, "_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*strata).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = join_null_safe(local, offsets.drop("_cnt"), [*strata, "_pid"])
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("long")).select(*df.columns, name)


def pct_rank_average(df: DataFrame, col: str, name: str) -> DataFrame:
    """Percentile rank (0-100] of ``col`` over all rows, ties at the average of
    their positions (1-based), divided by the number of rows.

    A window over all rows would sort everything in one task. Instead each
    distinct value is counted once (a partial aggregate), the running counts
    are taken over the distinct values only (few for counts of actions), and
    the result joins back on the value. Null values get a null rank.
    """
    values = (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("_n")))
    below = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    below_n = F.coalesce(F.sum("_n").over(below), F.lit(0))
    total = F.sum("_n").over(Window.partitionBy())
    values = values.select(col, ((below_n + (F.col("_n") + 1) / 2.0) / total * 100.0).alias(name))
    return df.join(values, col, "left")
