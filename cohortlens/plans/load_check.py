"""A check of every monthly extract before it is used.

All rows of an entity are in one task, where its row at one snapshot is compared with its
row at the snapshot before: an entity has one a month at most. Those gone follow from the
entities before, added and now. No table is joined with its own earlier rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlens.operators.frames import tasks_for
from cohortlens.operators.reshape import union_all
from cohortlens.sources.tables import load_keyed

#: The snapshot tables and what identifies an entity in each.
ENTITIES = {"organisation": "org_key", "action": "action_id", "outcome": "outcome_id",
            "objective": "objective_id", "fund": "fund_id"}


def snapshots_of(rows: DataFrame) -> list[dt.date]:
    """The snapshot dates of a table: one a month, whatever its size."""
    dates = rows.where(F.col("snapshot_date").isNotNull()).select("snapshot_date").distinct().collect()
    return sorted(row[0] for row in dates)


def next_snapshot(dates: list[dt.date]) -> Column:
    """The snapshot after the row's; null at the last."""
    pairs = [F.lit(d) for pair in zip(dates, dates[1:]) for d in pair]
    return F.try_element_at(F.create_map(*pairs), "snapshot_date") if pairs else F.lit(None).cast("date")


def entities_seen(rows: DataFrame) -> DataFrame:
    """One row per entity and snapshot date: its number of rows and its organisation.

    Rows are dealt by entity as they are read, to more tasks for more rows. Copies are
    counted first, so only distinct rows are sorted, however often one is repeated. A task
    holds its rows twice for that, so it gets half as many.
    """
    return (rows.repartition(2 * tasks_for(rows), "entity")
            .groupBy("entity", "snapshot_date", "org_key").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("entity", "snapshot_date").agg(F.sum("rows").alias("rows"), F.max("org_key").alias("org_key")))


def is_added(dates: list[dt.date]) -> Column:
    """Whether an entity seen at a snapshot was absent from the one before."""
    history = Window.partitionBy("entity").orderBy("snapshot_date")
    return ~F.lag(next_snapshot(dates)).over(history).eqNullSafe(F.col("snapshot_date"))


def snapshot_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table and snapshot: rows, entities, repeated rows, entities added and gone
    since the table's previous snapshot, and entities without an organisation.

    A month that a table skips is no snapshot of it, so its next one is compared with
    the last before the gap. Rows without a snapshot date belong to no extract. ``added``
    and ``gone`` are null at a table's first date.
    """
    tables = []
    for table, entity in ENTITIES.items():
        rows = load_keyed(spark, data_dir, table).where(F.col("snapshot_date").isNotNull())
        seen = entities_seen(rows.select(F.col(entity).alias("entity"), "org_key", "snapshot_date"))
        tables.append(seen.select(F.lit(table).alias("source_table"), "snapshot_date", "org_key", "rows",
                                  is_added(snapshots_of(rows)).alias("added")))
    owners = union_all(tables).groupBy("source_table", "snapshot_date", "org_key").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("entities"), F.count_if("added").alias("added"))
    known = load_keyed(spark, data_dir, "organisation").select("org_key", "snapshot_date").distinct().withColumn(
        "_known", F.lit(True))
    orphans = F.when(F.col("_known").isNull() & (F.col("source_table") != "organisation"), F.col("entities")).otherwise(0)
    before = F.lag("entities").over(Window.partitionBy("source_table").orderBy("snapshot_date"))
    return (owners.join(known, ["org_key", "snapshot_date"], "left").groupBy("source_table", "snapshot_date")
            .agg(F.sum("rows").alias("row_count"), F.sum("entities").alias("entities"), F.sum("added").alias("added"),
                 F.sum(orphans).alias("orphans"))
            .withColumn("_before", before)
            .select("source_table", "snapshot_date", "row_count", "entities",
                    (F.col("row_count") - F.col("entities")).alias("repeated_rows"),
                    F.when(F.col("_before").isNotNull(), F.col("added")).alias("added"),
                    (F.col("_before") + F.col("added") - F.col("entities")).alias("gone"), "orphans"))
