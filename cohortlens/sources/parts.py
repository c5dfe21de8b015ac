"""Stored tables whose parts are replaced together.

A commit writes its parts into new folders and then, last, a small list that names the
folder of every part. Readers follow the newest finished list, so they see a whole
commit or none of it, and a job that stops at any moment leaves the table as it was.
Old folders stay until someone removes them (``unused_versions`` names them), so a reader
that began before a commit can finish. One job at a time may write to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.sources.storage import child_names

LIST_SCHEMA = "name string, part string, version string"
#: Spark writes this file into a folder when all else is there.
FINISHED = "_SUCCESS"


def stored_parts(spark: SparkSession, root: str) -> dict[tuple[str, str], str | None]:
    """The version of each (table name, part); None for a part that was replaced by no rows."""
    lists = child_names(spark, f"{root}/_parts", FINISHED)
    if not lists:
        return {}
    # A row per partition, so this is as short as a folder listing.
    rows = spark.read.schema(LIST_SCHEMA).json(f"{root}/_parts/{lists[-1]}").collect()
    return {(row.name, row.part): row.version for row in rows}


def replace_parts(spark: SparkSession, root: str, tables: dict[str, DataFrame], partition_by: list[str],
                  parts: list[str] | None = None) -> None:
    """Put the rows of ``tables`` (by name) in the place of the given parts, all in one commit.

    A part is named like its folder, ``snapshot_date=2021-05-02``. Parts given but without
    rows become empty; parts with rows are always replaced; without ``parts`` these tables
    are replaced whole.
    """
    listed = {key: version for key, version in stored_parts(spark, root).items()
              if parts is not None or key[0] not in tables}
    for name, rows in tables.items():
        listed |= {(name, part): None for part in parts or []}
        earlier = child_names(spark, f"{root}/{name}")
        version = f"{len(earlier):06d}"
        while f"version={version}" in earlier:
            version = f"{int(version) + 1:06d}"
        folder = f"{root}/{name}/version={version}"
        rows.write.partitionBy(*partition_by).parquet(folder)
        written = [""]
        for _ in partition_by:
            written = [f"{above}/{below}" for above in written for below in child_names(spark, folder + above)]
        listed |= {(name, part[1:]): version for part in written}
    number = 1 + max(map(int, child_names(spark, f"{root}/_parts")), default=0)
    rows = [(name, part, version) for (name, part), version in listed.items()]
    spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.json(f"{root}/_parts/{number:08d}")


def read_parts(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of a stored table; none before its first commit."""
    paths = [f"{root}/{name}/version={version}/{part}" for (table, part), version in stored_parts(spark, root).items()
             if table == name and version is not None]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(*paths).select(*schema.names)


def unused_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of a stored table that no part is read from any more."""
    used = {f"version={version}" for (table, _), version in stored_parts(spark, root).items() if table == name}
    return [f"{root}/{name}/{folder}" for folder in child_names(spark, f"{root}/{name}") if folder not in used]
