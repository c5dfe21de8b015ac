"""Upserts into a stored table partitioned by a few low-cardinality columns.

A batch replaces, inside the partitions it touches, the rows whose keys it
holds; every other partition is left as it is, so a batch costs the size of
the partitions it touches, not of the table. The merged partitions are written
beside the old ones and take their place in one commit, so a batch that is
replayed after a stop starts from the table as it was before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens.sources.parts import read_parts, replace_parts


def upsert_partitions(root: str, name: str, batch: DataFrame, keys: list[str], partitions: list[str]) -> None:
    """Replace the rows of ``batch``'s keys in the partitions it touches.

    ``partitions`` must be among ``keys``, so a key lives in one partition.
    """
    spark = batch.sparkSession
    # The touched partitions are few (one per fiscal year and wave), so
    # the semi join prunes the read to them.
    touched = batch.select(*partitions).distinct()
    kept = (read_parts(spark, root, name, batch.schema).join(touched, partitions, "left_semi")
            .join(batch.select(*keys), keys, "left_anti"))
    replace_parts(spark, root, {name: kept.unionByName(batch)}, partitions, [])
