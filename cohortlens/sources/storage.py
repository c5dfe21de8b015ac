"""Small helpers over the cluster file system (folder listings).

They go through the Hadoop FileSystem of the session, so they work for any
shared store Spark can write to (HDFS, object stores, local folders).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def child_names(spark: SparkSession, path: str, with_file: str | None = None) -> list[str]:
    """Names of the sub-folders of ``path`` (optionally only those holding ``with_file``)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        if with_file is not None and not fs.exists(status.getPath().suffix("/" + with_file)):
            continue
        names.append(name)
    return sorted(names)
