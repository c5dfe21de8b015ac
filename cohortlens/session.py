"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: adaptive execution (partition
# coalescing and skew-join splitting for the one very large organisation),
# ANSI arithmetic, UTC session time and dynamic partition overwrite so that a
# rerun of one snapshot replaces only that snapshot's folder. Python call-site
# capture for error messages is off: it costs several JVM round trips per
# column function while a plan is built, and the plans here are large.
DEFAULT_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortlens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset and pass the shared folder as
    ``checkpoint_dir`` (or set ``spark.checkpoint.dir`` in the cluster
    configuration); local runs pass a scratch folder of their own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.sources.partitionOverwriteMode", "spark.sql.session.timeZone"):
        spark.conf.set(key, DEFAULT_CONF[key])
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session gets a scratch one."""
    root = checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set the shared checkpoint folder of the cluster")
    # A single-machine session: its own scratch folder is shared by every
    # task, so one is made for this session and kept as its checkpoint dir.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
    return checkpoint_root(spark)


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    Used before a DataFrame is read by several jobs (a global statistic and
    then the rows), so the plan behind it runs once, and a lost executor
    re-reads the checkpoint instead of recomputing the plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Jobs that write tables (loaders, exports, incremental refresh, streams)
    use this when the caller gives no output path. Every executor must see the
    folder, so on a cluster the setting is required; only a local session
    gets a scratch folder of its own.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; pass an output folder or set the "
                "shared checkpoint folder of the cluster")
        root = ensure_checkpoint_dir(spark)
    return f"{root}/cohortlens/{job}/{uuid.uuid4().hex}"
