"""Session settings and the shared working folder of the jobs.

Jobs that write tables (gold commits, the voucher log, stream checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor. Only a local-mode
session with no such setting gets a private folder, so that tests and
laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC time, ANSI semantics and adaptive
# execution (runtime broadcast choice, skew splitting, partition coalescing).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Let a join reuse a partitioning on a subset of its keys (the targeting
    # job partitions events by number and salt, then joins on those plus the
    # event key) instead of shuffling the wide rows again.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "voucherlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a private folder
    is created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="voucherlake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def remove_checkpoint(df: DataFrame) -> None:
    """Delete the stored rows of ``df``, the result of a ``checkpoint()`` of this run.

    Spark keeps such files until someone deletes them, so a stream that
    checkpoints in every micro-batch would fill the disk. ``df`` and what is
    derived from it cannot be read afterwards.
    """
    stored = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if stored.isDefined():
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(stored.get())
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
