"""Session-level settings the jobs rely on.

Jobs that must cut lineage or keep state (checkpoints, streaming state,
stored snapshots) write under the shared folder named by the session's
``spark.checkpoint.dir``.  The library never invents a machine-local folder:
when the setting is missing it stops with an error that says what to set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_CONF = "tallyspark.work.dir"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether a shared checkpoint folder is configured for this session."""
    sc = spark.sparkContext
    return bool(sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach "
            "(for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``tallyspark.work.dir`` or under the configured checkpoint folder.

    Both outlive the session, unlike the folder that Spark makes in the checkpoint folder
    for each application.
    """
    conf = spark.conf.get(WORK_CONF, None)
    if conf:
        return conf.rstrip("/")
    return f"{(spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark)).rstrip('/')}/tallyspark-work"


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches ``pattern`` in whatever store it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
