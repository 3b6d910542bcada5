"""Where jobs write: below the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir`` or the context's
checkpoint directory, else the SQL warehouse). Library code never picks a
machine-local temporary folder, and never overwrites or deletes a folder it
did not create in the same run: new results go to new folders, and tables
that change over runs are sequences of versions whose newest complete one
is read.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else a folder below the
    session's warehouse (both are cluster-wide locations)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/opskpi-runs"
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system (local,
    HDFS or object store) through Hadoop's FileSystem API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, set to :func:`shared_dir` when the
    session names none (so ``DataFrame.checkpoint`` works)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(base + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def child_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Names of the sub-folders of ``parent``, sorted; empty when missing."""
    if not path_exists(spark, parent):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def complete_children(spark: SparkSession, parent: str) -> list[str]:
    """Names of the sub-folders of ``parent`` whose write committed (they
    hold a ``_SUCCESS`` marker), sorted; empty when ``parent`` is missing."""
    if not path_exists(spark, parent):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(status.getPath().getName())
    return sorted(names)


def unique_name(prefix: str) -> str:
    """A folder name that sorts after earlier names with the same prefix
    and never collides with another writer's."""
    return f"{prefix}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
