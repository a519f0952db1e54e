"""The shared folder where jobs write intermediate and output tables.

On a cluster this must be storage every executor can reach, so the folder is
taken from the session's ``spark.checkpoint.dir`` setting rather than from a
machine-local temporary directory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, or one in its warehouse if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(current.rstrip("/")) if current else os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let the session cut lineage in its shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder under the work root where ``job`` keeps its tables from run to run."""
    return os.path.join(work_root(spark), "tillroll", job, "tables")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder name under the work root for one run of ``job``."""
    return os.path.join(work_root(spark), "tillroll", job, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system when it is reachable."""
    try:
        hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))
    except (AttributeError, TypeError):
        # Sessions without JVM access (such as Spark Connect) see local paths only.
        return os.path.exists(path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it; None if it is in a store that only Spark reaches."""
    try:
        hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        uri = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    except (AttributeError, TypeError):
        # Sessions without JVM access (such as Spark Connect) may run on another machine.
        return None
    return uri.getPath() if uri.getScheme() == "file" else None
