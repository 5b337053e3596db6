"""Session helpers: the shared work folder and fresh output folders in it."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staged tables and job outputs.

    The cluster names it in ``spark.checkpoint.dir`` (or via
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    gets a fresh folder of its own; on a cluster a machine-local folder would
    be invisible to the executors, so an unset setting is an error there.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="feedsmith-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the work folder."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None when it is remote."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the work folder and read it back.

    Cuts the lineage at a stable, shared copy: later stages that use the
    result twice read the same rows, and a lost executor costs a re-read, not
    a recomputation of everything upstream.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there, on any storage that Spark reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def batch_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete ``root/batch_id=<n>`` folders (those with ``_SUCCESS``).

    A listing of folder names through Hadoop's file system API: driver-side
    metadata only, no data is read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)
