"""Locating input tables and the shared work folder.

Input tables are one Parquet dataset per name under a tables folder that the
caller passes in. Output tables (prepared catalog, snapshots, quarantines,
stream checkpoints) go under the cluster's shared checkpoint folder, read
from the session's ``spark.checkpoint.dir`` setting, so that every executor
sees them and lost executors can re-read them instead of recomputing.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode (single machine)
    an unset setting is filled with a fresh folder of this process, which is
    also registered as the RDD checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_SETTING} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def lasting_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The place of a table that every run over ``tables_dir`` updates."""
    origin = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "tables", origin, name)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the re-read table.

    Re-reading cuts the lineage: later stages start from the written files,
    which survive executor loss.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that fit ``pattern``, on any file system Spark can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def materialize(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where a plan reuses an intermediate result or iterates: the result is
    computed a single time, later stages start from files every executor can
    read, and a lost executor costs a re-read instead of a recomputation.
    ``free_shuffles`` removes the shuffle files behind ``df`` as soon as the table
    is written; ask for it where they are large and ``df`` isn't used again.
    """
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        return write_table(df, run_dir(spark, name))
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def materialize_round(df: DataFrame, name: str, previous: str | None = None) -> tuple[DataFrame, str]:
    """One round of an iterative job: write ``df`` to a new folder, then
    remove the previous round's folder (made by this job in this run and no
    longer read by the new table). Returns the new table and its folder."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    table = write_table(df, path)
    if previous is not None:
        remove_own_folder(spark, previous)
    return table, path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same run (a finished
    round of an iterative job); never called on input or caller paths."""
    jvm = spark.sparkContext._jvm
    old = jvm.org.apache.hadoop.fs.Path(path)
    old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
