"""The shared work folder of a session: checkpoints, table versions and stream state.

On a cluster the folder is the one named by ``spark.checkpoint.dir`` (a shared
file system).  Only a local-mode session without that setting gets a fresh
folder of its own, made for the run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a run-local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the work folder for one run's files."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df, purpose: str):
    """Write ``df`` as a parquet table in a fresh folder under the work folder and
    read it back: the plan restarts from there (a lineage cut that survives the
    loss of executors, and reads back as fast as any parquet table)."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
