"""Session-level helpers: where jobs put their outputs and scratch tables.

Jobs never invent machine-local folders.  Outputs that the caller does not
name go below the shared folder the cluster configures as
``spark.checkpoint.dir``; tests and local runs set that folder themselves.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a URI string.

    On a cluster the folder must be configured (``spark.checkpoint.dir``).  A
    local-mode session, where driver and executors share one machine, gets a
    fresh temporary folder when none is set.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        directory = sc.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that every "
            "executor can reach, or pass explicit output paths"
        )
    return directory.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/cinemetric/{name}-{uuid.uuid4().hex}"


def checkpointed(df, eager: bool = True):
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
