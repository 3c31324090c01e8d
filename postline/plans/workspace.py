"""Where jobs keep their outputs, checkpoints and state.

Everything a job writes for itself goes under the shared folder the cluster
names in ``spark.checkpoint.dir`` (read from the session, never set here), so
it survives the loss of any executor and is visible to all of them.  A
session without such a folder gets an error.  Each run takes a fresh sub-folder, so
runs never see each other's files and nothing has to be cleared first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
