"""Session helpers: where jobs keep their stores and checkpoints.

Jobs write their persistent tables and streaming checkpoints under one shared
folder that every executor can reach. The folder comes from the session: the
Spark setting ``spark.checkpoint.dir`` (what a cluster names as its shared
checkpoint folder), else the SparkContext's checkpoint directory. Only a
session with a local master (where one machine's disk is all there is) that
names no folder gets a fresh scratch folder as its checkpoint directory; on a
cluster a missing setting is an error, never a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SHARED_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session, without a trailing slash."""
    value = spark.conf.get(SHARED_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(SHARED_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="engagekit-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"No shared folder: set {SHARED_DIR_KEY} (or SparkContext.setCheckpointDir) "
            "to a folder every executor can read and write."
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/engagekit/runs/{name}-{uuid.uuid4().hex[:12]}"
