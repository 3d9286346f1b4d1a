"""Where jobs keep what they write: stored tables, checkpoints, models and logs.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a fresh
temporary folder, which is also what tests use.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT_KEY = "tablesight.local.workdir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for everything this library writes."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for stored tables and checkpoints"
        )
    root = tempfile.mkdtemp(prefix="tablesight-")
    spark.conf.set(_LOCAL_ROOT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
