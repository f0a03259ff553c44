"""Where jobs write intermediate and published tables.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session).  Only when that setting is unset -- a local session --
is a folder under the session's warehouse directory used and registered as the
checkpoint folder.  Every run takes a fresh sub-folder, so reruns never clear
anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job."""
    return f"{checkpoint_root(spark)}/strata/{job}/{uuid.uuid4().hex}"


def run_table(job: str) -> str:
    """A new catalog table name for one run of a job."""
    return f"{job}_{uuid.uuid4().hex}"
