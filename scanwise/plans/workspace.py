"""Where jobs keep the files they write between steps.

Jobs that must write files (checkpoints that cut lineage, exported CSV, streaming
counters) put them under the shared folder the cluster names in
spark.checkpoint.dir, never in a machine-local temporary folder: every executor
and a restarted driver must see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when none is configured."""
    path = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write files need a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/scanwise/{name}/{uuid.uuid4().hex}"
