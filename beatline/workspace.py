"""Where jobs write their tables: under the cluster's shared checkpoint folder.

Jobs never pick a machine-local folder. The base is the session's checkpoint
directory (``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``), which
on a cluster names shared storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("no checkpoint folder configured: set spark.checkpoint.dir to shared storage")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/beatline/{name}-{uuid.uuid4().hex}"
