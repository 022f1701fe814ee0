"""Where jobs write their tables: a folder every executor can reach.

Jobs that must write (a day-partitioned log table, reports, stream state)
take their output paths as arguments. The `(spark, data_dir)` jobs choose a
fresh folder under the session's `spark.checkpoint.dir`, which a cluster points
at shared storage; the library never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by all executors")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/trafficlens/{name}-{uuid.uuid4().hex}"
