"""Where jobs keep the tables they write.

Jobs that write (silver loads, exports, stream sinks and checkpoints) put their output under the shared
folder the cluster names in ``spark.checkpoint.dir``, in a new sub-folder per run, so reruns never collide
and every executor can reach the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables, from ``spark.checkpoint.dir`` (or the folder set
    with ``SparkContext.setCheckpointDir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/wardlake/{job}-{uuid.uuid4().hex}"


def application_id(spark: SparkSession) -> str:
    """Identifier of the running Spark application."""
    app = spark.conf.get("spark.app.id", None)
    return app if app else spark.sparkContext.applicationId
