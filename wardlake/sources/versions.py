"""Result tables that are replaced as a whole while others read them.

Each result goes to a folder of its own and is then published by one small marker file, so a reader finds either the
earlier result or the new one, never half of it. Earlier results stay where they are; delete them once no reader needs
them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.sources.files import read_table

_MARKER = "published_ns long, folder string"


def write_result(df: DataFrame, path: str, partition_by: Sequence[str] = (), file_rows: int = 0) -> str:
    """Write ``df`` as a new result at ``path``, unseen until :func:`switch_to` its folder. No file gets more than
    ``file_rows`` rows, if given."""
    folder = f"results/{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", file_rows).partitionBy(*partition_by).parquet(f"{path}/{folder}")
    return folder


def switch_to(spark: SparkSession, path: str, folder: str) -> None:
    """Make a written result the current one at ``path``."""
    marker = spark.createDataFrame([(time.time_ns(), folder)], _MARKER)
    marker.coalesce(1).write.mode("append").parquet(f"{path}/published")


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Make ``df`` the current result at ``path``."""
    switch_to(df.sparkSession, path, write_result(df, path, partition_by))


def current_folder(spark: SparkSession, path: str) -> str | None:
    """Where the current result at ``path`` lies, None if none was published."""
    try:
        markers = spark.read.schema(_MARKER).parquet(f"{path}/published")
    except AnalysisException:
        return None
    return f"{path}/{markers.agg(F.max_by('folder', 'published_ns')).first()[0]}"


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current result at ``path``, empty if none was published."""
    folder = current_folder(spark, path)
    return spark.createDataFrame([], schema) if folder is None else read_table(spark, folder, schema)
