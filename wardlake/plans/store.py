"""Stored silver shared by the reports of one session.

Views, reports and measures read silver, which is expensive to rebuild (a whole-row deduplication of the raw
export). As in the warehouse design, silver is written once to shared storage and every report reads the
stored table. The stored copy is reused while the raw input is unchanged: its signature is the number of
input files and a hash of their paths, sizes and modification times, computed from file metadata only.
"""

from __future__ import annotations

import dataclasses
import logging
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.plans.silver import SilverLoad, load_silver_full
from wardlake.schemas import SILVER
from wardlake.session import application_id, run_dir
from wardlake.sources.admissions import read_admissions
from wardlake.sources.files import read_table

log = logging.getLogger(__name__)
_lock = threading.Lock()
_stored: dict[tuple, SilverLoad] = {}


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, size and modification time of each file under ``path``, from file metadata only."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


def input_signature(spark: SparkSession, path: str) -> tuple:
    """(file count, hash of path, size and modification time) of the files under ``path``."""
    row = input_files(spark, path).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
    ).first()
    return (row["n"], str(row["h"]))


def stored_silver_load(spark: SparkSession, raw_path: str) -> SilverLoad:
    """The load that produced the stored silver of the raw export at ``raw_path`` (run on first use in this
    session, or again when the raw files changed or the stored folder is gone), with its row counts."""
    key = (application_id(spark), raw_path, input_signature(spark, raw_path))
    with _lock:
        load = _stored.get(key)
        if load is not None:
            try:
                return dataclasses.replace(load, table=read_table(spark, load.path, SILVER))
            except AnalysisException:
                log.info("stored silver at %s is gone; rebuilding it", load.path)
        path = run_dir(spark, "silver") + "/healthcare_cleaned"
        load = load_silver_full(spark, read_admissions(spark, raw_path), path)
        _stored[key] = load
        return load


def remember(spark: SparkSession, raw_path: str, load: SilverLoad) -> None:
    """Use the table a full silver load of ``raw_path`` just wrote as this session's stored silver."""
    key = (application_id(spark), raw_path, input_signature(spark, raw_path))
    with _lock:
        _stored[key] = load


def stored_silver(spark: SparkSession, raw_path: str) -> DataFrame:
    """Silver of the raw export at ``raw_path``, written on first use in this session and read back after."""
    return stored_silver_load(spark, raw_path).table
