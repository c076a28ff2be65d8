"""Table and CSV sinks and sources.

Tables default to Parquet. Every write replaces earlier output at its path (a rerun after a failure never
appends), and partitioned writes use static overwrite so a rerun leaves no stale partition behind.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardlake.schemas import FORBIDDEN_NAME_CHARS
from wardlake.session import run_dir

log = logging.getLogger(__name__)

# CSV dialect used for every CSV we write and read back: quotes are doubled inside quoted values, padding is
# kept, a NULL is an empty unquoted field and an empty string is written as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# Quoted values may hold line breaks, and then one task reads a whole file, so no file gets more rows than this.
CSV_FILE_ROWS = 500_000
# On read, an unquoted empty field is reported with this marker and then turned into NULL, while a quoted
# empty field stays an empty string.
_NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables (a file or a folder of part files)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def check_column_names(
    df: DataFrame, forbidden: Sequence[str] = FORBIDDEN_NAME_CHARS
) -> list[tuple[str, str]]:
    """Warn once per column name and forbidden character (space , ; { } ( ) newline tab =).

    Returns the offending (column, character) pairs; the caller's write still proceeds.
    """
    found = [(name, ch) for name in df.columns for ch in forbidden if ch in name]
    for name, ch in found:
        log.warning("column %r contains the character %r, which strict table formats reject", name, ch)
    return found


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    on_bad_names: str = "warn",
) -> None:
    """Write ``df`` as a table at ``path``, replacing earlier output.

    With ``partition_by`` the table is split into one folder per value. Each task writes its own files, so
    file sizes follow the upstream partitions (which adaptive execution coalesces to its advisory size).
    """
    if on_bad_names == "warn":
        check_column_names(df)
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a table written by :func:`write_table`.

    With ``schema`` the columns come back in that order (partition columns otherwise move last), and an
    empty partitioned table still has its columns.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def materialize(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, for rows that several later steps need. A lost
    executor repeats none of the steps before it."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Write CSV part files with a header, replacing earlier output; NULL becomes an empty field. :func:`read_csv` reads them
    with any ``compression`` that Spark knows, such as ``gzip``.

    ``single_file`` gathers the rows into one file; use it only for output of a known small size.
    """
    out = df.coalesce(1).write if single_file else df.write.option("maxRecordsPerFile", CSV_FILE_ROWS)
    out.mode("overwrite").options(**CSV_WRITE_OPTIONS, compression=compression).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = False,
    infer_schema: bool = False,
) -> DataFrame:
    """Read CSV files with a header in the dialect of :func:`write_csv`.

    Without ``schema`` every column is text, or with ``infer_schema`` its type is inferred at the cost of an
    extra pass over the files. ``multi_line`` is needed only when quoted values contain line breaks; it
    stops a file from being split across tasks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
