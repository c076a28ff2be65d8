"""Readers and writers: raw admission exports, landed API payloads, tables and CSV files."""

from wardlake.sources.admissions import read_admissions, standardize_headers
from wardlake.sources.files import (
    check_column_names,
    read_csv,
    read_table,
    table_path,
    write_csv,
    write_table,
)

__all__ = [
    "read_admissions",
    "standardize_headers",
    "check_column_names",
    "read_csv",
    "read_table",
    "table_path",
    "write_csv",
    "write_table",
]
