"""Readers: Parquet folders and globs, first-n-file scans, temp views and external tables."""

from cellwatch.sources.catalog import external_table, refresh_table, sql_over_temp_view
from cellwatch.sources.parquet import (
    list_files,
    read_table,
    scan_first_n_files,
    scan_parquet_dir,
    scan_parquet_glob,
)

__all__ = [
    "external_table",
    "list_files",
    "read_table",
    "refresh_table",
    "scan_first_n_files",
    "scan_parquet_dir",
    "scan_parquet_glob",
    "sql_over_temp_view",
]
