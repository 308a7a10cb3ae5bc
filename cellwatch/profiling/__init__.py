"""Dataset profiling: file inventories and footers, schemas, null shares, key candidates and value summaries."""

from cellwatch.profiling.columns import (
    cluster_key_candidates,
    column_summary,
    describe_schema,
    null_profile,
    partition_key_candidates,
    top_values,
)
from cellwatch.profiling.files import (
    file_inventory,
    file_summary,
    folder_summary,
    load_progress,
    parquet_footers,
)

__all__ = [
    "cluster_key_candidates",
    "column_summary",
    "describe_schema",
    "file_inventory",
    "file_summary",
    "folder_summary",
    "load_progress",
    "null_profile",
    "parquet_footers",
    "partition_key_candidates",
    "top_values",
]
