"""Writers: Parquet datasets, laid-out catalog tables, views, CSV, JDBC and incremental publishing."""
from cellwatch.sinks.tables import (
    create_or_replace_view,
    ctas_clustered,
    ctas_partitioned_clustered,
    materialize_daily_views,
    range_partitioned_table,
)

__all__ = [
    "create_or_replace_view",
    "ctas_clustered",
    "ctas_partitioned_clustered",
    "materialize_daily_views",
    "range_partitioned_table",
]
