"""Relational building blocks: projections, filters, joins, aggregates, windows and ordering."""

from cellwatch.operators.aggregates import (
    count_rows,
    group_avg,
    group_count,
    group_count_distinct,
    reaggregate,
)
from cellwatch.operators.filters import (
    filter_date_range,
    filter_equals,
    filter_non_empty,
    filter_not_null,
    filter_threshold,
)
from cellwatch.operators.joins import join_fact_dimension
from cellwatch.operators.ordering import head_sample, order_by_keys, top_k
from cellwatch.operators.projection import clean_samples, project_rename
from cellwatch.operators.windows import share_of_total

__all__ = [
    "clean_samples",
    "count_rows",
    "filter_date_range",
    "filter_equals",
    "filter_non_empty",
    "filter_not_null",
    "filter_threshold",
    "group_avg",
    "group_count",
    "group_count_distinct",
    "head_sample",
    "join_fact_dimension",
    "order_by_keys",
    "project_rename",
    "reaggregate",
    "share_of_total",
    "top_k",
]
