"""Column-level profiles of a whole table.

Each profile is a fixed number of passes over the table regardless of its
width: one aggregate computes a measure for every column at once, and
per-value work uses ``explode`` of (column, value) pairs with map-side partial
aggregation before the shuffle.  Values are compared as text, using Spark's
cast to string (``78.0``, ``-65``, ``true``, ``2023-03-01 00:11:58``, ``NaN``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name fragments that suggest a time column (matched on the lower-cased name).
TIME_KEYWORDS = ("time", "date", "timestamp", "created", "day", "hour")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_FLOATING = (T.FloatType, T.DoubleType)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``column_name`` and SQL ``data_type``; reads no rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return _spark(df).createDataFrame(rows, "position int, column_name string, data_type string")


def _missing(field: T.StructField) -> F.Column:
    c = F.col(_q(field.name))
    if isinstance(field.dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Percent missing per column (null, and NaN for floating columns), 2 decimals.

    Keeps columns with any missing value, largest share first, then by name.
    One aggregate pass over the table.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    stacked = counts.select(
        "__rows",
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, f in enumerate(fields)])
        ).alias("c"),
    )
    return (
        stacked.where(F.col("c.missing") > 0)
        .select(
            F.col("c.column_name").alias("column_name"),
            F.round(F.lit(100.0) * F.col("c.missing") / F.col("__rows"), 2).alias("null_pct"),
        )
        .orderBy(F.col("null_pct").desc(), F.col("column_name"))
    )


def partition_key_candidates(
    df: DataFrame, order_by: str = "id", keywords: Sequence[str] = TIME_KEYWORDS
) -> DataFrame:
    """Columns whose lower-cased name contains a time keyword, their type and first non-null value as text.

    "First" is the value in the row with the smallest ``order_by`` among rows
    where the column is non-null; ``N/A`` when the column is all null.
    """
    fields = [f for f in df.schema.fields if any(k in f.name.lower() for k in keywords)]
    if not fields:
        return _spark(df).createDataFrame([], "column_name string, data_type string, first_value string")
    firsts = df.agg(
        *[
            F.min_by(F.col(_q(f.name)).cast("string"), F.when(F.col(_q(f.name)).isNotNull(), F.col(_q(order_by)))).alias(f"v{i}")
            for i, f in enumerate(fields)
        ]
    )
    stacked = firsts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.coalesce(F.col(f"v{i}"), F.lit("N/A")).alias("first_value"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("c")
    )
    return stacked.select("c.*")


def _value_pairs(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """(column_name, value, sort_num) for every non-null cell of ``fields``; value is text."""
    def sort_key(f: T.StructField) -> F.Column:
        c = F.col(_q(f.name))
        if isinstance(f.dataType, _NUMERIC):
            return c.cast("double")
        if isinstance(f.dataType, T.BooleanType):
            return c.cast("int").cast("double")
        return F.lit(None).cast("double")

    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(_q(f.name)).cast("string").alias("value"),
                sort_key(f).alias("sort_num"),
            )
            for f in fields
        ]
    )
    return df.select(F.explode(cells).alias("c")).select("c.*").where(F.col("value").isNotNull())


def _text_cells(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """(k, value) for every non-null cell of ``fields``: k is the field's index, value its text."""
    cells = F.array(
        *[F.struct(F.lit(i).alias("k"), F.col(_q(f.name)).cast("string").alias("value")) for i, f in enumerate(fields)]
    )
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def _with_names(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    names = F.array(*[F.lit(f.name) for f in fields])
    return df.withColumn("column_name", F.element_at(names, F.col("k") + 1))


def _screen(df: DataFrame, hi: int) -> list[T.StructField]:
    """Columns that may have between 1 and ``hi`` distinct non-null values.

    One aggregate pass hashes every non-null value into a 64-bucket bitmap
    per column (``bit_or`` of a one-hot long).  A column with at most ``hi``
    distinct values sets at most ``hi`` bits, so a column with more set bits
    certainly has more than ``hi`` values and is screened out; the screen
    never drops a candidate.  High-cardinality columns fill all 64 buckets.  Distinct native values and
    distinct text values coincide for the flat types profiled here.  Only the
    surviving columns are counted exactly.
    """
    fields = df.schema.fields
    if hi >= 64:
        return list(fields)
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(_q(f.name))
        bucket = F.pmod(F.xxhash64(c), F.lit(64)).cast("int")
        one_hot = F.when(c.isNotNull(), F.call_function("shiftleft", F.lit(1).cast("bigint"), bucket))
        aggs.append(F.bit_count(F.coalesce(F.bit_or(one_hot), F.lit(0).cast("bigint"))).alias(f"n{i}"))
    counts = df.agg(*aggs).first()
    return [f for i, f in enumerate(fields) if 1 <= counts[f"n{i}"] <= hi]


def cluster_key_candidates(df: DataFrame, lo: int = 2, hi: int = 50) -> DataFrame:
    """Columns with between ``lo`` and ``hi`` (inclusive) distinct non-null values, compared as text, and that count."""
    fields = _screen(df, hi)
    if not fields:
        return _spark(df).createDataFrame([], "column_name string, distinct_values bigint")
    counted = _text_cells(df, fields).distinct().groupBy("k").agg(F.count(F.lit(1)).alias("distinct_values"))
    kept = counted.where(F.col("distinct_values").between(lo, hi))
    return _with_names(kept, fields).select("column_name", "distinct_values")


def top_values(df: DataFrame, cols: Sequence[str] | None = None, k: int = 3, lo: int = 2, hi: int = 50) -> DataFrame:
    """The ``k`` most frequent non-null values (as text) of each column, with counts.

    ``cols`` defaults to the clustering candidates (``lo`` to ``hi`` distinct
    values).  Ties are broken by value text in code-point order.
    """
    if cols is None:
        fields = _screen(df, hi)
    else:
        fields = [df.schema[c] for c in cols]
    if not fields:
        return _spark(df).createDataFrame([], "column_name string, rank int, value string, count bigint")
    counts = _text_cells(df, fields).groupBy("k", "value").agg(F.count(F.lit(1)).alias("count"))
    by_column = Window.partitionBy("k")
    if cols is None:
        counts = counts.withColumn("n", F.count(F.lit(1)).over(by_column)).where(F.col("n").between(lo, hi))
    ranked = counts.withColumn("rank", F.row_number().over(by_column.orderBy(F.col("count").desc(), F.col("value"))))
    top = ranked.where(F.col("rank") <= k)
    return _with_names(top, fields).select("column_name", F.col("rank").cast("int"), "value", "count")


def _extreme(agg, f: T.StructField) -> F.Column:
    """Text of the min or max of a column in its own order.

    For floating columns ties between values that compare equal (-0.0 and
    0.0) are broken by their text, so the answer never depends on row order.
    """
    c = F.col(_q(f.name))
    if isinstance(f.dataType, _FLOATING):
        return agg(F.when(c.isNotNull(), F.struct(c.alias("v"), c.cast("string").alias("t"))))["t"]
    return agg(c).cast("string")


def column_summary(df: DataFrame) -> DataFrame:
    """Per column: non-null count, distinct count, most frequent value, mean, minimum and maximum.

    ``mean`` is set for numeric columns only.  ``top_value`` breaks ties by the
    smallest value in the column's own order; ``min_value`` and ``max_value``
    use that order too (false < true, NaN above every number).  Values are
    reported as text.  Two passes: one aggregate for counts and extremes, and
    one (column, value) count with partial aggregation for distinct counts
    and modes.
    """
    fields = df.schema.fields
    basics = df.agg(
        *[
            F.struct(
                F.count(F.col(_q(f.name))).alias("non_null"),
                (F.avg(F.col(_q(f.name))) if isinstance(f.dataType, _NUMERIC) else F.lit(None).cast("double")).alias("mean"),
                _extreme(F.min, f).alias("min_value"),
                _extreme(F.max, f).alias("max_value"),
            ).alias(f"b{i}")
            for i, f in enumerate(fields)
        ]
    )
    basics = basics.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), F.col(f"b{i}.*")) for i, f in enumerate(fields)]
            )
        ).alias("c")
    ).select("c.*")
    counts = _value_pairs(df, fields).groupBy("column_name", "value", "sort_num").agg(F.count(F.lit(1)).alias("n"))
    # The smallest of (-count, value) is the most frequent value, ties broken by the value's order.
    per_col = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct((-F.col("n")).alias("rank"), "sort_num", "value"))["value"].alias("top_value"),
    )
    out = (
        basics.join(per_col, "column_name", "left")
        .select(
            "pos",
            "column_name",
            F.col("non_null").cast("bigint").alias("non_null"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
            "top_value",
            "mean",
            "min_value",
            "max_value",
        )
    )
    return out.orderBy("pos").drop("pos")


# ---------------------------------------------------------------- DuckDB statements
# Statements over the view ``samples_raw`` that state what the profiles return for
# the raw sample table; they are generated from its declared columns.


def _duck_text(name: str, sql_type: str) -> str:
    """DuckDB text of a value as Spark casts it: NaN spelled ``NaN``, booleans lower case."""
    col = f'"{name}"'
    if sql_type == "double":
        return f"CASE WHEN isnan({col}) THEN 'NaN' ELSE CAST({col} AS VARCHAR) END"
    if sql_type == "boolean":
        return f"CASE WHEN {col} THEN 'true' ELSE 'false' END"
    if sql_type == "timestamp_ntz":
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({col} AS VARCHAR)"


def describe_schema_sql(columns: Sequence[tuple[str, str]]) -> str:
    """DuckDB statement listing ``columns`` as describe_schema does."""
    rows = " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{n}' AS column_name, '{t}' AS data_type" for i, (n, t) in enumerate(columns)
    )
    return f"SELECT CAST(position AS INTEGER) AS position, column_name, data_type FROM ({rows})"


def null_profile_sql(columns: Sequence[tuple[str, str]], table: str = "samples_raw") -> str:
    """DuckDB statement of null_profile over ``table``."""
    def missing(n: str, t: str) -> str:
        cond = f'"{n}" IS NULL' + (f' OR isnan("{n}")' if t == "double" else "")
        return f"SELECT '{n}' AS column_name, count_if({cond}) AS missing, count(*) AS n FROM {table}"

    parts = " UNION ALL ".join(missing(n, t) for n, t in columns)
    return (
        f"SELECT column_name, round(missing * 10000.0 / n) / 100 AS null_pct FROM ({parts}) "
        "WHERE missing > 0 ORDER BY null_pct DESC, column_name"
    )


def partition_key_candidates_sql(columns: Sequence[tuple[str, str]], order_by: str = "id", table: str = "samples_raw") -> str:
    """DuckDB statement of partition_key_candidates over ``table``."""
    chosen = [(n, t) for n, t in columns if any(k in n.lower() for k in TIME_KEYWORDS)]
    parts = " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, '{t}' AS data_type, "
        f"coalesce((SELECT {_duck_text(n, t)} FROM {table} WHERE \"{n}\" IS NOT NULL ORDER BY {order_by} LIMIT 1), 'N/A') "
        "AS first_value"
        for n, t in chosen
    )
    return f"SELECT * FROM ({parts})"


def _value_counts_sql(columns: Sequence[tuple[str, str]], table: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, {_duck_text(n, t)} AS value FROM {table} WHERE \"{n}\" IS NOT NULL"
        for n, t in columns
    )
    return f"SELECT column_name, value, count(*) AS count FROM ({parts}) GROUP BY column_name, value"


def cluster_key_candidates_sql(columns: Sequence[tuple[str, str]], lo: int = 2, hi: int = 50, table: str = "samples_raw") -> str:
    """DuckDB statement of cluster_key_candidates over ``table``."""
    return (
        f"SELECT column_name, count(*) AS distinct_values FROM ({_value_counts_sql(columns, table)}) "
        f"GROUP BY column_name HAVING count(*) BETWEEN {lo} AND {hi}"
    )


def top_values_sql(columns: Sequence[tuple[str, str]], k: int = 3, lo: int = 2, hi: int = 50, table: str = "samples_raw") -> str:
    """DuckDB statement of top_values over ``table``."""
    return f"""
WITH counts AS ({_value_counts_sql(columns, table)}),
sizes AS (SELECT column_name, count(*) AS n FROM counts GROUP BY column_name)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT c.column_name, c.value, c.count,
         row_number() OVER (PARTITION BY c.column_name ORDER BY c.count DESC, c.value) AS rank
  FROM counts c JOIN sizes s USING (column_name) WHERE s.n BETWEEN {lo} AND {hi}
) WHERE rank <= {k}
"""


def column_summary_sql(columns: Sequence[tuple[str, str]], table: str = "samples_raw") -> str:
    """DuckDB statement of column_summary over ``table``."""
    numeric = {"bigint", "int", "double"}

    def one(n: str, t: str) -> str:
        col = f'"{n}"'
        text = _duck_text(n, t).replace(col, "v")
        mean = f"avg({col})" if t in numeric else "CAST(NULL AS DOUBLE)"
        top = (
            f"(SELECT {text} FROM (SELECT {col} AS v, count(*) AS c FROM {table} WHERE {col} IS NOT NULL GROUP BY v) "
            "ORDER BY c DESC, v LIMIT 1)"
        )
        # Extremes by ordering, not min()/max(): the engine may answer those from
        # Parquet statistics, which record a zero minimum as -0.0.
        finite = f"{col} IS NOT NULL" + (f" AND NOT isnan({col})" if t == "double" else "")
        own = _duck_text(n, t)
        lowest = f"(SELECT {own} FROM {table} WHERE {finite} ORDER BY {col}, {own} LIMIT 1)"
        highest = f"(SELECT {own} FROM {table} WHERE {finite} ORDER BY {col} DESC, {own} DESC LIMIT 1)"
        if t == "double":
            lowest = f"coalesce({lowest}, CASE WHEN bool_or(isnan({col})) THEN 'NaN' END)"
            highest = f"CASE WHEN bool_or(isnan({col})) THEN 'NaN' ELSE {highest} END"
        return (
            f"SELECT '{n}' AS column_name, count({col}) AS non_null, count(DISTINCT {own}) AS distinct_values, "
            f"{top} AS top_value, {mean} AS mean, {lowest} AS min_value, {highest} AS max_value FROM {table}"
        )

    return " UNION ALL ".join(one(n, t) for n, t in columns)
