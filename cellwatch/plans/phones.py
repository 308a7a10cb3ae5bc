"""The devices dimension with one row per phone and one spelling per brand."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space at either end, in the sense of Unicode.
_ENDS = r"^[\t-\r \x85\p{Z}]+|[\t-\r \x85\p{Z}]+\z"


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each brand's composed form, and the form that all its spellings share."""
    for batch in batches:
        composed = [unicodedata.normalize("NFC", b) for b in batch.column("brand").to_pylist()]
        shared = [unicodedata.normalize("NFC", b.upper().lower()) for b in composed]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(composed, pa.string()), pa.array(shared, pa.string())], names=[*batch.schema.names, "composed", "shared"])


def clean_devices(devices: DataFrame) -> DataFrame:
    """One row per ``id``, with brands that differ only in case, composition or outer white space made one.

    A phone keeps its latest row by ``updated_at``, or ``created_at`` where that is null;
    rows without either are oldest.  Ties go to the greatest ``os_version``, ``brand``,
    ``model``, then the other columns in order, nulls lowest.  A brand is written as most
    phones have it, ties by code point; an empty or blank one becomes null.
    """
    first = ("os_version", "brand", "model")
    order = F.struct(F.coalesce("updated_at", "created_at").alias("at"), *first, *(c for c in devices.columns if c not in ("id", *first)))
    latest = devices.groupBy("id").agg(F.max(order).alias("row")).select(*("id" if c == "id" else f"row.{c}" for c in devices.columns))
    trimmed = latest.withColumn("brand", F.nullif(F.regexp_replace("brand", _ENDS, ""), F.lit("")))

    # Only distinct brands are composed and compared, with the number of phones that have them.
    found = trimmed.where("brand IS NOT NULL").groupBy("brand").agg(F.count(F.lit(1)).alias("phones"))
    found = found.mapInArrow(_compose, "brand string, phones bigint, composed string, shared string")
    forms = found.groupBy("shared", "composed").agg(F.sum("phones").alias("phones"))
    chosen = forms.groupBy("shared").agg(F.min_by("composed", F.struct(-F.col("phones"), "composed")).alias("spelling"))
    spellings = found.join(chosen, "shared").select("brand", "spelling")
    return trimmed.join(spellings, "brand", "left").withColumn("brand", F.col("spelling")).select(*devices.columns)


# DuckDB statement for clean_devices.
CLEAN_DEVICES_SQL = r"""
WITH latest AS (
  SELECT * REPLACE (nullif(regexp_replace(brand, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+\z', '', 'g'), '') AS brand)
  FROM (
    SELECT * FROM devices
    QUALIFY row_number() OVER (
      PARTITION BY id
      ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, os_version DESC NULLS LAST, brand DESC NULLS LAST, model DESC NULLS LAST,
               uuid DESC NULLS LAST, manufacturer DESC NULLS LAST, is_root DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST
    ) = 1
  )
),
forms AS (SELECT lower(nfc_normalize(brand)) AS shared, nfc_normalize(brand) AS composed, count(*) AS phones FROM latest WHERE brand IS NOT NULL GROUP BY ALL),
chosen AS (SELECT shared, composed FROM forms QUALIFY row_number() OVER (PARTITION BY shared ORDER BY phones DESC, composed) = 1)
SELECT id, uuid, model, manufacturer, composed AS brand, os_version, is_root, created_at, updated_at
FROM latest LEFT JOIN chosen ON lower(nfc_normalize(brand)) = shared
"""
