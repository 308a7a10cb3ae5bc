"""cellwatch: batch analytics for smartphone battery telemetry on Apache Spark.

The package turns raw phone snapshots (``samples_raw``), the phone dimension
(``devices``) and a text export of snapshots (``samples_landing``) into cleaned
tables, laid-out warehouse tables, dashboard aggregates and dataset profiles.
Every function takes and returns Spark DataFrames; the caller owns the
``SparkSession``.
"""

__version__ = "0.1.0"
