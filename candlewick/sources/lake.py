"""Loading the lake's landed tables.

A lake root holds one Parquet dataset per table (``<root>/<name>.parquet``,
a file or a folder).  Every reader here is lazy: Spark prunes columns and
pushes filters into the scan when the plan runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables a lake root provides.
TABLES = (
    "listing", "index_bars", "quote_feed", "bronze_bars", "refined_rows",
    "object_keys", "run_requests", "quote_panel",
)


def table_path(root: str, name: str) -> str:
    """Location of a named table under a lake root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from a lake root."""
    return spark.read.parquet(table_path(root, name))
