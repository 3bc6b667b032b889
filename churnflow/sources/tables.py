"""Reading the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUBSCRIBER_MONTHS = "subscriber_months"
SCORE_REQUESTS = "score_requests"
CSV_LINES = "csv_lines"
PROFILE_LINES = "profile_lines"
COLUMN_ROLES = "column_roles"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``.  Filters and column
    selections applied later are pushed into the scan."""
    return spark.read.parquet(table_path(base_dir, name))
