"""The tables a job reads, and the row sets most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators.cleaning import labelled_rows, with_label
from churnflow.operators.splits import with_split
from churnflow.roles import Roles
from churnflow.sources.tables import (
    COLUMN_ROLES,
    CSV_LINES,
    PROFILE_LINES,
    SCORE_REQUESTS,
    SUBSCRIBER_MONTHS,
    read_table,
)

ROW_KEY = "row_id"


def months(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SUBSCRIBER_MONTHS)


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SCORE_REQUESTS)


def csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CSV_LINES)


def profile_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PROFILE_LINES)


def roles(spark: SparkSession, base_dir: str) -> Roles:
    return Roles.from_table(read_table(spark, base_dir, COLUMN_ROLES))


def fitting_rows(spark: SparkSession, base_dir: str, r: Roles | None = None) -> DataFrame:
    """Rows labelled exactly with the positive or negative class, with ``label``."""
    r = r or roles(spark, base_dir)
    return with_label(labelled_rows(months(spark, base_dir), r), r)


def split_rows(spark: SparkSession, base_dir: str, r: Roles | None = None) -> DataFrame:
    """Fitting rows with their 80/20 part in ``split``."""
    return with_split(fitting_rows(spark, base_dir, r), ROW_KEY)


def train_part(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def holdout_part(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "holdout")
