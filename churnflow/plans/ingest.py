"""Ingest of raw subscriber CSV drops and JSON Lines profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnflow.roles import Roles
from churnflow.runtime import new_run_dir
from churnflow.plans.inputs import csv_lines, profile_lines, roles
from churnflow.sources.csv_lines import CsvParse, parse_csv_by_header, parse_csv_lines
from churnflow.sources.profile_json import malformed_counts, parse_profile_lines


def parse_subscriber_csv(spark: SparkSession, base_dir: str) -> CsvParse:
    return parse_csv_lines(csv_lines(spark, base_dir), roles(spark, base_dir))


def ingest_subscriber_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every well-formed data line of the CSV drops."""
    return parse_subscriber_csv(spark, base_dir).rows


def ingest_subscriber_csv_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Append typed rows to ``<out_dir>/rows``, write malformed lines to
    ``<out_dir>/quarantine`` and per-file line counts to
    ``<out_dir>/file_counts``; return the appended table."""
    return _write(parse_csv_lines(csv_lines(spark, base_dir), roles(spark, base_dir), persist=True), out_dir)


def ingest_csv_by_header_to(lines: DataFrame, r: Roles, out_dir: str) -> DataFrame:
    """As :func:`ingest_subscriber_csv_to`, for lines of files whose columns
    stand in any order; each file's header tells its own."""
    return _write(parse_csv_by_header(lines, r, persist=True), out_dir)


def _write(parsed: CsvParse, out_dir: str) -> DataFrame:
    try:
        parsed.rows.write.mode("append").parquet(f"{out_dir}/rows")
        parsed.quarantine.write.mode("append").parquet(f"{out_dir}/quarantine")
        parsed.file_counts.write.mode("append").parquet(f"{out_dir}/file_counts")
    finally:
        parsed.release()
    return parsed.rows.sparkSession.read.parquet(f"{out_dir}/rows")


def ingest_profile_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles under ``age INT, name STRING``, one row per non-blank line,
    malformed lines flagged and counted per file under the shared folder."""
    return ingest_profile_json_to(spark, base_dir, new_run_dir(spark, "profile-ingest"))


def ingest_profile_json_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the parsed profiles to ``<out_dir>/rows`` and the malformed lines
    per file to ``<out_dir>/file_counts``; return the rows."""
    parsed = parse_profile_lines(profile_lines(spark, base_dir))
    parsed.rows.write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    malformed_counts(rows).write.parquet(f"{out_dir}/file_counts")
    return rows


def malformed_profiles_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and malformed lines per profile file."""
    return parse_profile_lines(profile_lines(spark, base_dir)).malformed_per_file


def ingest_subscriber_csv_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed rows appended to a typed table under the shared folder."""
    return ingest_subscriber_csv_to(spark, base_dir, new_run_dir(spark, "csv-ingest"))


def csv_file_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CSV drop: parsed, skipped (blank or header) and quarantined lines."""
    return parse_subscriber_csv(spark, base_dir).file_counts


def csv_quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV lines set aside for a wrong field count, with their text."""
    return parse_subscriber_csv(spark, base_dir).quarantine
