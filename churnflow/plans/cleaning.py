"""Loading and cleaning jobs over the labelled extract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators import cleaning as cl
from churnflow.plans.inputs import csv_lines, months, roles
from churnflow.roles import Roles
from churnflow.runtime import new_run_dir
from churnflow.sources.csv_lines import numeric_tokens_as_double, parse_csv_lines
from churnflow.sources.json_lines import read_json_run, write_json_run


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns as doubles with gaps filled by the table's own means."""
    r = roles(spark, base_dir)
    df = months(spark, base_dir).select("row_id", *r.numerics)
    return cl.impute_mean(df, r.numerics)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan columns with null or empty values filled by the table's own modes."""
    r = roles(spark, base_dir)
    df = months(spark, base_dir).select("row_id", *r.categoricals)
    return cl.impute_mode(df, r.categoricals)


@dataclass(frozen=True)
class CleanLoad:
    rows: DataFrame              # every row, numerics widened and filled, plans filled
    fills: cl.FillValues
    unlabelled: DataFrame        # rows whose label is null or empty, with a reason


def clean_extract(df: DataFrame, r: Roles, validate: bool = True) -> CleanLoad:
    """Widen numerics to double, fill numeric gaps with means and plan gaps
    with modes over the same table, then check in one pass that no filled
    column holds a gap.  The label is never filled; unlabelled rows are
    reported alongside."""
    fills = cl.fit_fill_values(df, r.numerics, r.categoricals)
    filled = cl.apply_fill_values(df, fills)
    if validate:
        cl.require_complete(filled, r, [*r.numerics, *r.categoricals])
    unlabelled, _ = cl.split_unlabelled(df, r.label)
    return CleanLoad(filled, fills, unlabelled)


def load_clean_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole extract, cleaned: every row and column, numerics as doubles.
    Unlabelled rows are reported under the shared folder."""
    return load_clean_subscribers_to(spark, base_dir, new_run_dir(spark, "clean-load"))


def load_clean_subscribers_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The cleaned extract; rows without a label are written to
    ``<out_dir>/unlabelled`` with the reason."""
    loaded = clean_extract(months(spark, base_dir), roles(spark, base_dir))
    loaded.unlabelled.select("row_id", "subscriber_id", "bill_month", "source_file", "reason") \
        .write.parquet(f"{out_dir}/unlabelled")
    return loaded.rows


def completeness_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the raw extract breaking the completeness rules, one pass."""
    return cl.completeness_violations(months(spark, base_dir), roles(spark, base_dir))


def quarantined_rows(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """(quarantine rows: row_id, subscriber_id, bill_month, source_file,
    reason; remaining rows unchanged)."""
    bad, good = cl.split_unlabelled(df, label)
    return bad.select("row_id", "subscriber_id", "bill_month", "source_file", "reason"), good


def quarantine_unlabelled(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write rows without a usable label to ``<out_dir>/quarantine`` and the
    rest to ``<out_dir>/labelled``; return the quarantine table."""
    r = roles(spark, base_dir)
    bad, good = quarantined_rows(months(spark, base_dir), r.label)
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    good.write.mode("errorifexists").parquet(f"{out_dir}/labelled")
    return spark.read.parquet(f"{out_dir}/quarantine")


def quarantine_unlabelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows set aside because their label is null or empty (not written)."""
    r = roles(spark, base_dir)
    return quarantined_rows(months(spark, base_dir), r.label)[0]


def drop_repeated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct row of the extract."""
    return cl.drop_repeated_rows(months(spark, base_dir))


def latest_subscriber_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subscriber and bill month, the latest extract (larger row_id on a tie)."""
    return cl.latest_per_key(months(spark, base_dir), ["subscriber_id", "bill_month"],
                             ["extracted_at", "row_id"])


def filter_null_rows(spark: SparkSession, base_dir: str,
                     column: str = "totalevecharge") -> DataFrame:
    """Rows whose ``column`` is null (NaN and empty text do not match)."""
    return months(spark, base_dir).where(F.col(column).isNull())


def filter_empty_strings(spark: SparkSession, base_dir: str,
                         column: str = "voicemailplan") -> DataFrame:
    """Rows whose text ``column`` is exactly the empty string."""
    return months(spark, base_dir).where(F.col(column) == F.lit(""))


def cast_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric fields of parsed CSV lines as doubles; junk text becomes null."""
    r = roles(spark, base_dir)
    parsed = parse_csv_lines(csv_lines(spark, base_dir), r)
    return numeric_tokens_as_double(parsed.tokens, r.numerics)


def json_export_roundtrip_in(spark: SparkSession, base_dir: str, root: str,
                             run_id: str) -> DataFrame:
    """Write the cleaned extract as JSON Lines under ``root/run_id`` and read
    it back under the same schema.  A second write with the same run id fails
    and leaves the first folder unchanged."""
    cleaned = load_clean_subscribers(spark, base_dir)
    write_json_run(cleaned, root, run_id)
    return read_json_run(spark, root, run_id, cleaned.schema)


def json_export_roundtrip(spark: SparkSession, base_dir: str,
                          run_id: str = "export-0001") -> DataFrame:
    """JSON Lines round trip of the cleaned extract under the shared folder."""
    return json_export_roundtrip_in(spark, base_dir, new_run_dir(spark, "json-export"), run_id)


def quarantine_unlabelled_rows_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine and labelled tables written under the shared folder."""
    return quarantine_unlabelled(spark, base_dir, new_run_dir(spark, "quarantine"))
