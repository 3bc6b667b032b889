"""Learning which subscribers leave next month, and listing whom to call."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.ml import training as tr
from churnflow.ml.bundle import load_bundle, save_bundle
from churnflow.ml.preprocess import full_recipe
from churnflow.operators.cleaning import latest_per_key
from churnflow.operators.history import CHARGES, month_number
from churnflow.plans.scoring import score_table
from churnflow.roles import Roles

REG_PARAM = 0.01
MAX_ITER = 100
CALLS_PER_MARKET = 20


def _latest(raw: DataFrame, r: Roles) -> DataFrame:
    columns = ["subscriber_id", "bill_month", "market", "extracted_at", "row_id", r.label, *r.features]
    return latest_per_key(raw.select(*columns), ["subscriber_id", "bill_month"], ["extracted_at", "row_id"])


def _stayed(df: DataFrame, r: Roles) -> DataFrame:
    return df.where(~F.col(r.label).eqNullSafe(r.positive))


def rows_before_outcome(raw: DataFrame, r: Roles) -> DataFrame:
    """Months in which a subscriber stayed, labelled by what the next calendar
    month's row says; months without such a row are left out.

    A window over a subscriber's few months finds the next one, without a join."""
    following = Window.partitionBy("subscriber_id").orderBy(month_number("bill_month")).rangeBetween(1, 1)
    rows = _stayed(_latest(raw, r).withColumn("outcome", F.max(r.label).over(following)), r)
    return rows.where(F.col("outcome").isin(r.positive, r.negative)).withColumn(
        "label", (F.col("outcome") == r.positive).cast("double")).drop("outcome")


def learn_leavers(raw: DataFrame, r: Roles, bundle_root: str) -> str:
    """Fit the model of next month's leavers and save it with its preprocessing;
    returns the saved version."""
    train = rows_before_outcome(raw, r).select("label", *r.features).persist()
    try:
        pre, model = tr.fit_pipeline(full_recipe(r), train, REG_PARAM, MAX_ITER)
    finally:
        train.unpersist()
    return save_bundle(raw.sparkSession, bundle_root, pre, model)


def write_call_list(raw: DataFrame, r: Roles, bundle_root: str, out_dir: str,
                    size: int = CALLS_PER_MARKET) -> None:
    """List, per market, the subscribers of the newest month whose loss would cost
    most: the chance that they leave times their charges.

    The list goes to ``<out_dir>/listed``; subscribers with a plan value unknown to
    the model cannot be scored and go to ``<out_dir>/unscored``.  Every task keeps
    only its own best of a market before markets meet."""
    newest = raw.agg(F.max("bill_month")).first()[0]
    rows = _stayed(_latest(raw.where(F.col("bill_month") == F.lit(newest)), r), r)
    scored = score_table(load_bundle(raw.sparkSession, bundle_root), rows)
    charges = sum((F.col(c) for c in CHARGES[1:]), F.col(CHARGES[0]))
    best = Window.partitionBy("market").orderBy(F.desc("expected_loss"), "subscriber_id")
    listed = scored.rows.withColumn("expected_loss", F.col("probability") * charges).withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= size)
    scored.uncoded.select("market", "subscriber_id", *r.categoricals).write.parquet(f"{out_dir}/unscored")
    listed.select("market", "place", "subscriber_id", "probability", "expected_loss").write.parquet(
        f"{out_dir}/listed")
