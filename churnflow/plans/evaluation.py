"""Evaluation of a stand-in points rule whose metrics have exact answers.

The rule scores labelled rows from service calls, the international plan
and day minutes; scores tie often, which exercises tie handling in every
curve.  Every metric job reads the rule's scores, so each is a plain
aggregate over labelled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.gaps import numeric_missing
from churnflow.operators import metrics as m
from churnflow.plans.inputs import ROW_KEY, fitting_rows


def rule_points(calls: str = "numbercustomerservicecalls", plan: str = "internationalplan",
                minutes: str = "totaldayminutes"):
    """min(100, 10 * calls + 25 for an exact 'yes' plan + floor(minutes / 15))."""
    return F.least(
        F.lit(100),
        F.lit(10) * F.col(calls)
        + F.when(F.col(plan) == F.lit("yes"), F.lit(25)).otherwise(F.lit(0))
        + F.floor(F.col(minutes) / F.lit(15)).cast("int"),
    )


def rule_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """(row_id, market, label, score, prediction) for labelled rows whose
    service calls and day minutes are present."""
    df = fitting_rows(spark, base_dir).where(
        ~numeric_missing(F.col("numbercustomerservicecalls").cast("double"))
        & ~numeric_missing(F.col("totaldayminutes")))
    points = rule_points()
    return df.select(
        ROW_KEY, "market", "label",
        (points.cast("double") / F.lit(100.0)).alias("score"),
        F.when(points > 50, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, correct, wrong and the four confusion cells, one aggregate."""
    return m.confusion_counts(rule_scores(spark, base_dir))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision and recall (null on a zero denominator)."""
    return m.classification_metrics(confusion_counts(spark, base_dir))


def roc_area_hard(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC area of the 0/1 prediction, (TPR + TNR) / 2."""
    return confusion_counts(spark, base_dir).select(m.roc_area_hard_expr().alias("roc_area_hard"))


def pr_area_hard(spark: SparkSession, base_dir: str) -> DataFrame:
    """PR area of the 0/1 prediction."""
    return confusion_counts(spark, base_dir).select(m.pr_area_hard_expr().alias("pr_area_hard"))


def roc_area_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC area of the continuous score, ties as one point."""
    return m.curve_areas(rule_scores(spark, base_dir)).select("roc_area")


def pr_area_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact PR area of the continuous score, ties as one point."""
    return m.curve_areas(rule_scores(spark, base_dir)).select("pr_area")


def roc_area_binned(spark: SparkSession, base_dir: str, bins: int = 1000) -> DataFrame:
    """ROC area from at most ``bins`` score bins."""
    return m.roc_area_binned(rule_scores(spark, base_dir), bins=bins)


def confusion_cell_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scored row tagged with its confusion cell."""
    df = rule_scores(spark, base_dir)
    return df.select(
        ROW_KEY,
        m.confusion_cell(F.col("label"), F.col("prediction")).alias("cell"),
        (F.col("prediction") == F.col("label")).alias("agrees"),
    )


def metrics_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion cells, precision, recall and hard ROC area per market.
    A grouped aggregate, combined map-side, so the large market costs no
    more than its share of the scan."""
    counts = rule_scores(spark, base_dir).groupBy("market").agg(
        *m.confusion_aggs(F.col("label"), F.col("prediction")))
    return counts.select(
        "market", "total", "tp", "fp", "fn", "tn",
        m.precision_expr().alias("precision"), m.recall_expr().alias("recall"),
        m.roc_area_hard_expr().alias("roc_area_hard"),
    )
