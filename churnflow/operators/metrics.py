"""Evaluation of predictions against labels.

Counts are one aggregate (never one action per cell).  Curve areas over a
continuous score aggregate rows per distinct score and accumulate those
counts with :func:`churnflow.operators.ordered.running_totals`, so no task
ever holds all scores.  Ratios with a zero denominator are null.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.operators.ordered import running_totals

CONFUSION_COLUMNS = ("total", "correct", "wrong", "tp", "fp", "fn", "tn")


def confusion_cell(label: Column, prediction: Column, positive: float = 1.0) -> Column:
    """'TP', 'FP', 'FN' or 'TN' for one row."""
    lp = label == F.lit(positive)
    pp = prediction == F.lit(positive)
    return (
        F.when(lp & pp, F.lit("TP")).when(~lp & pp, F.lit("FP"))
        .when(lp & ~pp, F.lit("FN")).when(~lp & ~pp, F.lit("TN"))
    )


def confusion_aggs(label: Column, prediction: Column, positive: float = 1.0) -> list[Column]:
    lp = label == F.lit(positive)
    pp = prediction == F.lit(positive)
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(prediction == label).alias("correct"),
        F.count_if(prediction != label).alias("wrong"),
        F.count_if(lp & pp).alias("tp"),
        F.count_if(~lp & pp).alias("fp"),
        F.count_if(lp & ~pp).alias("fn"),
        F.count_if(~lp & ~pp).alias("tn"),
    ]


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     positive: float = 1.0) -> DataFrame:
    """One row: total, correct, wrong, tp, fp, fn, tn."""
    return df.agg(*confusion_aggs(F.col(label), F.col(prediction), positive))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def precision_expr() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_expr() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def accuracy_expr() -> Column:
    return ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))


def roc_area_hard_expr() -> Column:
    """Trapezoid ROC area of a 0/1 prediction: (TPR + TNR) / 2; null when a
    class is absent."""
    tpr = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    return (tpr + tnr) / F.lit(2.0)


def pr_area_hard_expr() -> Column:
    """Trapezoid PR area of a 0/1 prediction through (0, Q), (R, Q), (1, s):
    R*Q + (1-R)(Q+s)/2; s without predicted positives; null without positives."""
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    pos = F.col("tp") + F.col("fn")
    s = ratio(pos, total)
    r = ratio(F.col("tp"), pos)
    q = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    area = r * q + (F.lit(1.0) - r) * (q + s) / F.lit(2.0)
    return F.when(pos > 0, F.when(F.col("tp") + F.col("fp") == 0, s).otherwise(area))


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision and recall from a confusion-count row."""
    return counts.select(
        accuracy_expr().alias("accuracy"),
        precision_expr().alias("precision"),
        recall_expr().alias("recall"),
    )


def score_counts(df: DataFrame, label: str, score: str, positive: float = 1.0) -> DataFrame:
    """(score, pos, neg): labelled rows per distinct score, partially aggregated."""
    lp = F.col(label) == F.lit(positive)
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("score"))
        .agg(F.count_if(lp).alias("pos"), F.count_if(~lp).alias("neg"))
    )


def _one_row(counts: DataFrame, compute) -> DataFrame:
    """Evaluate a one-row result over ``counts`` with the counts computed
    once: the result reads them in several branches (range cuts, range
    totals, windows, totals), which would otherwise each rescan the input."""
    spark = counts.sparkSession
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = compute(counts)
        row = result.first()
    finally:
        counts.unpersist()
    return spark.createDataFrame([tuple(row)], result.schema)


def curve_areas(df: DataFrame, label: str = "label", score: str = "score",
                positive: float = 1.0) -> DataFrame:
    """Exact ROC and PR areas of a continuous score; tied scores form one
    curve point.  One row: roc_area, pr_area."""
    return _one_row(score_counts(df, label, score, positive), curve_areas_from_counts)


def curve_areas_from_counts(counts: DataFrame) -> DataFrame:
    """Areas from (score, pos, neg) rows, one per distinct score.

    ROC: the share of (positive, negative) pairs ordered correctly, ties
    counting one half.  PR: trapezoids through (R(t), Q(t)) for each distinct
    score t in descending order, starting at (0, Q(t1))."""
    cum = running_totals(counts, "score", ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    rows = cum.crossJoin(F.broadcast(totals))
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    # Rows scoring at or above this threshold, and strictly above it.
    tp = P - F.col("cum_pos") + pos
    fp = N - F.col("cum_neg") + neg
    tp_prev = tp - pos
    fp_prev = fp - neg
    recall = F.try_divide(tp, P)
    recall_prev = F.try_divide(tp_prev, P)
    prec = F.try_divide(tp, tp + fp)
    prec_prev = F.when(tp_prev + fp_prev > 0, F.try_divide(tp_prev, tp_prev + fp_prev)).otherwise(prec)
    negs_below = F.col("cum_neg").cast("double") - neg
    agg = rows.agg(
        F.sum(pos * (negs_below + neg / F.lit(2.0))).alias("__roc_num"),
        F.sum((recall - recall_prev) * (prec + prec_prev) / F.lit(2.0)).alias("__pr"),
        F.first("P").alias("__P"), F.first("N").alias("__N"),
    )
    # An empty input leaves P and N null, so both areas are null.
    return agg.select(
        F.when((F.col("__P") > 0) & (F.col("__N") > 0),
               F.try_divide(F.col("__roc_num"),
                            F.col("__P").cast("double") * F.col("__N").cast("double")))
        .alias("roc_area"),
        F.when(F.col("__P") > 0, F.col("__pr")).alias("pr_area"),
    )


def scored_summary(df: DataFrame, label: str, score: str, threshold: float = 0.5,
                   positive: float = 1.0) -> DataFrame:
    """One row: tp, fp, fn, tn of "positive when the score is above the
    threshold", roc_area and pr_area, all from one pass over the scored rows."""
    above = F.col("score") > F.lit(threshold)

    def total(n: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(n))), F.lit(0))

    def compute(counts: DataFrame) -> DataFrame:
        cells = counts.agg(total("pos", above).alias("tp"), total("neg", above).alias("fp"),
                           total("pos", ~above).alias("fn"), total("neg", ~above).alias("tn"))
        return cells.crossJoin(curve_areas_from_counts(counts))

    return _one_row(score_counts(df, label, score, positive), compute)


def binned_counts(counts: DataFrame, bins: int = 1000) -> DataFrame:
    """Merge (score, pos, neg) rows into at most ``bins`` bins of consecutive
    distinct scores, each bin keyed by its lowest score.  With no more
    distinct scores than bins every score keeps its own bin.

    Bin edges come from a quantile sketch over the distinct scores; only the
    per-score table (never the raw rows) is mapped to bins."""
    fractions = [i / bins for i in range(bins)]
    edges = counts.agg(
        F.array_sort(F.array_distinct(F.percentile_approx("score", fractions, 10_000)))
        .alias("__edges")
    )
    s = F.col("score")
    lower = F.aggregate(
        F.col("__edges"), F.lit(None).cast("double"),
        lambda acc, e: F.when(e <= s, e).otherwise(acc),
    )
    return (
        counts.crossJoin(F.broadcast(edges))
        .groupBy(lower.alias("score"))
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )


def roc_area_binned(df: DataFrame, label: str = "label", score: str = "score",
                    bins: int = 1000, positive: float = 1.0) -> DataFrame:
    """ROC area after grouping scores into at most ``bins`` bins; one row."""
    return _one_row(score_counts(df, label, score, positive),
                    lambda c: curve_areas_from_counts(binned_counts(c, bins)).select("roc_area"))
