"""Model fitting, tuning, ranking and scoring on MLlib.

The models are MLlib's: logistic regression (standardised L2) and a random
forest.  Cross-validation refits the whole preprocessing inside every fold, so
validation rows never shape their own fill values, codes or bin edges, and it
keeps the per-fold metrics that ``CrossValidator`` averages and throws away.
Logistic regressions are fitted side by side in a few passes
(:mod:`churnflow.ml.newton`), so their number does not multiply the passes over
the rows; only those with very many inputs take MLlib's own solver (L-BFGS).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.ml.preprocess import (
    FEATURES,
    Recipe,
    filler_of,
    fit_preprocessing,
    slot_sources,
    unseen_condition,
    vocabulary,
)
from churnflow.ml import newton
from churnflow.ml.folds import fold_preprocessing
from churnflow.operators.metrics import confusion_aggs, roc_area_hard_expr

LABEL = "label"


def logistic(reg_param: float = 0.0, max_iter: int = 100, tol: float = 1e-6) -> LogisticRegression:
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=reg_param,
                              elasticNetParam=0.0, maxIter=max_iter, tol=tol,
                              standardization=True, fitIntercept=True)


def encode(preprocess: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply fitted preprocessing; the indexer leaves out rows whose filled
    category has no code (report those with :func:`uncoded_rows`)."""
    return preprocess.transform(df)


def encode_every_row(preprocess: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply fitted preprocessing to all rows: a filled category without a code
    gets zeros in all its slots, as the last code does."""
    filled = filler_of(preprocess).transform(df)
    coded = {c: F.when(F.col(c).isin(*labels), F.col(c)).otherwise(F.lit(labels[-1]))
             for c, labels in vocabulary(preprocess).items()}
    return preprocess.transform(filled.withColumns(coded))


def uncoded_rows(preprocess: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows whose category, after filling, has no saved code."""
    return filler_of(preprocess).transform(df).where(unseen_condition(preprocess))


@dataclass(frozen=True)
class FoldMetric:
    reg_param: float
    fold: int
    validation_rows: int
    roc_area_hard: float | None


def hard_roc_area(predictions: DataFrame) -> float | None:
    """(TPR + TNR) / 2 of the 0/1 prediction, from one aggregate."""
    row = predictions.agg(*confusion_aggs(F.col(LABEL), F.col("prediction"))).select(
        roc_area_hard_expr().alias("a")).first()
    return row["a"]


def cross_validate(df: DataFrame, recipe: Recipe, reg_params: Sequence[float], k: int,
                   max_iter: int, fold_col: str = "fold",
                   parallelism: int | None = None, shared_fit: bool = True) -> list[FoldMetric]:
    """Per candidate and fold, the hard ROC area on the fold's rows of a
    pipeline (preprocessing and model) fitted on the other folds.

    With ``shared_fit`` the folds' fill values and code tables come from two
    shared grouped passes (:mod:`churnflow.ml.folds`) instead of k fits, and all
    models are fitted in the same few passes.  Otherwise, and where a plan has too
    many values for that, folds run concurrently (``parallelism`` threads, k by
    default), and each caches its own training features."""
    shared = fold_preprocessing(df, recipe, fold_col, k, parallelism) if shared_fit else None
    if shared and max(len(slot_sources(pre)) for pre in shared) <= newton.MOST_SLOTS:
        return _side_by_side(df, recipe, shared, reg_params, max_iter, fold_col)[0]

    def one_fold(f: int) -> list[FoldMetric]:
        train = df.where(F.col(fold_col) != f)
        valid = df.where(F.col(fold_col) == f)
        pre = shared[f] if shared is not None else fit_preprocessing(recipe, train)
        features = pre.transform(train).select(FEATURES, LABEL).persist()
        try:
            scored_valid = encode(pre, valid)
            n_valid = valid.count()
            out = []
            for r in reg_params:
                model = logistic(r, max_iter).fit(features)
                out.append(FoldMetric(float(r), f, n_valid,
                                      hard_roc_area(model.transform(scored_valid))))
            return out
        finally:
            features.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, parallelism or k)) as pool:
        per_fold = list(pool.map(one_fold, range(k)))
    return [m for fold in per_fold for m in fold]


def _side_by_side(df: DataFrame, recipe: Recipe, shared: Sequence[PipelineModel], reg_params: Sequence[float],
                  max_iter: int, fold_col: str,
                  whole: PipelineModel | None = None) -> tuple[list[FoldMetric], list[LogisticRegressionModel]]:
    """The metrics of every fold and candidate and, with the preprocessing ``whole``
    of all rows, the candidates' models of all rows."""
    known = [vocabulary(pre) for pre in (*shared, *([whole] if whole else []))]
    values = {c: sorted({v for labels in known for v in labels[c]}) for c in recipe.categoricals}
    folds = [newton.fold_inputs(pre, recipe, f, values) for f, pre in enumerate(shared)]
    every = [newton.fold_inputs(whole, recipe, newton.EVERY_ROW, values)] if whole else []
    width = 2 + len(recipe.filled_numerics) + len(recipe.categoricals)
    blocks = newton.row_blocks(df, recipe, fold_col, values).persist()
    try:
        fits, moments = newton.fit_all(blocks, width, [*folds, *every], reg_params, max_iter)
        judged = [fit for fit in fits if fit.inputs < len(folds)]
        cells = newton.fold_cells(blocks, width, folds, judged, moments).tolist() if folds else []
    finally:
        blocks.unpersist()
    metrics = [FoldMetric(fit.reg_param, fit.inputs, rows,
                          (tp / (tp + fn) + tn / (tn + fp)) / 2 if tp + fn and tn + fp else None)
               for fit, (tp, fp, fn, tn, rows) in zip(judged, cells)]
    return metrics, [newton.saved_form(fit, moments) for fit in fits[len(judged):]]


def tune_and_fit(df: DataFrame, recipe: Recipe, reg_params: Sequence[float], k: int, max_iter: int,
                 fold_col: str = "fold", parallelism: int | None = None,
                 ) -> tuple[list[FoldMetric], PipelineModel, list[LogisticRegressionModel]]:
    """Cross-validate the candidates and fit each on all rows in the same passes:
    the folds' metrics, the preprocessing of all rows, and a model per candidate."""
    pre = fit_preprocessing(recipe, df)
    shared = fold_preprocessing(df, recipe, fold_col, k, parallelism)
    if max(len(slot_sources(p)) for p in (pre, *shared)) <= newton.MOST_SLOTS:
        metrics, models = _side_by_side(df, recipe, shared, reg_params, max_iter, fold_col, pre)
        return metrics, pre, models
    metrics = cross_validate(df, recipe, reg_params, k, max_iter, fold_col, parallelism)
    return metrics, pre, fit_logistics(pre, recipe, df, reg_params, max_iter)


def fold_metrics_frame(spark: SparkSession, metrics: Sequence[FoldMetric]) -> DataFrame:
    return spark.createDataFrame(
        [(m.reg_param, m.fold, m.validation_rows, m.roc_area_hard) for m in metrics],
        "reg_param DOUBLE, fold INT, validation_rows BIGINT, roc_area_hard DOUBLE",
    )


def choose(metrics: Sequence[FoldMetric], reg_params: Sequence[float]) -> list[tuple[float, float, bool]]:
    """(reg_param, mean metric, chosen) per candidate; the highest mean wins,
    the first candidate on a tie."""
    means = []
    for r in reg_params:
        vals = [m.roc_area_hard for m in metrics if m.reg_param == float(r)
                and m.roc_area_hard is not None]
        means.append((float(r), sum(vals) / len(vals) if vals else float("nan")))
    best = None
    for i, (_, m) in enumerate(means):
        if m == m and (best is None or m > means[best][1]):
            best = i
    best = 0 if best is None else best
    return [(r, m, i == best) for i, (r, m) in enumerate(means)]


def fit_logistics(pre: PipelineModel, recipe: Recipe, train: DataFrame, reg_params: Sequence[float],
                  max_iter: int, tol: float = 1e-6) -> list[LogisticRegressionModel]:
    """A logistic regression on ``train`` per L2 strength, all fitted in the same few
    passes; with a plan of too many values for that, one after the other by MLlib."""
    if len(slot_sources(pre)) <= newton.MOST_SLOTS:
        rows = train.withColumn("__fold", F.lit(0))
        return _side_by_side(rows, recipe, [], reg_params, max_iter, "__fold", pre)[1]
    features = pre.transform(train).select(FEATURES, LABEL).persist()
    try:
        return [logistic(reg, max_iter, tol).fit(features) for reg in reg_params]
    finally:
        features.unpersist()


def fit_pipeline(recipe: Recipe, train: DataFrame, reg_param: float, max_iter: int,
                 tol: float = 1e-6) -> tuple[PipelineModel, LogisticRegressionModel]:
    """Fit preprocessing and a logistic regression on ``train``, which is read once."""
    rows = train.select(LABEL, *recipe.filled_numerics, *recipe.categoricals).persist()
    try:
        pre = fit_preprocessing(recipe, rows)
        model, = fit_logistics(pre, recipe, rows, [reg_param], max_iter, tol)
    finally:
        rows.unpersist()
    return pre, model


def coefficient_rows(pre: PipelineModel, model: LogisticRegressionModel) -> list[tuple[str, float]]:
    names = [name for name, _ in slot_sources(pre)]
    coefs = model.coefficients.toArray().tolist()
    return [("intercept", float(model.intercept))] + list(zip(names, map(float, coefs)))


def forest_importance(spark: SparkSession, pre: PipelineModel, train: DataFrame,
                      seed: int = 24, trees: int = 20, depth: int = 5,
                      bins: int = 32) -> DataFrame:
    """(feature, importance) per source column: the forest's normalised slot
    importances summed over all slots that come from one column."""
    features = pre.transform(train).select(FEATURES, LABEL)
    forest = RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, numTrees=trees,
                                    maxDepth=depth, impurity="gini", maxBins=bins, seed=seed)
    model = forest.fit(features)
    imp = model.featureImportances.toArray().tolist()
    sums: dict[str, float] = {}
    for (_, src), v in zip(slot_sources(pre), imp):
        sums[src] = sums.get(src, 0.0) + float(v)
    return spark.createDataFrame(sorted(sums.items(), key=lambda kv: -kv[1]),
                                 "feature STRING, importance DOUBLE")
