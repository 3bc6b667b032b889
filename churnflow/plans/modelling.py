"""Training, tuning, ranking and evaluating the churn classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.ml import training as tr
from churnflow.ml.bundle import latest_version, save_bundle
from churnflow.ml.preprocess import (
    GapFiller,
    fit_preprocessing,
    full_recipe,
    reduced_recipe,
)
from churnflow.operators import metrics as m
from churnflow.operators.cleaning import (
    apply_fill_values,
    labelled_rows,
    require_complete,
    unusable_label_counts,
    with_label,
)
from churnflow.operators.splits import with_fold
from churnflow.plans.inputs import ROW_KEY, holdout_part, months, roles, split_rows, train_part
from churnflow.roles import Roles
from churnflow.runtime import durable_dir
from churnflow.sources.tables import COLUMN_ROLES, read_table

JOB_GRID = (0.1, 0.01)
JOB_FOLDS = 5
JOB_MAX_ITER = 100
STUDY_GRID = (0.01, 0.1)
STUDY_FOLDS = 3
STUDY_MAX_ITER = 150


@dataclass(frozen=True)
class TrainResult:
    candidates: DataFrame     # reg_param, mean_roc_area, chosen
    fold_metrics: DataFrame   # reg_param, fold, validation_rows, roc_area_hard
    excluded: DataFrame       # reason, rows: left out for lack of a usable label
    version: str              # the committed bundle folder


def train_model_to(raw: DataFrame, r: Roles, key: str | None, bundle_root: str,
                   reg_params: Sequence[float] = JOB_GRID, k: int = JOB_FOLDS,
                   max_iter: int = JOB_MAX_ITER, parallelism: int | None = None,
                   exact_bins: bool = True) -> TrainResult:
    """The training job, on any table with the columns of ``r``.

    Keeps rows labelled exactly with the positive or negative class (others
    are counted by reason and left out), fills gaps with the input's means
    and modes and checks that none remains, tunes the L2 strength by k-fold
    cross-validation on the hard ROC area with preprocessing refitted inside
    each fold, refits the winner on all input and saves preprocessing and
    model as one committed bundle under ``bundle_root``, with the candidates,
    the per-fold metrics and the excluded rows beside it.  ``key`` decides a
    row's fold; without one a hash of the whole row does."""
    spark = raw.sparkSession
    if key is None:
        key = "__row"
        raw = raw.withColumn(key, F.xxhash64(*raw.columns))
    data = with_fold(with_label(labelled_rows(raw, r), r), key, k).select(
        "fold", "label", *r.features).persist()
    try:
        recipe = full_recipe(r, exact_bins)
        filler = GapFiller(numericCols=list(recipe.filled_numerics),
                           categoricalCols=list(recipe.categoricals)).fit(data)
        require_complete(apply_fill_values(data, filler.fill_values()), r,
                         [*recipe.filled_numerics, *recipe.categoricals])
        metrics, pre, models = tr.tune_and_fit(data, recipe, reg_params, k, max_iter, parallelism=parallelism)
        choice = tr.choose(metrics, reg_params)
        model = next(m for m, (_, _, chosen) in zip(models, choice) if chosen)
    finally:
        data.unpersist()
    candidates = spark.createDataFrame(choice, "reg_param DOUBLE, mean_roc_area DOUBLE, chosen BOOLEAN")
    fold_frame = tr.fold_metrics_frame(spark, metrics)
    version = save_bundle(spark, bundle_root, pre, model, reports={
        "candidates": candidates, "fold_metrics": fold_frame,
        "excluded": unusable_label_counts(raw, r)})
    return TrainResult(candidates, fold_frame, spark.read.parquet(f"{version}/excluded"), version)


def train_churn_model_to(spark: SparkSession, base_dir: str, bundle_root: str,
                         **options) -> TrainResult:
    """The training job on the labelled extract of a data folder; ``options``
    are those of :func:`train_model_to`."""
    return train_model_to(months(spark, base_dir), roles(spark, base_dir), ROW_KEY, bundle_root,
                          **options)


def train_churn_model_excluded_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the training job leaves out for lack of a usable label, per reason."""
    return unusable_label_counts(months(spark, base_dir), roles(spark, base_dir))


def input_fingerprint(spark: SparkSession, base_dir: str) -> str:
    """A digest of the files behind the training input: their paths, sizes and
    times of change, so input rewritten in place gives a new fingerprint."""
    about = [F.col(f"_metadata.{c}").alias(c)
             for c in ("file_path", "file_size", "file_modification_time")]
    files = months(spark, base_dir).select(*about).union(
        read_table(spark, base_dir, COLUMN_ROLES).select(*about)).distinct()
    return files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]


def trained_bundle(spark: SparkSession, base_dir: str) -> str:
    """The bundle root of the training job for this input, under the
    session's shared folder: an existing committed bundle trained on the same
    input files is reused (train once, score many); otherwise the job runs
    first."""
    root = bundle_root_for(spark, base_dir)
    try:
        latest_version(spark, root)
    except FileNotFoundError:
        train_churn_model_to(spark, base_dir, root)
    return root


def bundle_root_for(spark: SparkSession, base_dir: str) -> str:
    """Where the training job keeps the bundles of one input."""
    return f"{durable_dir(spark)}/bundles/{input_fingerprint(spark, base_dir)}"


def train_churn_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and commit a new bundle version for this input under the
    session's shared folder; one row per tuning candidate."""
    return train_churn_model_to(spark, base_dir, bundle_root_for(spark, base_dir)).candidates


def cv_fold_metrics(spark: SparkSession, base_dir: str, k: int = JOB_FOLDS,
                    reg_params: Sequence[float] = JOB_GRID,
                    max_iter: int = JOB_MAX_ITER) -> DataFrame:
    """Per candidate and fold, the hard ROC area the job's tuning averages."""
    r = roles(spark, base_dir)
    data = with_fold(with_label(labelled_rows(months(spark, base_dir), r), r), ROW_KEY, k)
    metrics = tr.cross_validate(data, full_recipe(r), reg_params, k, max_iter)
    return tr.fold_metrics_frame(spark, metrics)


def forest_feature_importance(spark: SparkSession, base_dir: str, seed: int = 24) -> DataFrame:
    """Source columns ranked by seeded random-forest importance on the
    training part, slot importances summed per column."""
    r = roles(spark, base_dir)
    train = train_part(split_rows(spark, base_dir, r))
    pre = fit_preprocessing(full_recipe(r), train)
    return tr.forest_importance(spark, pre, train, seed=seed)


def _holdout_probabilities(pre: PipelineModel, model, holdout: DataFrame) -> DataFrame:
    scored = model.transform(tr.encode(pre, holdout))
    return scored.select(ROW_KEY, vector_to_array("probability")[1].alias("probability"),
                         "prediction", "label")


def fit_logistic_regression(spark: SparkSession, base_dir: str,
                            max_iter: int = JOB_MAX_ITER) -> DataFrame:
    """Holdout churn probabilities of the unpenalised model fitted on the
    training part."""
    r = roles(spark, base_dir)
    df = split_rows(spark, base_dir, r)
    pre, model = tr.fit_pipeline(full_recipe(r), train_part(df), 0.0, max_iter)
    return _holdout_probabilities(pre, model, holdout_part(df)).select(ROW_KEY, "probability")


def logistic_regularization_path(spark: SparkSession, base_dir: str,
                                 reg_params: Sequence[float] = STUDY_GRID,
                                 max_iter: int = 500, tol: float = 1e-10) -> DataFrame:
    """Intercept and coefficients per L2 strength (standardised penalty),
    each fitted to convergence on the training part."""
    r = roles(spark, base_dir)
    recipe = full_recipe(r)
    train = train_part(split_rows(spark, base_dir, r)).select("label", *r.features).persist()
    try:
        pre = fit_preprocessing(recipe, train)
        models = tr.fit_logistics(pre, recipe, train, reg_params, max_iter, tol)
    finally:
        train.unpersist()
    rows = [(float(reg), term, coef) for reg, model in zip(reg_params, models)
            for term, coef in tr.coefficient_rows(pre, model)]
    return spark.createDataFrame(rows, "reg_param DOUBLE, term STRING, coefficient DOUBLE")


@dataclass(frozen=True)
class StudyModels:
    importance: DataFrame
    reduced: PipelineModel
    plain: object
    tuned: object
    tuning: list
    holdout: DataFrame


def study_models(spark: SparkSession, base_dir: str, seed: int = 24,
                 parallelism: int | None = None) -> StudyModels:
    """The model study: rank the full recipe's inputs with a seeded
    forest, refit preprocessing on the reduced recipe, then fit a plain model
    and a model tuned by 3-fold cross-validation, all on the training part."""
    r = roles(spark, base_dir)
    df = split_rows(spark, base_dir, r)
    train = train_part(df).persist()
    try:
        full_pre = fit_preprocessing(full_recipe(r), train)
        importance = tr.forest_importance(spark, full_pre, train, seed=seed)
        recipe = reduced_recipe(r)
        folded = with_fold(train, ROW_KEY, STUDY_FOLDS)
        metrics, reduced_pre, (plain, *models) = tr.tune_and_fit(
            folded, recipe, (0.0, *STUDY_GRID), STUDY_FOLDS, STUDY_MAX_ITER, parallelism=parallelism)
        choice = tr.choose(metrics, STUDY_GRID)
        tuned = next(m for m, (_, _, chosen) in zip(models, choice) if chosen)
    finally:
        train.unpersist()
    return StudyModels(importance, reduced_pre, plain, tuned, choice, holdout_part(df))


def _holdout_metrics(pre: PipelineModel, model, holdout: DataFrame) -> DataFrame:
    scored = model.transform(tr.encode_every_row(pre, holdout))
    return scored.agg(*m.confusion_aggs(F.col("label"), F.col("prediction")))


def churn_model_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparison of the plain and tuned reduced-recipe models on every holdout row."""
    s = study_models(spark, base_dir)
    out = None
    for name, model in (("plain", s.plain), ("tuned", s.tuned)):
        counts = _holdout_metrics(s.reduced, model, s.holdout).select(
            F.lit(name).alias("model"), "tp", "fp", "fn", "tn",
            m.accuracy_expr().alias("accuracy"), m.precision_expr().alias("precision"),
            m.recall_expr().alias("recall"), m.roc_area_hard_expr().alias("roc_area_hard"))
        out = counts if out is None else out.unionByName(counts)
    return out


def churn_model_study_uncoded_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout rows of the study with a plan value that training has not seen,
    which the models score without any plan."""
    r = roles(spark, base_dir)
    df = split_rows(spark, base_dir, r)
    recipe = reduced_recipe(r)
    pre = fit_preprocessing(recipe, train_part(df))
    return tr.uncoded_rows(pre, holdout_part(df)).select(ROW_KEY, *recipe.categoricals)


def holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tuned model on the holdout: cells, ratios and curve areas by
    probability and by hard prediction."""
    s = study_models(spark, base_dir)
    scored = s.tuned.transform(tr.encode_every_row(s.reduced, s.holdout)).select(
        "label", "prediction", vector_to_array("probability")[1].alias("p1"))
    counts = scored.agg(*m.confusion_aggs(F.col("label"), F.col("prediction"))).select(
        F.col("total").alias("rows"), "tp", "fp", "fn", "tn",
        m.accuracy_expr().alias("accuracy"), m.precision_expr().alias("precision"),
        m.recall_expr().alias("recall"), m.roc_area_hard_expr().alias("roc_area_hard"))
    areas = m.curve_areas(scored, "label", "p1").select(
        F.col("roc_area").alias("roc_area_probability"),
        F.col("pr_area").alias("pr_area_probability"))
    return counts.crossJoin(areas).select(
        "rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall",
        "roc_area_probability", "pr_area_probability", "roc_area_hard")
