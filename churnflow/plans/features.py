"""Splits, folds and feature encoding of the labelled extract."""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.gaps import present_double
from churnflow.ml.preprocess import (
    BIN_OUTPUT,
    FEATURES,
    QuantileBinner,
    fit_preprocessing,
    full_recipe,
    reduced_recipe,
    state_rows,
    vector_col,
    vocabulary,
)
from churnflow.ml.training import encode
from churnflow.operators.cleaning import fit_means, fill_numeric_exprs
from churnflow.operators.ordered import exact_quantiles
from churnflow.operators.profiling import unpivot_text
from churnflow.operators.splits import part_counts, with_fold
from churnflow.runtime import new_run_dir
from churnflow.plans.inputs import ROW_KEY, fitting_rows, roles, split_rows, train_part

PARTS = ("train", "holdout")
BIN_COLUMN = "accountlength"


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled row's part of the seeded 80/20 split."""
    return split_rows(spark, base_dir).select(ROW_KEY, "split")


def assign_cv_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each labelled row's cross-validation fold in 0..k-1."""
    return with_fold(fitting_rows(spark, base_dir), ROW_KEY, k).select(ROW_KEY, "fold")


def row_counts_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in the training and holdout parts (0 for an empty part)."""
    return part_counts(split_rows(spark, base_dir), PARTS)


def split_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and within-part share per part and churn value; all four pairs."""
    r = roles(spark, base_dir)
    df = split_rows(spark, base_dir, r)
    pairs = [(p, v) for p in PARTS for v in (r.negative, r.positive)]
    agg = df.agg(
        *[F.count_if((F.col("split") == p) & (F.col(r.label) == v)).alias(f"{p}_{v}")
          for p, v in pairs],
        *[F.count_if(F.col("split") == p).alias(f"{p}__all") for p in PARTS],
    )
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("split"), F.lit(v).alias("churn"),
                 F.col(f"{p}_{v}").alias("rows"),
                 (F.col(f"{p}_{v}") / F.when(F.col(f"{p}__all") > 0, F.col(f"{p}__all")))
                 .alias("share"))
        for p, v in pairs
    ])))


def fold_fill_values(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per fold and numeric column, the mean over rows outside the fold.

    One grouped pass gives each fold's sum and count of present values; a
    fold's leave-out mean is the other folds' sums over their counts, so the
    table is scanned once whatever k is."""
    r = roles(spark, base_dir)
    df = with_fold(fitting_rows(spark, base_dir, r), ROW_KEY, k)
    cols = list(r.numerics)
    per_fold = df.groupBy("fold").agg(
        *[F.sum(present_double(df, c)).alias(f"__s{i}") for i, c in enumerate(cols)],
        *[F.count(present_double(df, c)).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    folds = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    others = per_fold.withColumnRenamed("fold", "other")
    joined = folds.join(others, F.col("fold") != F.col("other"), "left").groupBy("fold").agg(
        *[F.sum(f"__{x}{i}").alias(f"__{x}{i}") for i in range(len(cols)) for x in "sn"])
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.when(F.col(f"__n{i}") > 0, F.col(f"__s{i}") / F.col(f"__n{i}")).alias("mean"))
               for i, c in enumerate(cols)]
    return joined.select("fold", F.inline(F.array(*structs)))


def impute_charges_from_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evening and night charge means learned on the training part, written
    as filled copies ``out_<col>`` for every labelled row (MLlib Imputer)."""
    df = split_rows(spark, base_dir)
    cols = ["totalevecharge", "totalnightcharge"]
    imputer = Imputer(strategy="mean", inputCols=cols, outputCols=[f"out_{c}" for c in cols])
    model = imputer.fit(train_part(df))
    return model.transform(df).select(ROW_KEY, "split", *[f"out_{c}" for c in cols])


def _fit_full(spark: SparkSession, base_dir: str, exact_bins: bool = True):
    r = roles(spark, base_dir)
    df = fitting_rows(spark, base_dir, r)
    recipe = full_recipe(r, exact_bins)
    return r, df, recipe, fit_preprocessing(recipe, df)


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code table of each plan column: (column_name, value, code, rows) with
    codes by descending count of the filled values, ties to the smaller."""
    r, df, _, pre = _fit_full(spark, base_dir)
    codes = [(c, v, float(i)) for c, labels in vocabulary(pre).items()
             for i, v in enumerate(labels)]
    code_df = spark.createDataFrame(codes, "column_name STRING, value STRING, code DOUBLE")
    filled = pre.stages[0].transform(df)
    counts = unpivot_text(filled, r.categoricals).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    return code_df.join(counts, ["column_name", "value"], "left").select(
        "column_name", "value", "code", F.coalesce("rows", F.lit(0)).alias("rows"))


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-1 slot indicator arrays of each filled plan value."""
    r, df, _, pre = _fit_full(spark, base_dir)
    out = pre.transform(df)
    return out.select(ROW_KEY, *[vector_to_array(vector_col(c)).alias(f"{c}_vec")
                                 for c in r.categoricals])


def _filled_bin_input(spark: SparkSession, base_dir: str) -> DataFrame:
    df = fitting_rows(spark, base_dir)
    means = fit_means(df, [BIN_COLUMN])
    return df.withColumns(fill_numeric_exprs(means))


def account_length_quartile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled account length cut at its sketch quartiles (rank error 0.001 n)."""
    df = _filled_bin_input(spark, base_dir)
    binner = QuantileBinner.for_bins(BIN_COLUMN, BIN_OUTPUT, 4, exact=False).fit(df)
    return binner.transform(df).select(ROW_KEY, BIN_OUTPUT)


def account_length_exact_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartile edges of filled account length."""
    return exact_quantiles(_filled_bin_input(spark, base_dir), BIN_COLUMN, [0.25, 0.5, 0.75])


def churn_rate_by_account_length_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, churners and churn rate per exact quartile bin of account length,
    with each bin's edges (null when infinite)."""
    df = _filled_bin_input(spark, base_dir)
    model = QuantileBinner.for_bins(BIN_COLUMN, BIN_OUTPUT, 4, exact=True).fit(df)
    edges = model.distinct_edges()
    bounds = [(float(i), edges[i - 1] if i > 0 else None, edges[i] if i < len(edges) else None)
              for i in range(len(edges) + 1)]
    bound_df = spark.createDataFrame(bounds, "bin DOUBLE, lower DOUBLE, upper DOUBLE")
    per_bin = model.transform(df).groupBy(F.col(BIN_OUTPUT).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1.0).alias("churners"))
    return per_bin.join(F.broadcast(bound_df), "bin").select(
        "bin", "lower", "upper", "rows", "churners",
        (F.col("churners") / F.col("rows")).alias("churn_rate"))


def label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """1.0 for the positive label, 0.0 for the negative; other rows left out."""
    return fitting_rows(spark, base_dir).select(ROW_KEY, "label")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-recipe feature arrays of every labelled row."""
    _, df, _, pre = _fit_full(spark, base_dir)
    return pre.transform(df).select(ROW_KEY, vector_to_array(FEATURES).alias("features"))


def fitted_preprocessing_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill values, category codes and bin edges of the fitted preprocessing."""
    _, _, _, pre = _fit_full(spark, base_dir)
    return state_rows(spark, pre)


def saved_preprocessing_state(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Fit, save under ``path``, load back and show the loaded state."""
    from pyspark.ml import PipelineModel

    _, _, _, pre = _fit_full(spark, base_dir)
    pre.write().save(path)
    return state_rows(spark, PipelineModel.load(path))


def reduced_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reduced eight-input vectors fitted on the training part, for both
    parts; rows whose plan value has no code are left out."""
    r = roles(spark, base_dir)
    df = split_rows(spark, base_dir, r)
    pre = fit_preprocessing(reduced_recipe(r), train_part(df))
    return encode(pre, df).select(ROW_KEY, "split", vector_to_array(FEATURES).alias("features"))


def fitted_preprocessing_state_saved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted state read back from a saved copy under the shared folder."""
    return saved_preprocessing_state(spark, base_dir, new_run_dir(spark, "preprocess-state"))
