"""Preprocessing, models, bundles and scoring."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnflow.ml import training as tr
from churnflow.ml.preprocess import (
    fit_preprocessing,
    full_recipe,
    reduced_recipe,
    slot_sources,
    vocabulary,
)
from churnflow.plans import modelling
from churnflow.plans.inputs import fitting_rows, holdout_part, requests, roles, split_rows


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    r = roles(spark, small_dir)
    df = fitting_rows(spark, small_dir, r)
    pre, model = tr.fit_pipeline(full_recipe(r), df, 0.01, 50)
    return r, df, pre, model


def test_full_recipe_width_and_slot_names(fitted):
    r, df, pre, _ = fitted
    vocab = vocabulary(pre)
    width = sum(len(v) - 1 for v in vocab.values()) + 15
    names = [n for n, _ in slot_sources(pre)]
    assert len(names) == width
    assert names[-1] == "acctlen_bin"
    widths = pre.transform(df).select(F.size(vector_to_array("features")).alias("w")).distinct()
    assert [x["w"] for x in widths.collect()] == [width]


def test_reduced_recipe_order(spark, small_dir):
    r = roles(spark, small_dir)
    recipe = reduced_recipe(r)
    assert recipe.numerics == ("numbercustomerservicecalls", "totaldaycharge", "totaldayminutes",
                               "totaleveminutes", "totalevecharge", "totalintlcalls")
    assert recipe.categoricals == ("internationalplan", "voicemailplan")


def test_single_level_category_is_an_error(spark, small_dir):
    r = roles(spark, small_dir)
    df = fitting_rows(spark, small_dir, r).withColumn("voicemailplan", F.lit("no"))
    with pytest.raises(ValueError, match="voicemailplan"):
        fit_preprocessing(full_recipe(r), df)


def test_forest_importances_sum_to_one(spark, fitted):
    _, df, pre, _ = fitted
    rows = tr.forest_importance(spark, pre, df, seed=24).collect()
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert all(r["importance"] >= 0 for r in rows)
    again = tr.forest_importance(spark, pre, df, seed=24).collect()
    assert [r["feature"] for r in rows] == [r["feature"] for r in again]


def test_choose_prefers_first_candidate_on_a_tie():
    ms = [tr.FoldMetric(0.1, 0, 10, 0.6), tr.FoldMetric(0.01, 0, 10, 0.6)]
    assert tr.choose(ms, [0.1, 0.01]) == [(0.1, 0.6, True), (0.01, 0.6, False)]


def test_study_counts_every_holdout_row(spark, small_dir):
    r = roles(spark, small_dir)
    rows = holdout_part(split_rows(spark, small_dir, r)).count()
    cells = modelling.churn_model_study(spark, small_dir).select(F.expr("tp + fp + fn + tn")).collect()
    assert [x[0] for x in cells] == [rows, rows]
    assert modelling.churn_model_study_uncoded_rows(spark, small_dir).count() > 0


def test_folds_and_candidates_are_fitted_side_by_side(spark, small_dir, monkeypatch):
    from churnflow.operators.splits import with_fold

    r = roles(spark, small_dir)
    df = with_fold(fitting_rows(spark, small_dir, r), "row_id", 2).persist()
    single_fit, fitted_alone = tr.logistic, []
    monkeypatch.setattr(tr, "logistic", lambda *a: fitted_alone.append(a) or single_fit(*a))
    together = tr.cross_validate(df, full_recipe(r), [0.1, 0.001], 2, 100)
    assert not fitted_alone
    alone = tr.cross_validate(df, full_recipe(r), [0.1, 0.001], 2, 100, shared_fit=False)
    df.unpersist()
    for a, b in zip(together, alone, strict=True):
        assert (a.reg_param, a.fold, a.validation_rows) == (b.reg_param, b.fold, b.validation_rows)
        assert a.roc_area_hard == pytest.approx(b.roc_area_hard, abs=1e-6)


def test_models_of_all_rows_share_their_passes_and_equal_single_fits(spark, small_dir, monkeypatch):
    r = roles(spark, small_dir)
    recipe = full_recipe(r)
    df = fitting_rows(spark, small_dir, r).persist()
    single_fit, fitted_alone = tr.logistic, []
    monkeypatch.setattr(tr, "logistic", lambda *a: fitted_alone.append(a) or single_fit(*a))
    pre, model = tr.fit_pipeline(recipe, df, 0.01, 100)
    both = tr.fit_logistics(pre, recipe, df, [0.1, 0.01], 100)
    assert not fitted_alone
    features = pre.transform(df).select("features", "label").persist()
    for reg, found in zip((0.01, 0.1, 0.01), (model, *both), strict=True):
        alone = single_fit(reg, 500, 1e-12).fit(features)
        assert found.intercept == pytest.approx(alone.intercept, abs=1e-4)
        assert found.coefficients.toArray() == pytest.approx(alone.coefficients.toArray(), abs=1e-4)
        assert found.getRegParam() == reg
    features.unpersist()
    df.unpersist()
