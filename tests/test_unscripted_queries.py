"""Jobs without reference SQL, checked by brute force or held-out quality."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from churnflow.plans import cleaning, evaluation, exploration, features, modelling
from churnflow.plans.inputs import months, roles, split_rows


def _rank_ok(sorted_values, value, q, tol):
    n = len(sorted_values)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - q * n) <= tol * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_quartiles_within_rank_band(spark, request, folder):
    base = request.getfixturevalue(folder)
    r = roles(spark, base)
    rows = months(spark, base).select(*r.numerics).collect()
    for out in exploration.approx_numeric_quartiles(spark, base).collect():
        c = out["column_name"]
        values = sorted(float(x[c]) for x in rows if x[c] is not None and not math.isnan(float(x[c])))
        assert out["present"] == len(values)
        assert out["q25"] <= out["q50"] <= out["q75"]
        for q, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, out[key], q, 0.01), (c, key)


def test_sketch_bins_follow_edges_within_rank_band(spark, small_dir):
    bins = {r["row_id"]: r["acctlen_bin"] for r in features.account_length_quartile_bins(spark, small_dir).collect()}
    df = features._filled_bin_input(spark, small_dir).select("row_id", "accountlength").collect()
    by_bin: dict = {}
    for r in df:
        by_bin.setdefault(bins[r["row_id"]], []).append(r["accountlength"])
    ordered = sorted(by_bin)
    for lo, hi in zip(ordered, ordered[1:]):
        assert max(by_bin[lo]) < min(by_bin[hi])          # bins are monotone in the value


def test_approx_distinct_within_five_percent(spark, small_dir):
    exact = {r["bill_month"]: r["n"] for r in months(spark, small_dir).groupBy("bill_month")
             .agg(F.countDistinct("subscriber_id").alias("n")).collect()}
    approx = {r["bill_month"]: r["subscribers"]
              for r in exploration.approx_distinct_subscribers_by_month(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def test_cast_numeric_columns_match_python_rules(spark, small_dir):
    from churnflow.plans.ingest import parse_subscriber_csv

    r = roles(spark, small_dir)
    tokens = {(x["file_name"], x["line_no"]): x for x in parse_subscriber_csv(spark, small_dir).tokens.collect()}
    for row in cleaning.cast_numeric_columns(spark, small_dir).collect():
        raw = tokens[(row["file_name"], row["line_no"])]
        for c in r.numerics:
            text, got = raw[c], row[c]
            if text == "NaN":
                assert math.isnan(got)
            elif text is not None and _DECIMAL.fullmatch(text):
                assert got == float(text)
            else:
                assert got is None, (c, text, got)


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_logistic_model_ranks_holdout_churners_first(spark, small_dir):
    probs = {r["row_id"]: r["probability"] for r in modelling.fit_logistic_regression(spark, small_dir).collect()}
    holdout = split_rows(spark, small_dir).where("split = 'holdout'").select("row_id", "label").collect()
    pairs = [(probs[r["row_id"]], r["label"]) for r in holdout if r["row_id"] in probs]
    assert len(pairs) >= 0.98 * len(holdout)
    assert _auc(pairs) > 0.65


def test_rule_scores_are_consistent_with_metrics(spark, small_dir):
    cells = evaluation.confusion_cell_rows(spark, small_dir).groupBy("cell").count().collect()
    counts = evaluation.confusion_counts(spark, small_dir).first()
    got = {r["cell"]: r["count"] for r in cells}
    assert got == {"TP": counts["tp"], "FP": counts["fp"], "FN": counts["fn"], "TN": counts["tn"]}
    assert counts["total"] == counts["correct"] + counts["wrong"]
