"""Hand-written cases for the operators, with brute-force checks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from churnflow.functions.hashing import fold_of, key_hash
from churnflow.operators import metrics as m
from churnflow.operators.cleaning import (
    MissingValuesError,
    drop_repeated_rows,
    fit_means,
    fit_modes,
    impute_mean,
    impute_mode,
    latest_per_key,
)
from churnflow.operators.ordered import exact_quantiles, quantiles_from_counts, running_totals
from churnflow.operators.profiling import column_modes, crosstab, top_values
from churnflow.operators.splits import with_fold, with_split


def test_metric_formulas_on_known_cells(spark):
    counts = spark.createDataFrame([(20, 14, 6, 3, 2, 4, 11)], ", ".join(
        f"{c} BIGINT" for c in m.CONFUSION_COLUMNS))
    row = counts.select(
        m.accuracy_expr().alias("a"), m.precision_expr().alias("p"), m.recall_expr().alias("r"),
        m.roc_area_hard_expr().alias("roc"), m.pr_area_hard_expr().alias("pr")).first()
    assert row["a"] == pytest.approx(0.7)
    assert row["p"] == pytest.approx(0.6)
    assert row["r"] == pytest.approx(3 / 7)
    assert row["roc"] == pytest.approx(0.637363, abs=1e-6)
    assert row["pr"] == pytest.approx(0.528571, abs=1e-6)


def test_zero_denominators_give_null(spark):
    counts = spark.createDataFrame([(5, 5, 0, 0, 0, 0, 5)], ", ".join(
        f"{c} BIGINT" for c in m.CONFUSION_COLUMNS))
    row = m.classification_metrics(counts).first()
    assert row["precision"] is None and row["recall"] is None
    assert counts.select(m.roc_area_hard_expr()).first()[0] is None
    assert counts.select(m.pr_area_hard_expr()).first()[0] is None


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    total = 0.0
    for p in pos:
        for n in neg:
            total += 1.0 if p > n else 0.5 if p == n else 0.0
    return total / (len(pos) * len(neg))


def _brute_pr(pairs):
    scores = sorted({s for s, _ in pairs}, reverse=True)
    P = sum(y for _, y in pairs)
    pts = []
    for t in scores:
        tp = sum(1 for s, y in pairs if s >= t and y == 1)
        fp = sum(1 for s, y in pairs if s >= t and y == 0)
        pts.append((tp / P, tp / (tp + fp)))
    area, prev = 0.0, (0.0, pts[0][1])
    for r, q in pts:
        area += (r - prev[0]) * (q + prev[1]) / 2
        prev = (r, q)
    return area


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_curve_areas_match_brute_force(spark, seed):
    rng = random.Random(seed)
    pairs = [(round(rng.random(), 1 + seed % 2), 1 if rng.random() < 0.3 else 0) for _ in range(300)]
    pairs += [(0.5, 1), (0.5, 0), (0.5, 0)]  # a deliberate three-way tie
    df = spark.createDataFrame([(float(s), float(y)) for s, y in pairs], "score DOUBLE, label DOUBLE")
    row = m.curve_areas(df).first()
    assert row["roc_area"] == pytest.approx(_brute_auc(pairs), abs=1e-12)
    assert row["pr_area"] == pytest.approx(_brute_pr(pairs), abs=1e-12)
    binned = m.roc_area_binned(df, bins=1000).first()["roc_area"]
    assert binned == pytest.approx(row["roc_area"], abs=1e-12)
    few_bins = m.roc_area_binned(df, bins=7).first()["roc_area"]
    assert 0.0 <= few_bins <= 1.0


def test_curve_areas_null_without_a_class(spark):
    df = spark.createDataFrame([(0.2, 0.0), (0.4, 0.0)], "score DOUBLE, label DOUBLE")
    row = m.curve_areas(df).first()
    assert row["roc_area"] is None and row["pr_area"] is None


def test_running_totals_match_cumsum(spark):
    rng = random.Random(7)
    values = sorted({rng.randint(-5000, 5000) for _ in range(2000)})
    counts = spark.createDataFrame([(float(v), rng.randint(1, 9)) for v in values],
                                   "value DOUBLE, n BIGINT")
    got = {r["value"]: r["cum_n"] for r in running_totals(counts, "value", ["n"], ranges=16).collect()}
    expected, acc = {}, 0
    for r in sorted(counts.collect(), key=lambda r: r["value"]):
        acc += r["n"]
        expected[r["value"]] = acc
    assert got == expected


def test_exact_quantiles_small_cases(spark):
    ten = spark.createDataFrame([(float(i),) for i in range(1, 11)], "v DOUBLE")
    edges = [r["edge"] for r in exact_quantiles(ten, "v", [0.25, 0.5, 0.75]).orderBy("edge_index").collect()]
    assert edges == [3.0, 5.0, 8.0]
    ones = spark.createDataFrame([(1.0,)] * 5 + [(2.0,)], "v DOUBLE")
    edges = [r["edge"] for r in exact_quantiles(ones, "v", [0.25, 0.5, 0.75]).orderBy("edge_index").collect()]
    assert edges == [1.0, 1.0, 1.0]


def test_quantiles_of_several_count_columns(spark):
    rng = random.Random(3)
    rows = [(float(v), rng.randrange(4), rng.randrange(50) * (v > 700)) for v in range(1000)]
    shares = [0.1, 0.25, 0.5, 0.999, 1.0]

    def reached(column, q):
        least, so_far = q * sum(r[column] for r in rows), 0
        for r in rows:
            so_far += r[column]
            if r[column] and so_far >= least:
                return r[0]

    counts = spark.createDataFrame(rows, "value DOUBLE, a BIGINT, b BIGINT")
    assert quantiles_from_counts(counts, shares, ["a", "b"]) == [[reached(c, q) for q in shares] for c in (1, 2)]


def test_mode_ignores_gaps_and_breaks_ties_low(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,), ("",)],
                               "plan STRING")
    assert fit_modes(df, ["plan"]) == {"plan": "a"}
    filled = [r["plan"] for r in impute_mode(df, ["plan"]).collect()]
    assert sorted(filled) == ["a"] * 6 + ["b"] * 2


def test_mode_keeps_stray_spellings(spark):
    # Made-up plan values with stray spellings.
    df = spark.createDataFrame([(" yes",), ("YES",), ("yes",), ("yes",), ("",)], "plan STRING")
    out = sorted(r["plan"] for r in impute_mode(df, ["plan"]).collect())
    assert out == [" yes", "YES", "yes", "yes", "yes"]


def test_mean_fill_treats_nan_as_gap(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 2), (float("nan"), None), (None, None)],
                               "d DOUBLE, i INT")
    assert fit_means(df, ["d", "i"]) == {"d": 1.5, "i": 1.5}
    rows = impute_mean(df, ["d", "i"]).collect()
    assert [r["d"] for r in rows] == [1.0, 2.0, 1.5, 1.5]
    assert [r["i"] for r in rows] == [1.0, 2.0, 1.5, 1.5]
    again = impute_mean(impute_mean(df, ["d", "i"]), ["d", "i"]).collect()
    assert again == rows


def test_all_missing_column_is_a_named_error(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "empty DOUBLE, ok DOUBLE")
    with pytest.raises(MissingValuesError, match="empty"):
        fit_means(df, ["empty", "ok"])
    text = spark.createDataFrame([("",), (None,)], "plan STRING")
    with pytest.raises(MissingValuesError, match="plan"):
        fit_modes(text, ["plan"])


def test_column_modes_reports_empty_columns(spark):
    df = spark.createDataFrame([("x", None), ("x", "")], "a STRING, b STRING")
    rows = {r["column_name"]: (r["mode"], r["rows"]) for r in column_modes(df, ["a", "b"]).collect()}
    assert rows == {"a": ("x", 2), "b": (None, 0)}


def test_crosstab_keeps_null_key_and_zero_pairs(spark):
    df = spark.createDataFrame([(None, "Yes"), (None, "No"), (3, "Yes"), (3, None), (4, "")],
                               "k INT, churn STRING")
    rows = {r["k"]: (r["no_count"], r["yes_count"], r["other_count"])
            for r in crosstab(df, "k", "churn", ["No", "Yes"]).collect()}
    assert rows == {None: (1, 1, 0), 3: (0, 1, 1), 4: (0, 0, 1)}


def test_top_values_ranks_null_last(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("b",), ("a",), (None,), ("c",)], "p STRING")
    rows = [(r["rank"], r["value"], r["rows"]) for r in top_values(df, ["p"], 3, spread=4)
            .orderBy("rank").collect()]
    assert rows == [(1, "a", 2), (2, "b", 2), (3, None, 2)]


def test_split_and_folds_ignore_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    one = with_fold(with_split(df.coalesce(1), "row_id"), "row_id", 5)
    many = with_fold(with_split(df.repartition(7), "row_id"), "row_id", 5)
    assert sorted(one.collect()) == sorted(many.collect())
    share = one.where("split = 'train'").count() / 5000
    assert 0.77 < share < 0.83
    assert {r["fold"] for r in one.select("fold").distinct().collect()} == {0, 1, 2, 3, 4}


def test_key_hash_matches_python_md5(spark):
    import hashlib

    got = spark.range(1, 50).select(key_hash(F.col("id"), "split:24:").alias("h"),
                                    fold_of(F.col("id"), 3).alias("f"), "id").collect()
    for r in got:
        h = int(hashlib.md5(f"split:24:{r['id']}".encode()).hexdigest()[:8], 16)
        f = int(hashlib.md5(f"fold:24:{r['id']}".encode()).hexdigest()[:8], 16) % 3
        assert (r["h"], r["f"]) == (h, f)


def test_drop_repeated_rows_treats_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (1, float("nan"), None), (1, 2.0, "x")],
                               "k INT, d DOUBLE, s STRING")
    out = drop_repeated_rows(df).collect()
    assert len(out) == 2
    assert sum(1 for r in out if r["d"] is not None and math.isnan(r["d"])) == 1


def test_latest_per_key_prefers_later_extract_then_larger_id(spark):
    # Made-up extracts: a re-extract, a tie broken by row id, an exact repeat.
    df = spark.createDataFrame(
        [(1, 10, "2024-01-02", 1), (2, 10, "2024-01-03", 1), (3, 10, "2024-01-03", 1),
         (3, 10, "2024-01-03", 1), (4, 11, "2024-01-01", 2)],
        "row_id INT, sub INT, at STRING, month INT")
    out = sorted(latest_per_key(df, ["sub", "month"], ["at", "row_id"]).collect())
    assert [(r["row_id"], r["sub"]) for r in out] == [(3, 10), (4, 11)]


def test_validation_names_every_failing_column(spark, small_dir):
    from churnflow.plans.inputs import roles

    r = roles(spark, small_dir)
    # Made-up rows: a NaN numeric, an empty plan and a null plan at once.
    cols = ", ".join(f"{c} STRING" if c in (r.label, *r.categoricals) else f"{c} DOUBLE"
                     for c in r.schema_order)
    values = {c: 1.0 for c in r.numerics}
    values.update({r.label: "No", "internationalplan": "", "voicemailplan": None,
                   "totaldaycharge": float("nan")})
    df = spark.createDataFrame([tuple(values[c] for c in r.schema_order)], cols)
    from churnflow.operators.cleaning import completeness_violations, require_complete

    with pytest.raises(MissingValuesError) as err:
        require_complete(df, r, list(r.schema_order))
    assert set(err.value.columns) == {"internationalplan", "voicemailplan", "totaldaycharge"}
    assert {x["column_name"] for x in completeness_violations(df, r).collect()} == set(err.value.columns)


def test_quarantine_and_remainder_cover_the_input(spark, odd_dir):
    from churnflow.operators.cleaning import split_unlabelled
    from churnflow.plans.inputs import months

    df = months(spark, odd_dir)
    bad, good = split_unlabelled(df, "churn")
    assert bad.count() + good.count() == df.count()
    assert good.where("churn IS NULL OR churn = ''").count() == 0
    assert {r["reason"] for r in bad.select("reason").distinct().collect()} <= {"label_null", "label_empty"}
