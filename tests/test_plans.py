"""Plan shape: no Python in the hot path, scans pruned, filters pushed."""

from __future__ import annotations

import pytest

from churnflow.plans import cleaning, evaluation, exploration, features


@pytest.mark.parametrize("job", [
    exploration.missing_profile, exploration.numeric_summary_by_churn,
    exploration.crosstab_account_length, exploration.rows_per_source_file,
    cleaning.load_clean_subscribers, cleaning.latest_subscriber_month,
    features.fold_fill_values, evaluation.roc_area_scores, evaluation.metrics_by_market,
])
def test_no_python_udf_in_plan(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = exploration.churn_by_voicemail_plan(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<churn:string,voicemailplan:string>" in plan


def test_filter_reaches_the_scan(spark, small_dir):
    plan = cleaning.filter_empty_strings(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(voicemailplan), EqualTo(voicemailplan,)]" in plan


def test_profiles_take_one_scan(spark, small_dir):
    plan = exploration.missing_profile(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
