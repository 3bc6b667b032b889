"""Each job against its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from churnflow.plans import (
    exploration,
    features,
)

ORDERED = {"churn_by_service_calls"}


def test_exploration_report_agrees_with_profiles(spark, odd_dir):
    report = exploration.explore_subscribers(spark, odd_dir).collect()
    by_section: dict = {}
    for r in report:
        by_section.setdefault(r["section"], {})[(r["column_name"], r["key"], r["churn"])] = r["value"]
    balance = {("churn", None, r["churn"]): float(r["rows"])
               for r in exploration.class_balance(spark, odd_dir).collect()}
    assert by_section["class_balance"] == balance
    plans = {("voicemailplan", r["voicemailplan"], r["churn"]): float(r["plan_count"])
             for r in exploration.churn_by_voicemail_plan(spark, odd_dir).collect()}
    assert by_section["voicemail_plan"] == plans
    calls = {("numbercustomerservicecalls", None if r[0] is None else str(r[0]), r[1]): float(r[2])
             for r in exploration.churn_by_service_calls(spark, odd_dir).collect()}
    assert by_section["service_calls"] == calls
    missing = {r["column_name"]: float(r["missing"]) for r in exploration.missing_profile(spark, odd_dir).collect()}
    assert {c: v for (c, _, _), v in by_section["missing"].items()} == missing
    summary = exploration.numeric_summary(spark, odd_dir).collect()
    for r in summary:
        assert by_section["summary"][(r["column_name"], "mean", None)] == pytest.approx(r["mean"])
