"""Parsing raw CSV lines and JSON profiles, and the JSON Lines sink."""

from __future__ import annotations

import csv
import io
import math

import pytest

from churnflow.plans import ingest
from churnflow.plans.inputs import csv_lines, roles
from churnflow.sources.profile_json import parse_profile_lines


def _roles(spark, small_dir):
    return roles(spark, small_dir)


def _python_parse(text: str, n: int):
    fields = next(csv.reader(io.StringIO(text)))
    return fields if len(fields) == n else None


def test_csv_rows_match_python_csv_reader(spark, small_dir):
    r = _roles(spark, small_dir)
    lines = csv_lines(spark, small_dir).collect()
    parsed = {(x["file_name"], x["line_no"]): x for x in ingest.parse_subscriber_csv(spark, small_dir).tokens.collect()}
    header = ",".join(r.schema_order)
    expected = {}
    for x in lines:
        text = x["line"][:-1] if x["line"].endswith("\r") else x["line"]
        if not text.strip() or text == header:
            continue
        fields = _python_parse(text, len(r.schema_order))
        if fields is not None:
            expected[(x["file_name"], x["line_no"])] = fields
    assert set(parsed) == set(expected)
    for key, fields in expected.items():
        row = parsed[key]
        for name, raw in zip(r.schema_order, fields):
            value = row[name]
            if raw in ("", " "):
                assert value in (None, ""), (key, name, raw, value)
            else:
                assert value == raw, (key, name, raw, value)


def test_profile_json_rules(spark):
    # Made-up profile lines, including malformed ones.
    bodies = [
        '{"age": 42, "name": " Ana Ñ "}', '{"name": "x", "age": "42"}', '{"age": 42.5}',
        '{"age": 3000000000, "name": ""}', '{"age": -7, "plan": "family"}', '[1, 2]',
        '{"age": 4', '   ', '{"name": null, "age": null}', '{"name": 5}',
    ]
    df = spark.createDataFrame([("p.json", i + 1, b) for i, b in enumerate(bodies)],
                               "file_name STRING, line_no INT, body STRING")
    parsed = parse_profile_lines(df)
    rows = {r["line_no"]: (r["age"], r["name"], r["malformed"]) for r in parsed.rows.collect()}
    assert rows == {
        1: (42, " Ana Ñ ", False), 2: (None, "x", False), 3: (None, None, False),
        4: (None, "", False), 5: (-7, None, False), 6: (None, None, True),
        7: (None, None, True), 9: (None, None, False), 10: (None, None, False),
    }
    per_file = parsed.malformed_per_file.first()
    assert (per_file["lines"], per_file["malformed"]) == (9, 2)


def _drop(spark, path, lines):
    spark.createDataFrame([("\n".join(lines) + "\n",)], "value STRING").coalesce(1).write.text(path)
