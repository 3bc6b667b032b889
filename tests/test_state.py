"""What jobs keep between runs, and input that changes under them."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from churnflow.plans.modelling import input_fingerprint

def _at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def _closed(spark, paths):
    rows = spark.read.parquet(paths.out("closed")).collect()
    return sorted((r.window_start, r.market, r.requests) for r in rows)


def test_rewritten_input_is_noticed(spark, small_dir, work_dir):
    copy = f"{work_dir}-input".removeprefix("file:")
    os.makedirs(copy)
    for name in ("subscriber_months", "column_roles"):
        shutil.copy(f"{small_dir}/{name}.parquet", copy)
    before = input_fingerprint(spark, copy)
    assert input_fingerprint(spark, copy) == before
    os.utime(f"{copy}/subscriber_months.parquet", (1, 1))
    assert input_fingerprint(spark, copy) != before
