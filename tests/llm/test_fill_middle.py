"""Texts rearranged for infilling, against a plain version; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from churnflow.llm.fill_middle import BLOCK_BYTES, CutText, fill_in_middle, restored_text

DOCS = "doc_id BIGINT, text STRING, form STRING, output BIGINT"


def plainly(doc_id, text):
    """What the operator should give, one unit at a time."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_as_drawn_and_can_be_rebuilt(spark):
    draw = random.Random(5)
    signs = ["word", "Ab", " ", "\n", "é", "ñandú", "漢字", "😀", "<", ">", "<P", "S>", "12", "."]
    texts = ["".join(draw.choices(signs, k=draw.randrange(1, 90))) for _ in range(150)]
    texts += [None, "", "a", "😀", "holds <M> already", "x" * 3 * BLOCK_BYTES, "é漢 a1" * 20_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", "clash", 1), (3, texts[3], "clash", 1)]
    made = fill_in_middle(spark.createDataFrame(rows, DOCS))
    found = made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    expected = [(i, *plainly(i, t or ""), t or "") for i, t, *_ in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0


def test_cut_finds_every_unit_over_many_blocks():
    text = "one é two漢" * 3000
    cut = CutText(np.frombuffer(text.encode(), np.uint8))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    ends = np.cumsum([0] + [len(u) for u in units])
    sizes = np.cumsum([0] + [len(u.encode()) for u in units])
    assert cut.tree.units == len(units)
    for place in [*range(0, len(units), 501), len(units) - 1, len(units)]:
        assert cut.cut(place) == (sizes[place], ends[place])
