"""Benchmark passages in documents, against a plain version; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from churnflow.llm.benchmark_leaks import WINDOW_WORDS, benchmark_leaks

DOCS = "doc_id BIGINT, text STRING, item_id STRING, window BIGINT"
ITEMS = "item_id BIGINT, text STRING, words STRING"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def plainly(docs, items):
    windows = defaultdict(set)
    for item_id, text, _ in items:
        w = words(text)
        size = min(WINDOW_WORDS, len(w))
        for start in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[start : start + size])].add(item_id)
    out = []
    for doc_id, text, *_ in docs:
        w, hit, ids = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for start in range(len(w) - size + 1):
                if tuple(w[start : start + size]) in windows:
                    hit.update(range(start, start + size))
                    ids |= windows[tuple(w[start : start + size])]
        out.append((doc_id, len(w), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(out, key=repr)


def found(spark, docs, items):
    result = benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    return sorted(map(tuple, result.collect()), key=repr)


def test_passages_are_found_word_for_word(spark):
    draw = random.Random(11)
    stock = ["the", "of", "a", "river", "Été", "42", "x1", "house", "blue", "漢字", "and", "stone"]

    def text(n):
        return "".join(draw.choice(stock) + draw.choice([" ", ", ", "\n", " - "]) for _ in range(n))

    items = [(i, text(draw.randrange(11, 40)), "clash") for i in range(12)]
    items += [(20, "Paris", "clash"), (21, "north pole", "clash"), (22, "one two three", "clash"),
              (23, "one two three four", "clash"), (24, None, "clash"), (25, " .,- ", "clash"),
              (26, items[0][1], "clash"), (0, items[1][1], "clash"), (None, "stands without any id here", "clash")]
    docs = [text(60) for _ in range(10)]
    for item in items[:12]:
        w = words(item[1])
        docs.append(text(5) + " ".join(w[1:11]).upper() + " " + text(5))     # one window
        docs.append(text(5) + " ".join(w[:9]) + " gap " + " ".join(w[9:]))    # broken after nine words
        docs.append(" ".join(w[-10:]))                                        # the last window, and nothing else
        docs.append(" ".join(w[-9:]))                                         # too short
    docs += [None, "", "...", "in paris", "north", "North Pole", "one two three", "one two three four five",
             "stands without any id here", " ".join([items[3][1]] * 40)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(docs)] + [(4, docs[12], "clash", 1), (None, docs[13], "clash", 1)]
    result = found(spark, rows, items)
    assert result == plainly(rows, items)
    assert sum(hit > 0 for _, _, hit, _ in result) >= 24


def test_empty_tables(spark):
    item = (1, " ".join("abcdefghijkl"), "clash")
    doc = (7, " ".join("abcdefghijklm"), "clash", 1)
    assert found(spark, [], [item]) == []
    assert found(spark, [doc], []) == [(7, 13, 0, [])]
    assert found(spark, [doc], [item]) == [(7, 13, 12, ["1"])]
