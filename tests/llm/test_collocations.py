"""Phrase mining against a plain version; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from churnflow.llm import collocations as mining
from churnflow.llm.collocations import collocations

DOCS = "doc_id BIGINT, lang STRING, text STRING, word STRING, n STRING"


def plainly(rows, fewest, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= fewest}
        found = []
        for p, a in frequent.items():
            if any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in frequent.items()
            ):
                continue
            score, cut = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def texts(seed, n):
    draw = random.Random(seed)
    stock = ["New", "york", "is", "a", "city", "the", "of", "Été", "漢字", "x\x00y", "state", "don't"]
    passages = ["in the city of New York", "a state of mind, a state of mind", "the the the the the"]
    rows = []
    for i in range(n):
        words = [draw.choice(stock + passages) + draw.choice(["", "", "", ",", ".", "\n", "\t", " \r"]) for _ in range(30)]
        rows.append((i, draw.choice(["en", "EN", None, "und", "fr"]), " ".join(words), "clash", "clash"))
    return rows + [(n, "en", None, "", ""), (n, "en", "", "", ""), (n, "zz", " .,\n", "", ""), rows[0], rows[0]]


@pytest.mark.parametrize("held_words, row_words, hot_share", [(1 << 21, 256, 0.001), (300, 2, 0.05)])
def test_phrases_counts_and_scores(spark, monkeypatch, held_words, row_words, hot_share):
    monkeypatch.setattr(mining, "HELD_WORDS", held_words)
    monkeypatch.setattr(mining, "ROW_WORDS", row_words)
    monkeypatch.setattr(mining, "HOT_SHARE", hot_share)
    rows = texts(3, 120)
    found = collocations(spark.createDataFrame(rows, DOCS), fewest=6, most=40)
    result = sorted(map(tuple, found.collect()))
    assert result == plainly(rows, 6, 40)
    assert {row[0] for row in result} == {"en", "EN", "und", "fr"}


def test_nothing_frequent_gives_no_rows(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations(spark.createDataFrame(texts(4, 3), DOCS), fewest=10_000).count() == 0
