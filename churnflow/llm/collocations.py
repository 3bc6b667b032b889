"""Phrases whose words belong together, mined from texts by language.

Counts are kept as stripes: a prefix of one or more words owns a counter of the
words that follow it.  A task counts the stripes of its texts, Spark brings the
stripes of one prefix together, and they are added up word by word.  A merged
stripe then tells everything about its prefix at once: which phrases extend it,
how often each occurs, and how much of the prefix the most frequent one covers.

Phrases grow by one word a pass.  A phrase that is frequent has frequent parts,
so a pass only counts phrases whose two parts, one word shorter, the pass before
found to be frequent; a filter of bounded size tells the tasks.  What the filter
lets through beyond those is counted too and falls away afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.key_filter import key_filter
from churnflow.llm.words import SPACED, Alphabet, hash_spans, mix, span_runs
from churnflow.runtime import Staged

LONGEST = 4
#: Words counted by a task before it hands its stripes on, and words in one row of a stripe.
HELD_WORDS, ROW_WORDS = 1 << 21, 256
#: A prefix with this share of all words has its stripe cut into 64 parts.
HOT_SHARE = 0.001
_ODD = np.uint64(0xD6E8FEB86659FD93)


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    marked = np.zeros(256, bool)
    for low, high in ranges:
        marked[low : high + 1] = True
    return marked


#: Phrases end at these marks and line breaks.
BREAKS = _bytes((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
WORDS = Alphabet(SPACED.fold, BREAKS | _bytes((0x20, 0x20), (0x09, 0x09)))


def extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of the phrase that a word adds to a prefix."""
    return mix(prefix * _ODD + word)


def _runs(batch: pa.RecordBatch):
    """Rows, bytes and words of runs of texts, each word's language key, and
    whether the next word follows it in the same piece of text."""
    roots = batch.column("root").to_numpy().view(np.uint64)
    for first, last, part, starts, ends, bounds in span_runs(batch.column("text"), WORDS):
        rows = np.repeat(np.arange(first, last), np.diff(bounds))
        breaks = np.zeros(len(part) + 1, np.int32)
        np.cumsum(BREAKS[part], out=breaks[1:])
        follows = np.zeros(len(starts), bool)
        follows[:-1] = (breaks[starts[1:]] == breaks[ends[:-1]]) & (rows[1:] == rows[:-1])
        yield rows, part, starts, ends, hash_spans(part, starts, ends, WORDS), roots[rows], follows


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each run of texts with their counts."""
    for batch in batches:
        for rows, part, starts, ends, hashes, roots, _ in _runs(batch):
            keys, seen, times = np.unique(extended(roots, hashes), return_index=True, return_counts=True)
            sizes = (ends - starts)[seen]
            offsets = np.zeros(len(keys) + 1, np.int64)
            np.cumsum(sizes, out=offsets[1:])
            letters = part[np.arange(offsets[-1]) + np.repeat(starts[seen] - offsets[:-1], sizes)]
            words = pa.StringArray.from_buffers(
                len(keys), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(WORDS.fold[letters].astype(np.uint8))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang").take(pa.array(rows[seen])),
                    pa.array(keys.view(np.int64)),
                    pa.array(hashes[seen].view(np.int64)),
                    words,
                    pa.array(times.astype(np.int64)),
                ],
                names=["lang", "key", "word", "phrase", "n"],
            )


def _added_up(prefix: np.ndarray, word: np.ndarray, times: np.ndarray):
    """Stripes in order of prefix and word, with one count for each word."""
    order = np.lexsort((word, prefix))
    prefix, word = prefix[order], word[order]
    fresh = np.ones(len(prefix), bool)
    fresh[1:] = (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1])
    first = np.flatnonzero(fresh)
    return prefix[first], word[first], np.add.reduceat(times[order], first) if len(first) else times


def _stripes(frequent, hot: np.ndarray, size: int):
    """Stripes of the prefixes of ``size - 1`` words, each row a part of one."""

    def rows_of(counted: list) -> pa.RecordBatch:
        prefix, word, times = _added_up(*map(np.concatenate, zip(*counted)))
        # Words are in order of their hashes, so the highest bits cut a hot stripe into parts.
        part = np.where(np.isin(prefix, hot), word >> np.uint64(58), np.uint64(0))
        change = np.ones(len(prefix), bool)
        change[1:] = (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])
        opened = np.flatnonzero(change)
        within = np.arange(len(prefix)) - np.repeat(opened, np.diff(np.append(opened, len(prefix))))
        start = np.flatnonzero(within % ROW_WORDS == 0)
        cuts = pa.array(np.append(start, len(prefix)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(prefix[start].view(np.int64)),
                pa.array(part[start].astype(np.int32)),
                pa.ListArray.from_arrays(cuts, pa.array(word.view(np.int64))),
                pa.ListArray.from_arrays(cuts, pa.array(times)),
            ],
            names=["prefix", "part", "words", "times"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counted, held = frequent.value, [], 0
        for batch in batches:
            for _, _, _, _, hashes, roots, follows in _runs(batch):
                n = len(hashes) - size + 1
                if n < 1:
                    continue
                keys, whole = extended(roots, hashes), np.ones(len(hashes), bool)
                for k in range(1, size - 1):
                    keys = extended(keys[:-1], hashes[k:])
                    whole = whole[:-1] & follows[k - 1 : len(hashes) - 1]
                often = np.zeros(len(keys), bool)
                often[known.places(keys)] = True
                often &= whole
                kept = np.flatnonzero(often[:-1] & often[1:] & follows[size - 2 : len(hashes) - 1])
                counted.append((keys[kept], hashes[kept + size - 1], np.ones(len(kept), np.int64)))
                held += len(kept)
                if held >= HELD_WORDS:
                    yield rows_of(counted)
                    counted, held = [], 0
        if held:
            yield rows_of(counted)

    return count


def _merged(fewest: int):
    """Adds up stripes that come in order of prefix and part; gives the frequent phrases."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def phrases(prefix, word, times):
            often = times >= fewest
            prefix, word = prefix[often], word[often]
            columns = [extended(prefix, word), prefix, word]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c.view(np.int64)) for c in columns), pa.array(times[often])],
                names=["key", "prefix", "word", "n"],
            )

        open_stripe = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("words")
            prefix = np.repeat(batch.column("prefix").to_numpy().view(np.uint64), np.asarray(lists.value_lengths()))
            word = lists.flatten().to_numpy().view(np.uint64)
            times = batch.column("times").flatten().to_numpy()
            prefix, word, times = _added_up(*map(np.concatenate, zip(open_stripe, (prefix, word, times))))
            # The last stripe may go on in the next batch.
            last = prefix == batch.column("prefix")[-1].as_py() % (1 << 64)
            yield phrases(prefix[~last], word[~last], times[~last])
            open_stripe = (prefix[last], word[last], times[last])
        yield phrases(*open_stripe)

    return merge


def collocations(
    docs: DataFrame, fewest: int = 30, covered_percent: int = 80, most: int = 2000, scale: int = 2_000_000
) -> DataFrame:
    """The phrases of two to four words that hold together best, by language.

    ``docs`` needs ``lang`` (null counts as ``und``) and ``text``; other columns
    are ignored.  Words are in lower case (A-Z), and no phrase spans a mark of
    ``.,;:!?`` or a line break.  A phrase that occurs ``fewest`` times or more is
    cut into two parts where that scores lowest: ``scale`` times its count
    ``a`` over the sum of the counts ``l`` and ``r`` of its parts, rounded down;
    of equal cuts the first.  Phrases drop out when a longer frequent phrase
    accounts for ``covered_percent`` of their occurrences.  Returns, for the
    ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.  Equal
    scores go by count, then by phrase.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    staged = Staged(spark, "collocations")
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("root"), "text")
    words = staged.save(
        texts.mapInArrow(_words, "lang string, key long, word long, phrase string, n long")
        .groupBy("lang", "key", "word", "phrase")
        .agg(F.sum("n").alias("n"))
    )
    totals = staged.save(words.groupBy("lang").agg(F.sum("n").alias("n")))
    all_words = totals.agg(F.sum("n")).first()[0] or 0
    single = words.where(F.col("n") >= fewest)
    levels = [staged.save(single.select("lang", "key", "phrase", F.array("word").alias("words"), "n"))]
    for size in range(2, LONGEST + 1):
        shorter = levels[-1]
        hot = shorter.where(F.col("n") >= max(fewest, HOT_SHARE * all_words)).select("key").collect()
        hot = np.array([r.key for r in hot], np.int64).view(np.uint64)
        frequent = spark.sparkContext.broadcast(key_filter(shorter))
        stripes = texts.select("root", "text").mapInArrow(
            _stripes(frequent, hot, size), "prefix long, part int, words array<long>, times array<long>"
        )
        found = (
            stripes.repartition("prefix", "part")
            .sortWithinPartitions("prefix", "part")
            .mapInArrow(_merged(fewest), "key long, prefix long, word long, n long")
        )
        before = shorter.select("lang", F.col("key").alias("prefix"), F.col("phrase").alias("start"), "words")
        next_word = single.select("lang", "word", F.col("phrase").alias("end"))
        levels.append(
            staged.save(
                found.join(before, "prefix")
                .join(next_word, ["lang", "word"])
                .select(
                    "lang",
                    "key",
                    F.concat_ws(" ", "start", "end").alias("phrase"),
                    F.concat("words", F.array("word")).alias("words"),
                    "n",
                )
            )
        )
    counts, phrases = levels[0], levels[1]
    for level in levels[1:]:
        counts = counts.union(level)
    for level in levels[2:]:
        phrases = phrases.union(level)

    def count_of(part: str, name: str) -> DataFrame:
        return counts.select("lang", F.col("words").alias(part), F.col("n").alias(name))

    # A phrase covered by a longer one is covered by one that is a single word longer.
    size = F.size("words")
    longer = phrases.where(size > 2).select(
        "lang", F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"), "n"
    )
    covers = longer.groupBy("lang", "words").agg(F.max("n").alias("longest"))

    def exact(name: str, digits: int = 20):
        return F.col(name).cast(f"decimal({digits},0)")

    covered = exact("longest") * 100 >= exact("n") * covered_percent
    candidates = phrases.join(covers, ["lang", "words"], "left").where(~F.coalesce(covered, F.lit(False)))
    cuts = (
        candidates.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
        .withColumn("first", F.slice("words", 1, F.col("cut")))
        .withColumn("rest", F.slice("words", F.col("cut") + 1, size))
        .join(count_of("first", "l"), ["lang", "first"])
        .join(count_of("rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr(f"cast({scale}BD * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as bigint)"))
    )
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score"
    )
