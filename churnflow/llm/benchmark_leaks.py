"""Passages of benchmark items inside documents.

An item is seen as windows of ten words, and a document leaks an item where it
holds one of its windows word for word.  Finding them is a set join with a
prefix filter: a window's shingles of three words are put in order of rarity
over all documents, and as a window must be held whole, its rarest shingle alone
has to be looked up.  Places where a document has such a shingle carry the
hashes of the words around them.  A join with the windows then checks that the
window fits into the document at that place, and compares it word by word.

The words of a document leave the tasks that read it only around such places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.key_filter import KeyFilter, key_filter
from churnflow.llm.words import Alphabet, SPACED, mix, word_runs
from churnflow.runtime import Staged

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
_STEPS = mix(np.arange(1, 1 + WINDOW_WORDS, dtype=np.uint64)) | np.uint64(1)


def _no_word() -> np.ndarray:
    gap = np.zeros(256, bool)
    gap[:0x80] = True
    gap[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False
    return gap


#: Words of letters, digits and everything beyond ASCII, with A-Z in lower case.
WORDS = Alphabet(SPACED.fold, _no_word())


def shingle_keys(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash for each run of ``words`` consecutive words, whatever row they are in."""
    count = max(0, len(hashes) - words + 1)
    total = np.full(count, np.uint64(words))
    for k in range(words):
        total += hashes[k : k + count] * _STEPS[k]
    return mix(total)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    ends = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item, with its words and the keys of its shingles."""
    for batch in batches:
        for first, last, hashes, bounds in word_runs(batch.column("text"), WORDS):
            counts = np.diff(bounds)
            for length in np.unique(np.minimum(counts[counts > 0], WINDOW_WORDS)):
                of = counts == length if length < WINDOW_WORDS else counts >= length
                rows = np.repeat(np.arange(len(counts)), np.where(of, counts - length + 1, 0))
                start = np.arange(len(rows)) - np.searchsorted(rows, rows) + bounds[:-1][rows]
                size = min(SHINGLE_WORDS, length)
                words = hashes[start[:, None] + np.arange(length)]
                keys = shingle_keys(hashes, size)[start[:, None] + np.arange(length - size + 1)]
                whole = mix((words * _STEPS[:length]).sum(axis=1, dtype=np.uint64) + np.uint64(length))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("item_id").take(pa.array(rows + first)),
                        pa.array(whole.view(np.int64)),
                        _lists(words.reshape(-1), np.full(len(rows), length)),
                        _lists(keys.reshape(-1), np.full(len(rows), keys.shape[1])),
                    ],
                    names=["item_id", "window", "words", "keys"],
                )


def _marked(hashes: np.ndarray, sizes: list[int], wanted: KeyFilter) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shingle size, the places in a run of words whose shingles may be wanted, and their keys."""
    for size in sizes:
        keys = shingle_keys(hashes, size)
        places = wanted.places(keys)
        yield size, places, keys[places]


def _sightings(shared, sizes: list[int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, _ in word_runs(batch.column("text"), WORDS):
                found = np.concatenate([keys for _, _, keys in _marked(hashes, sizes, shared.value)])
                keys, times = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "times"])

    return count


def _candidates(shared, sizes: list[int]):
    """Per document its words, and the places where a window may lie: the key, the
    number of words before it, and the words around it."""
    lead = WINDOW_WORDS - SHINGLE_WORDS

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in word_runs(batch.column("text"), WORDS):
                padded = np.concatenate([np.zeros(lead, np.uint64), hashes, np.zeros(WINDOW_WORDS, np.uint64)])
                rows, places, keys, around, widths = [], [], [], [], []
                for size, place, key in _marked(hashes, sizes, shared.value):
                    # A shorter shingle is a whole item, with no words around it to compare.
                    before, width = (lead, lead + WINDOW_WORDS) if size == SHINGLE_WORDS else (0, size)
                    rows.append(np.searchsorted(bounds, place, "right") - 1)
                    places.append(place)
                    keys.append(key)
                    around.append(padded[(place + lead - before)[:, None] + np.arange(width)].reshape(-1))
                    widths.append(np.full(len(place), width))
                # Lists are cut by row, so places of all sizes go in order of their rows.
                row, width = np.concatenate(rows), np.concatenate(widths)
                order = np.argsort(row, kind="stable")
                contexts = _lists(np.concatenate(around), width).take(pa.array(order))
                place = np.concatenate(places)[order] - bounds[:-1][row[order]]
                spots = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(keys)[order].view(np.int64)), pa.array(place.astype(np.int64)), contexts],
                    names=["key", "place", "around"],
                )
                cuts = np.searchsorted(row[order], np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(first, last - first) for c in ("row", "doc_id")),
                        pa.array(np.diff(bounds).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(cuts), spots),
                    ],
                    names=["row", "doc_id", "n_words", "spots"],
                )

    return find


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which documents hold passages of which benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns for each row of ``docs``:
    ``doc_id``, ``n_words``, ``n_hit`` (its words inside windows of items) and
    ``item_ids`` (items with such windows, as sorted strings).  An item of fewer
    words than a window is one window; one without words, or null, is never
    found.  An item without id counts for ``n_hit`` only.  Texts may be null, and
    ids may repeat: documents are told apart by row, items with one id are one.
    """
    spark = docs.sparkSession
    staged = Staged(spark, "leaks")
    windows = staged.save(
        items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
            _windows, "item_id string, window long, words array<long>, keys array<long>"
        )
    )
    distinct = windows.groupBy("window").agg(F.first("words").alias("words"), F.first("keys").alias("keys"))
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()] or [SHINGLE_WORDS]

    def asked(keys: DataFrame):
        return spark.sparkContext.broadcast(key_filter(keys))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    every = asked(windows.select(F.explode("keys").alias("key")).distinct())
    seen = (
        texts.select("text")
        .mapInArrow(_sightings(every, sizes), "key long, times long")
        .groupBy("key")
        .agg(F.sum("times").alias("times"))
    )
    # The prefix of a window that must be held whole is its rarest shingle.
    rarest = staged.save(
        distinct.select("window", "words", F.posexplode("keys").alias("place", "key"))
        .join(seen, "key")
        .groupBy("window")
        .agg(
            F.min_by(F.struct("key", F.col("place").alias("ahead"), "words"), F.struct("times", "key", "place")).alias("w")
        )
        .select("window", "w.*")
    )
    found = staged.save(
        texts.mapInArrow(
            _candidates(asked(rarest.select("key").distinct()), sizes),
            f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long,"
            " spots array<struct<key: long, place: long, around: array<long>>>",
        )
    )
    size = F.size("words")
    start = F.col("place") - F.col("ahead")
    lead = F.when(F.size("around") > SHINGLE_WORDS, WINDOW_WORDS - SHINGLE_WORDS).otherwise(0)
    hits = (
        found.select("row", "n_words", F.inline("spots"))
        .join(rarest, "key")
        .where((start >= 0) & (start + size <= F.col("n_words")))
        .where(F.slice("around", lead - F.col("ahead") + 1, size) == F.col("words"))
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set(F.struct(start.alias("start"), (start + size).alias("end")))).alias("spans"),
            F.array_sort(F.collect_set("window")).alias("held"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + s["end"] - F.greatest(s["start"], a["end"])).alias("n"), s["end"].alias("end")
        ),
        lambda a: a["n"],
    )
    hits = staged.save(hits.select("row", covered.alias("n_hit"), "held"))
    # Copies hold the same windows, and their items are listed once for all of them.
    listed = (
        hits.select("held").distinct()
        .select("held", F.explode("held").alias("window"))
        .join(windows.select("window", "item_id").distinct(), "window")
        .groupBy("held")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    named = hits.join(listed, "held").select("row", "n_hit", "item_ids")
    return found.select("row", "doc_id", "n_words").join(named, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
