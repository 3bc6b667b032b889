"""Language-model scores from a hashed maximum-entropy model.

A word's probability is split into two factors.  The class of a word, its
ending, is predicted by a softmax over hashed features of the words before it:
the last word, the one before (a skip), both together, and the endings of the
last four.  Within its class a word has the share its count gives it.  Weights
are learned by distributed gradient updates: every task improves the shared
weights on its own texts, and the results are averaged per feature.  The table of
weights grows with the number of distinct words.

Counts cover the whole training text.  The most frequent words travel to every
task as a table of bounded size; the many rare ones are joined by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.words import SPACED, hash_spans, mix, span_runs
from churnflow.runtime import Staged

#: Classes: the end of a text, the most common endings, and all other endings.
CLASSES = 32
#: Features per word.
FEATURES = 6
#: The hashed weight table has a row for about this many distinct words, and so
#: grows with the texts.  Every task holds it; the upper bound makes it 32 MB.
WORDS_PER_ROW = 16
LEAST_ROWS, MOST_ROWS = 1 << 13, 1 << 18
#: Weight rows, and tasks' results, that are averaged together.
ROWS_A_PART, LEARNERS_A_PART = 512, 256
#: Words whose counts every task holds.
FREQUENT_WORDS = 300_000
#: Passes of distributed updates; each trains on its own part of the texts.
ROUNDS = 2
SMOOTHING = 0.1
_BATCH = 4096
_END = np.uint64(0xE0D)
_START = np.uint64(0x57A27)


@dataclass
class Model:
    """What tasks need to score: classes of endings, weights and frequent words."""

    classes: np.ndarray
    weights: np.ndarray
    words: np.ndarray
    log_counts: np.ndarray
    #: log10 of each class's smoothed count.
    class_mass: np.ndarray


def endings(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A word's last two bytes as a number from 1; one for a word of one byte."""
    last = SPACED.fold[part[ends - 1]].astype(np.int64)
    before = np.where(ends - starts > 1, SPACED.fold[part[ends - 2]].astype(np.int64), 0)
    return np.maximum(before * 256 + last, 1)


@dataclass
class Tokens:
    """Words of a run of texts with an end after each text."""

    hashes: np.ndarray
    endings: np.ndarray
    row: np.ndarray
    #: Place of each token within its text.
    place: np.ndarray


def read_tokens(column: pa.Array) -> Iterator[tuple[int, int, Tokens]]:
    for first, last, part, starts, ends, bounds in span_runs(column, SPACED):
        texts = last - first
        row = np.repeat(np.arange(texts), np.diff(bounds))
        at = np.arange(len(starts)) + row
        final = bounds[1:] + np.arange(texts)
        hashes = np.full(len(starts) + texts, _END)
        hashes[at] = hash_spans(part, starts, ends, SPACED)
        ending = np.zeros(len(hashes), np.int64)
        ending[at] = endings(part, starts, ends)
        rows = np.empty(len(hashes), np.int64)
        rows[at], rows[final] = row, np.arange(texts)
        begin = bounds[:-1] + np.arange(texts)
        yield first, last, Tokens(hashes, ending, rows, np.arange(len(hashes)) - begin[rows])


def features(tokens: Tokens, classes: np.ndarray, size: int) -> np.ndarray:
    """Rows, in a weight table of ``size`` rows, of the words before each token."""
    def back(values: np.ndarray, steps: int, start) -> np.ndarray:
        moved = np.full(len(values), start, values.dtype)
        moved[steps:] = values[: max(0, len(values) - steps)]
        return np.where(tokens.place >= steps, moved, start)

    kinds = classes[tokens.endings].astype(np.uint64)
    one, two = back(tokens.hashes, 1, _START), back(tokens.hashes, 2, _START)
    k1, k2, k3, k4 = (back(kinds, s, np.uint64(CLASSES)) for s in (1, 2, 3, 4))
    pair = np.uint64(CLASSES + 1)
    keys = [
        np.zeros(len(one), np.uint64),
        one,
        two * np.uint64(3),
        one * np.uint64(5) + two * np.uint64(7),
        k1 * pair + k2 + np.uint64(1 << 20),
        k3 * pair + k4 + np.uint64(1 << 21),
    ]
    rows = np.stack([mix(key + np.uint64(i << 40)) % np.uint64(size) for i, key in enumerate(keys)], axis=1)
    return rows.astype(np.int32)


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax over the classes; ``rows`` holds each token's weight rows."""
    scores = weights.take(rows[:, 0], axis=0)
    for k in range(1, rows.shape[1]):
        scores += weights.take(rows[:, k], axis=0)
    np.clip(scores, -40, 40, out=scores)
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[1], scores.dtype))[:, None]
    return scores


def _order(rows: np.ndarray, size: int) -> np.ndarray:
    """Stable order of row numbers below ``size``, in passes of 16 bits, which numpy sorts by counting."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    if size > 1 << 16:
        order = order[np.argsort((rows[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def update(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, kinds: np.ndarray, rate: float = 0.15) -> None:
    """One step of AdaGrad on a batch of tokens, in place."""
    error = class_chances(weights, rows)
    error[np.arange(len(kinds)), kinds] -= 1
    flat = rows.reshape(-1)
    order = _order(flat, len(weights))
    flat = flat[order]
    first = np.flatnonzero(np.diff(flat, prepend=-1))
    touched = flat[first]
    slope = np.add.reduceat(error[order // rows.shape[1]], first, axis=0) / len(kinds)
    squares[touched] += slope * slope
    weights[touched] -= rate * slope / (np.sqrt(squares[touched]) + 1e-6)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of a task's texts, merged before they leave it."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    size = 0

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, ending, counts = (np.concatenate(x) for x in zip(*held))
        distinct, first, place = np.unique(words, return_index=True, return_inverse=True)
        return distinct, ending[first], np.bincount(place, counts).astype(np.int64)

    def out(words: np.ndarray, ending: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(ending.astype(np.int32)), pa.array(counts)],
            names=["word", "ending", "count"],
        )

    for batch in batches:
        for _, _, tokens in read_tokens(batch.column("text")):
            held.append((tokens.hashes, tokens.endings, np.ones(len(tokens.hashes), np.int64)))
            size += len(tokens.hashes)
            if size > 2_000_000:
                held = [merged()]
                size = len(held[0][0])
                if size > 1_000_000:
                    yield out(*held[0])
                    held, size = [], 0
    if held:
        yield out(*merged())


def _trained(model):
    """Each task's weights after its texts, with the number of updates of each row."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = model.value
        weights = shared.weights.copy()
        squares = np.full_like(weights, 1e-4)
        times = np.zeros(len(weights), np.int64)
        rows, kinds = [], []
        held = 0

        def learn(last: bool) -> None:
            nonlocal held
            if held and (last or held >= _BATCH):
                all_rows, all_kinds = np.concatenate(rows), np.concatenate(kinds)
                for first in range(0, len(all_rows), _BATCH):
                    chosen = slice(first, first + _BATCH)
                    update(weights, squares, all_rows[chosen], all_kinds[chosen])
                np.add(times, np.bincount(all_rows.reshape(-1), minlength=len(times)), out=times)
                rows.clear()
                kinds.clear()
                held = 0

        for batch in batches:
            for _, _, tokens in read_tokens(batch.column("text")):
                rows.append(features(tokens, shared.classes, len(shared.weights)))
                kinds.append(shared.classes[tokens.endings])
                held += len(tokens.hashes)
                learn(False)
        learn(True)
        touched = np.flatnonzero(times)
        if len(touched):
            change = weights[touched] - shared.weights[touched]
            yield _changes(touched, times[touched], change)

    return train


def _changes(rows: np.ndarray, times: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    """Changed weight rows, in half precision, with the number of updates behind each."""
    packed = pa.py_buffer(change.astype(np.float16).tobytes())
    width = pa.binary(2 * CLASSES)
    return pa.RecordBatch.from_arrays(
        [
            pa.array((rows // ROWS_A_PART).astype(np.int32)),
            pa.array(rows.astype(np.int32)),
            pa.array(times.astype(np.int64)),
            pa.FixedSizeBinaryArray.from_buffers(width, len(rows), [None, packed]).cast(pa.binary()),
        ],
        names=["part", "row", "times", "change"],
    )


CHANGES = "part int, row int, times long, change binary"


def _unpacked(changes: pa.Table) -> np.ndarray:
    data = b"".join(changes.column("change").to_pylist())
    return np.frombuffer(data, np.float16).reshape(-1, CLASSES).astype(np.float32)


def _averaged(changes: pa.Table) -> pa.Table:
    """One change per row: the mean over tasks, each counting by its updates."""
    rows, times = changes.column("row").to_numpy(), changes.column("times").to_numpy()
    order = np.argsort(rows, kind="stable")
    rows, times = rows[order], times[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    total = np.add.reduceat(times, first)
    change = np.add.reduceat(_unpacked(changes)[order] * times[:, None], first, axis=0) / total[:, None]
    return pa.Table.from_batches([_changes(rows[first], total, change)])


def _table_rows(distinct: int) -> int:
    """Rows of the weight table for a number of distinct words: a power of two."""
    return min(max(1 << (distinct // WORDS_PER_ROW).bit_length(), LEAST_ROWS), MOST_ROWS)


def _scored(model):
    """Everything about a text but the counts of its rare words, which it lists."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = model.value
        for batch in batches:
            for first, last, tokens in read_tokens(batch.column("text")):
                n, size = last - first, len(tokens.hashes)
                kinds = shared.classes[tokens.endings]
                rows = features(tokens, shared.classes, len(shared.weights))
                chance = np.empty(size)
                for begin in range(0, size, _BATCH):
                    chosen = slice(begin, begin + _BATCH)
                    found = class_chances(shared.weights, rows[chosen])
                    chance[chosen] = found[np.arange(len(found)), kinds[chosen]]
                gain = np.log10(np.maximum(chance, 1e-30)) - shared.class_mass[kinds]
                place = np.minimum(np.searchsorted(shared.words, tokens.hashes), len(shared.words) - 1)
                frequent = shared.words[place] == tokens.hashes if len(shared.words) else np.zeros(size, bool)
                counts = np.where(frequent, shared.log_counts[place], 0) if len(shared.words) else np.zeros(size)
                rare = tokens.hashes[~frequent].view(np.int64)
                ends = np.searchsorted(tokens.row[~frequent], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, n),
                        batch.column("held_out").slice(first, n),
                        pa.array(np.bincount(tokens.row, minlength=n).astype(np.int64)),
                        pa.array(np.bincount(tokens.row, frequent, minlength=n).astype(np.int64)),
                        pa.array(np.bincount(tokens.row, counts, minlength=n)),
                        pa.array(np.bincount(tokens.row, gain, minlength=n)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(rare)),
                    ],
                    names=["doc_id", "held_out", "n_tokens", "known", "log_counts", "gain", "rare"],
                )

    return score


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """At most ``FREQUENT_WORDS`` words, all those above some count, and that count."""
    step = F.floor(F.log2("count") * 16).cast("int")
    steps = sorted(((r.step, r["count"]) for r in counts.groupBy(step.alias("step")).count().collect()), reverse=True)
    total, lowest = 0, None
    for level, words in steps:
        total += words
        if total > FREQUENT_WORDS:
            break
        lowest = level
    if lowest is None:
        return np.zeros(0, np.uint64), np.zeros(0), 0
    table = counts.where(step >= lowest).select("word", "count").toArrow()
    words = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], np.log10(table.column("count").to_numpy()[order] + SMOOTHING), lowest


def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log probabilities of every whole text under two models of the texts not held out.

    Words are split at white space, A-Z in lower case, and each text ends with
    an end token.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed word
    frequencies) and ``score`` (the maximum-entropy model), both log10.  A null
    text counts as empty: the end token alone.
    """
    spark = docs.sparkSession
    staged = Staged(spark, "language-model")
    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    training = source.where("not held_out").select("doc_id", "text")
    counts = staged.save(
        training.select("text")
        .mapInArrow(_counted, "word long, ending int, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.first("ending").alias("ending"))
    )
    by_ending = counts.groupBy("ending").agg(F.sum("count").alias("count"), F.count("*").alias("words")).toPandas()
    total, distinct = int(by_ending["count"].sum()), int(by_ending.words.sum())
    common = by_ending[by_ending.ending > 0].sort_values(["count", "ending"], ascending=[False, True]).ending
    classes = np.full(1 << 16, CLASSES - 1, np.int64)
    classes[0] = 0
    classes[common.to_numpy(np.int64)[: CLASSES - 2]] = np.arange(1, CLASSES - 1)[: len(common)]
    kind = classes[by_ending.ending.to_numpy(np.int64)]
    mass = np.bincount(kind, by_ending["count"], CLASSES) + SMOOTHING * (np.bincount(kind, by_ending.words, CLASSES) + 1)
    words, log_counts, lowest = _frequent(counts)
    start = np.zeros((_table_rows(distinct), CLASSES), np.float32)
    model = Model(classes, start, words, log_counts, np.log10(mass))
    for turn in range(ROUNDS):
        light = spark.sparkContext.broadcast(replace(model, words=words[:0], log_counts=log_counts[:0]))
        part = training.where(F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(ROUNDS)) == turn).select("text")
        learned = (
            part.mapInArrow(_trained(light), CHANGES)
            .groupBy("part", F.floor(F.spark_partition_id() / LEARNERS_A_PART).alias("learners"))
            .applyInArrow(_averaged, CHANGES)
            .groupBy("part")
            .applyInArrow(_averaged, CHANGES)
            .toArrow()
        )
        weights = model.weights.copy()
        if learned.num_rows:
            weights[learned.column("row").to_numpy()] += _unpacked(learned)
        model = replace(model, weights=weights)
    texts = staged.save(
        source.mapInArrow(
            _scored(spark.sparkContext.broadcast(model)),
            "doc_id long, held_out boolean, n_tokens long, known long, log_counts double, gain double, rare array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    step = F.floor(F.log2("count") * 16).cast("int")
    tail = counts.where(step < lowest) if len(words) else counts
    rare = (
        texts.select("row", F.explode("rare").alias("word"))
        .join(tail.select("word", "count"), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_counts"),
            F.count("count").alias("rare_known"),
        )
    )
    all_counts = F.col("log_counts") + F.coalesce("rare_counts", F.lit(0.0))
    base = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return texts.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (all_counts - F.col("n_tokens") * F.lit(base)).alias("base_score"),
        (all_counts + F.col("gain")).alias("score"),
    )
