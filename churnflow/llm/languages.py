"""Language identification with a convolutional network over bytes.

Texts are cut into windows of fixed length.  In each window filters of several
widths run over the embedded bytes, each filter's highest response is kept,
and a softmax gives the language.  A text's scores are the means over all its
windows.  The network is small enough to be trained with numpy on the driver,
on a bounded sample of labelled windows, and runs on whole batches of windows
in Spark tasks.
"""

from __future__ import annotations

import base64
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.words import SPACED, row_runs, text_bytes

WINDOW = 256
EMBEDDING = 8
#: Filters of each width in bytes.
FILTERS = {2: 8, 3: 8, 4: 8, 5: 8}
WIDEST = max(FILTERS)
#: Labelled windows trained on, at most, and windows taken from one text.
SAMPLE_WINDOWS, WINDOWS_PER_TEXT = 8_000, 4
#: Windows that training looks at, repeats counted.
SEEN_WINDOWS = 32_000
UNKNOWN = "und"
#: Class of windows in no language; it takes chances from the languages but is never predicted.
NOISE = "\0noise"
#: First letter and number of letters of the alphabets that noise is drawn from.
ALPHABETS = ((0x61, 26), (0x391, 57), (0x410, 64), (0x5D0, 27), (0x627, 36), (0x905, 53), (0xE01, 46), (0x3041, 83), (0x4E00, 3000), (0xAC00, 3000))
#: Share of the labelled texts that may lie below the score that sets the lowest one.
CALIBRATED_SHARE = 0.001
_FOLD = SPACED.fold.astype(np.uint8)
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


class ByteNetwork:
    """Embedding, filters of several widths, max pooling, softmax."""

    def __init__(self, classes: list[str], seed: int = 3):
        random = np.random.default_rng(seed)
        self.classes = classes
        self.embed = random.normal(0, 1, (256, EMBEDDING)).astype(np.float32)
        self.embed[0] = 0
        n = sum(FILTERS.values())
        self.filters = np.zeros((WIDEST * EMBEDDING, n), np.float32)
        self.used = np.zeros_like(self.filters)
        first = 0
        for width, count in FILTERS.items():
            self.used[: width * EMBEDDING, first : first + count] = 1
            first += count
        self.filters = (random.normal(0, 0.3, self.filters.shape) * self.used).astype(np.float32)
        self.bias = np.zeros(n, np.float32)
        self.out = np.zeros((n, len(classes)), np.float32)
        self.out_bias = np.zeros(len(classes), np.float32)

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Each place's next ``WIDEST`` embedded bytes, side by side."""
        padded = np.zeros((len(windows), WINDOW + WIDEST - 1), np.uint8)
        padded[:, :WINDOW] = windows
        embedded = self.embed[padded]
        view = np.lib.stride_tricks.sliding_window_view(
            embedded.reshape(len(windows), -1), WIDEST * EMBEDDING, axis=1
        )[:, ::EMBEDDING]
        return view.reshape(-1, WIDEST * EMBEDDING)

    def _pooled(self, windows: np.ndarray) -> np.ndarray:
        responses = self._patches(windows) @ self.filters
        return responses.reshape(len(windows), WINDOW, -1)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities of each window."""
        pooled = np.maximum(self._pooled(windows).max(axis=1) + self.bias, 0)
        scores = pooled @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, rate: float = 0.01) -> None:
        """Adam on the cross-entropy; gradients flow through each filter's best place only."""
        epochs = -(-SEEN_WINDOWS // len(windows))
        random = np.random.default_rng(5)
        weights = [self.embed, self.filters, self.bias, self.out, self.out_bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step, n = 0, self.filters.shape[1]
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for first in range(0, len(order), 64):
                chosen = order[first : first + 64]
                batch, size = windows[chosen], len(chosen)
                responses = self._pooled(batch)
                place = responses.argmax(axis=1)
                raw = np.take_along_axis(responses, place[:, None], axis=1)[:, 0] + self.bias
                pooled = np.maximum(raw, 0)
                scores = pooled @ self.out + self.out_bias
                scores = np.exp(scores - scores.max(axis=1, keepdims=True))
                error = scores / scores.sum(axis=1, keepdims=True)
                error[np.arange(size), labels[chosen]] -= 1
                error /= size
                back = (error @ self.out.T) * (raw > 0)
                padded = np.zeros((size, WINDOW + WIDEST - 1), np.uint8)
                padded[:, :WINDOW] = batch
                seen = padded[np.arange(size)[:, None, None], place[:, :, None] + np.arange(WIDEST)]
                patch = self.embed[seen].reshape(size, n, -1)
                filters = np.einsum("bf,bfd->df", back, patch) * self.used
                to_bytes = (back[:, :, None] * self.filters.T[None]).reshape(size, n, WIDEST, EMBEDDING)
                embed = np.zeros_like(self.embed)
                np.add.at(embed, seen, to_bytes)
                embed[0] = 0
                step += 1
                gradients = [embed, filters, back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
                for weight, gradient, (mean, square) in zip(weights, gradients, moments):
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient * gradient - square)
                    weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of several texts, the row of each and its number of bytes."""
    counts = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    starts = offsets[:-1][rows] + (np.arange(len(rows)) - first[rows]) * WINDOW
    used = np.minimum(offsets[1:][rows] - starts, WINDOW)
    padded = np.concatenate([_FOLD[data], np.zeros(WINDOW, np.uint8)])
    windows = padded[starts[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= used[:, None]] = 0
    return windows, rows, used


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text of a run holds a letter of any script."""
    seen = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_ASCII_LETTER[data], out=seen[1:])
    found = seen[offsets[1:]] > seen[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "ignore")))
    return found


def _sampled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        labels, keys = batch.column("lang").to_pylist(), batch.column("key").to_numpy()
        out: list[tuple] = []
        for i, label in enumerate(labels):
            text = data[offsets[i] : offsets[i + 1]]
            random = np.random.default_rng(int(keys[i]) & 0xFFFFFFFF)
            for turn in range(WINDOWS_PER_TEXT if len(text) > WINDOW else 1):
                start = int(random.integers(0, max(1, len(text) - WINDOW)))
                out.append((label, int(keys[i]) + turn, text[start : start + WINDOW].tobytes()))
        yield pa.RecordBatch.from_pydict(
            {n: pa.array(c, t) for n, c, t in zip(("lang", "key", "bytes"), list(zip(*out)) or [[]] * 3, (pa.string(), pa.int64(), pa.binary()))}
        )


def noise_texts(count: int) -> list[bytes]:
    """Made-up texts in no language: encoded bytes and random words of random alphabets."""
    pick = random.Random(7)
    texts = []
    for i in range(count):
        size = pick.randint(16, WINDOW)
        if i % 4 == 0:
            text = pick.randbytes(size).hex()
        elif i % 4 == 1:
            text = base64.b64encode(pick.randbytes(size)).decode()
        else:
            first, letters = ALPHABETS[0] if i % 4 == 2 else pick.choice(ALPHABETS)
            text = "".join(" " if pick.random() < 0.15 else chr(first + pick.randrange(letters)) for _ in range(size))
        texts.append(text.encode()[:size])
    return texts


def train_languages(labelled: DataFrame, noise: bool = False) -> ByteNetwork | None:
    """A network fitted on at most ``SAMPLE_WINDOWS`` windows of ``text`` with its ``lang``.

    Languages are sampled alike, however rare.  Rows without text or lang are
    ignored; None if nothing is left.  With ``noise`` the network also learns
    made-up texts in no language, so that such texts score low in all languages.
    """
    rows = labelled.select("text", "lang").where("length(text) > 0 and lang is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    each = SAMPLE_WINDOWS // len(counts)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    key = F.xxhash64(F.lit(1), "text")
    chosen = rows.withColumn("key", key).where(
        F.pmod(F.col("key"), F.lit(1_000_003)) / 1_000_003.0 < share[F.col("lang")]
    )
    # Copies share their key; one of them is enough.
    chosen = chosen.dropDuplicates(["lang", "key"])
    order = Window.partitionBy("lang").orderBy("key", "bytes")
    sample = (
        chosen.mapInArrow(_sampled_windows, "lang string, key long, bytes binary")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= max(1, each))
        .toPandas()
    )
    classes = sorted(counts)
    texts, labels = [], []
    for lang, raw in zip(sample.lang, sample.bytes):
        texts += [bytes(raw), bytes(raw).decode("utf-8", "ignore").upper().encode()[:WINDOW]]
        labels += [classes.index(lang)] * 2
    if noise:
        classes.append(NOISE)
        made = noise_texts(len(texts) // len(counts))
        # A text that only holds a key or the like is still in its language, and so is a short one.
        mixed = [text[: WINDOW // 3] + b" " + other[: WINDOW // 2] for text, other in zip(texts[::4], made[::-1])]
        short = [text[: 4 + i % 28] for i, text in enumerate(texts[1::4])]
        labels += labels[::4][: len(mixed)] + labels[1::4] + [len(classes) - 1] * len(made)
        texts += mixed + short + made
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows, _, _ = cut_windows(data, np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
    network = ByteNetwork(classes)
    network.train(windows, np.array(labels))
    return network


def lowest_score(labelled: DataFrame, network: ByteNetwork | None) -> float:
    """Half the score that all but a thousandth of the labelled texts reach.

    Every labelled text counts.  Texts of a language the network knows lie above
    it, short ones too.
    """
    rows = labelled.where("length(text) > 0 and lang is not null")
    scored = identify_languages(rows, network).where(F.col("lang_pred") != UNKNOWN)
    reached = scored.agg(F.percentile_approx("score", CALIBRATED_SHARE, 100_000)).first()[0]
    return (reached or 0.0) / 2


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    All windows of the whole text count, by their length.  A text that is null
    or has no letter, or any text without a network, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _text_languages(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names, pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def keep_known_languages(docs: DataFrame, network: ByteNetwork | None, lowest: float) -> DataFrame:
    """The rows of ``docs`` in a language the network knows, with a score of
    ``lowest`` or more.  A missing ``lang`` is filled with the predicted one; all
    other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    place = docs.columns.index("lang")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _text_languages(shared.value, batch.column("text"))
            columns = list(batch.columns)
            columns[place] = pc.coalesce(columns[place], names.cast(columns[place].type))
            kept = pc.and_(pc.not_equal(names, UNKNOWN), pa.array(scores >= lowest))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(kept)

    return docs.mapInArrow(known, docs.schema)


def _text_languages(net: ByteNetwork | None, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Language and score of each text."""
    data, offsets = text_bytes(column)
    known = np.zeros(len(column), bool)
    scores = np.zeros((len(column), len(net.classes) if net else 1))
    for first, last in row_runs(offsets) if net else ():
        begin, end = offsets[first], offsets[last]
        local = offsets[first : last + 1] - begin
        known[first:last] = has_letter(data[begin:end], local)
        windows, rows, used = cut_windows(data[begin:end], local)
        for part in range(0, len(windows), 256):
            chosen = slice(part, part + 256)
            chances = net.predict(windows[chosen]) * used[chosen, None]
            np.add.at(scores, rows[chosen] + first, chances)
    if net and net.classes[-1] == NOISE:
        scores = scores[:, :-1]
    lengths = np.maximum(np.diff(offsets), 1)
    known &= scores.sum(axis=1) > 0
    best = scores.argmax(axis=1)
    score = np.where(known, scores[np.arange(len(best)), best] / lengths, 0.0)
    names = [net.classes[b] if k else UNKNOWN for b, k in zip(best, known)]
    return pa.array(names, pa.string()), np.clip(score, 0, 1)
