"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles.  One hash per shingle
sorts it into a bin, and the smallest hash of each bin is the signature; empty
bins borrow from a filled bin picked by a fixed random order, the same for
every document.  Signatures are cut into bands, and documents that agree on a
band meet in a bucket.  Buckets emit a star, one edge from each member to the
smallest, so a bucket of n documents costs n edges.  The stars only say which
documents may be linked; documents they join are then compared on their full
shingle sets, block against block, and only confirmed links form groups.
Exact copies are one set from the start, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.graph import components
from churnflow.llm.words import SPACED, mix, word_runs
from churnflow.runtime import Staged

SHINGLE_WORDS = 5
#: 36 bands of 6 bins: documents of similarity 0.8 meet with a chance of 0.99998,
#: documents of similarity 0.3 with one of 0.026.
BANDS, BAND_BINS = 36, 6
BINS = BANDS * BAND_BINS
#: Full sets are compared in blocks of about this many documents and shingles at most.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 200_000

PRINT_A, PRINT_B = 0x1234567, 0x89ABCDE
_WORD_STEPS = mix(np.arange(1, 64, dtype=np.uint64))


def shingles(
    hashes: np.ndarray, bounds: np.ndarray, words: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row and the row of each; short rows are one shingle."""
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - bounds[:-1][rows]
    total = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        shifted = np.zeros(len(hashes), np.uint64)
        shifted[: len(hashes) - k] = hashes[k:]
        within = place + k < counts[rows]
        total += np.where(within, shifted * (_WORD_STEPS[k] | np.uint64(1)), np.uint64(0))
    keep = (place == 0) | (place + words <= counts[rows])
    total, rows = mix(total[keep]), rows[keep]
    order = np.lexsort((total, rows))
    total, rows = total[order], rows[order]
    fresh = np.ones(len(total), bool)
    fresh[1:] = (total[1:] != total[:-1]) | (rows[1:] != rows[:-1])
    return total[fresh], rows[fresh]


def signatures(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """One smallest hash per bin and row, empty bins filled from others."""
    empty = np.uint64(2**64 - 1)
    sketch = np.full((n_rows, BINS), empty, np.uint64)
    scattered = mix(values + np.uint64(0x632BE59BD9B4E019))
    np.minimum.at(sketch.reshape(-1), rows * BINS + (values % np.uint64(BINS)).astype(np.int64), scattered)
    filled = sketch != empty
    missing_row, missing_bin = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    source = sketch.copy()
    while len(missing_row):
        attempt += 1
        seed = missing_bin.astype(np.uint64) * np.uint64(0x100000001B3) + np.uint64(attempt)
        donor = (mix(seed * np.uint64(_WORD_STEPS[9] | np.uint64(1))) % np.uint64(BINS)).astype(np.int64)
        found = filled[missing_row, donor]
        sketch[missing_row[found], missing_bin[found]] = source[missing_row[found], donor[found]]
        missing_row, missing_bin = missing_row[~found], missing_bin[~found]
    return sketch


def digest(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, salt: int) -> np.ndarray:
    """An order-free 64-bit sum over each row's shingles."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values ^ np.uint64(salt)), out=sums[1:])
    return (sums[starts + counts] - sums[starts]).view(np.int64)


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, hashes, bounds in word_runs(batch.column("text"), SPACED):
            n = last - first
            values, rows = shingles(hashes, bounds)
            counts = np.bincount(rows, minlength=n)
            starts = np.searchsorted(rows, np.arange(n))
            sketch = signatures(values, rows, n).reshape(n, BANDS, BAND_BINS)
            band = (sketch * (_WORD_STEPS[:BAND_BINS] | np.uint64(1))).sum(axis=2, dtype=np.uint64)
            band = mix(band + np.arange(BANDS, dtype=np.uint64) * _WORD_STEPS[20])
            buckets = pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * BANDS),
                pa.array(band.reshape(-1).view(np.int64)),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, n),
                    pa.array(counts.astype(np.int64)),
                    pa.array(digest(values, starts, counts, PRINT_A)),
                    pa.array(digest(values, starts, counts, PRINT_B)),
                    buckets,
                ],
                names=["doc_id", "n_shingles", "print_a", "print_b", "buckets"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, hashes, bounds in word_runs(batch.column("text"), SPACED):
            values, rows = shingles(hashes, bounds)
            starts = np.searchsorted(rows, np.arange(last - first + 1))
            prints = digest(values, starts[:-1], np.diff(starts), PRINT_A)
            lists = pa.ListArray.from_arrays(
                pa.array(starts.astype(np.int32)), pa.array(values.view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(prints), lists],
                names=["node", "print_a", "shingles"],
            )


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set it is connected with through pairs that share
    at least ``percent`` of their union."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    place = np.cumsum(times > 1) - 1
    column = place[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        begin, end = np.searchsorted(column, (low, low + width))
        part = np.zeros((n, min(width, int(column[end - 1]) - low + 1)), np.float32)
        part[owner[begin:end], column[begin:end] - low] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(near, True)
    label = np.arange(n)
    while True:
        lower = np.where(near, label[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _links(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        groups = table.column("component").to_numpy()
        lists = table.column("shingles").combine_chunks()
        values = lists.flatten().to_numpy()
        ends = np.cumsum(np.asarray(lists.value_lengths()))
        order = np.argsort(groups, kind="stable")
        cuts = np.flatnonzero(np.diff(groups[order])) + 1
        a, b = [], []
        for members in np.split(order, cuts):
            sets = [values[(ends[i - 1] if i else 0) : ends[i]] for i in members]
            first = linked(sets, percent)
            joined = np.flatnonzero(first != np.arange(len(members)))
            a.append(nodes[members[joined]])
            b.append(nodes[members[first[joined]]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return compare


def near_copy_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links) and ``kept``
    (true for that document).  A text without words has no shingles and is
    alone in its group, as is a row without doc_id (its ``component_id`` is
    null and it is kept).  Repeated rows get the same answer each.
    """
    spark = docs.sparkSession
    staged = Staged(spark, "near-copies")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = staged.save(
        source.mapInArrow(
            _prints,
            "doc_id long, n_shingles long, print_a long, print_b long, buckets array<long>",
        )
    )
    same = ["print_a", "print_b", "n_shingles"]
    sets = (
        prints.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    )
    members = sets.select("node", F.explode("buckets").alias("bucket"))
    centres = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("centre"), F.count("*").alias("n"))
        .where("n > 1")
        .select("bucket", "centre")
    )
    # A document meets one centre per band at most.  Tying it and its centres to
    # the smallest of them connects the same documents with far fewer edges, as
    # many documents share their centres.
    stars = (
        members.join(centres, "bucket")
        .groupBy("node")
        .agg(F.collect_set("centre").alias("centres"))
        .select(
            F.array_min("centres").alias("a"),
            F.explode(F.array_union("centres", F.array("node"))).alias("b"),
        )
        .where("a != b")
        .distinct()
    )
    near = components(stars)
    needed = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sized = staged.save(
        near.join(sets.select("node", "n_shingles"), "node").groupBy("component").agg(needed.alias("blocks"), F.sum("n_shingles").alias("n"), F.count("*").alias("docs"))
    )
    blocks = sized.select("component", "blocks")
    total = sized.agg(F.sum("n"), F.sum("docs")).first()
    packs = 1 + max((total[0] or 0) // BLOCK_SHINGLES, (total[1] or 0) // BLOCK_DOCS)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = near.join(blocks, "component").select(
        "node",
        "component",
        F.when(
            F.col("blocks") == 1,
            F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(packs)).alias("group"), F.lit(-1).alias("low"), F.lit(-1).alias("high"))),
        )
        .otherwise(
            F.transform(
                F.sequence(F.lit(0), F.col("blocks") - 1),
                lambda other: F.struct(
                    F.col("component").alias("group"),
                    F.least(other, block).alias("low"),
                    F.greatest(other, block).alias("high"),
                ),
            )
        )
        .alias("places"),
    )
    whole = (
        source.join(placed.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .mapInArrow(_sets, "node long, print_a long, shingles array<long>")
    )
    confirmed = (
        whole.join(placed.join(sets.select("node", "print_a"), "node"), ["node", "print_a"])
        .select("node", "component", "shingles", F.explode("places").alias("place"))
        .groupBy("place")
        .applyInArrow(_links(percent), "a long, b long")
    )
    groups = components(confirmed)
    named = sets.select(*same, "node").join(groups, "node", "left").select(
        *same, F.coalesce("component", "node").alias("found")
    )
    return prints.join(named, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"),
        F.coalesce(F.coalesce("found", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one row for each group of near copies, all columns as they were.

    The row with the group's smallest doc_id stays; of rows that repeat that
    doc_id one stays.  Rows without doc_id all stay.
    """
    kept = near_copy_groups(docs, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi")
    if not docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").isEmpty():
        named = named.dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))
