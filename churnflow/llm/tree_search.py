"""Approximate nearest neighbours by cosine over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every row is then filed under its leaf.
A query walks the tree best bin first: a priority queue holds the branches seen
so far, and the most similar one is opened next, until enough leaves are
visited.  How many that takes is calibrated on queries whose true neighbours
are known from a full scan.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.vectors import best, first_copies, matrix, part_of, search_blocks, usable_vectors
from churnflow.runtime import Staged

#: Rows the tree is fitted on, branches of a node, sample rows of a leaf.
SAMPLE_ROWS, BRANCHES, LEAF_SAMPLE = 20_000, 8, 50
#: Queries with known neighbours, and the share of neighbours the visits must reach.
CALIBRATION_QUERIES, RECALL = 200, 0.97
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(largest > 0, largest, 1)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class KMeansTree:
    """Nodes hold their children's centres; a child is a node or a leaf number."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.leaves = 0
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self._random = np.random.default_rng(seed)
        self.root = self._grow(sample)

    def _grow(self, rows: np.ndarray) -> int:
        """The node of these rows, or ``-1 - leaf`` where they are few or all alike."""
        if len(rows) > LEAF_SAMPLE:
            centres, nearest = self._split(rows)
            if len(centres) > 1:
                place = len(self.nodes)
                self.nodes.append((centres, []))
                children = [self._grow(rows[nearest == c]) for c in range(len(centres))]
                self.nodes[place] = (centres, children)
                return place
        self.leaves += 1
        return -self.leaves

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centres = rows[self._random.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = (rows @ centres.T).argmax(axis=1)
            used, nearest = np.unique(nearest, return_inverse=True)
            sums = np.zeros((len(used), rows.shape[1]))
            np.add.at(sums, nearest, rows)
            lengths = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
            centres = sums / np.where(lengths > 0, lengths, 1)
        nearest = (rows @ centres.T).argmax(axis=1)
        used, nearest = np.unique(nearest, return_inverse=True)
        return centres[used], nearest

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: the nearest child at every node."""
        leaf = np.zeros(len(rows), np.int32)
        pending = [(self.root, np.arange(len(rows)))]
        while pending:
            node, members = pending.pop()
            if node < 0:
                leaf[members] = -1 - node
            elif len(members):
                centres, children = self.nodes[node]
                nearest = (rows[members] @ centres.T).argmax(axis=1)
                pending += [(child, members[nearest == c]) for c, child in enumerate(children)]
        return leaf

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(-1.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
            else:
                centres, children = self.nodes[node]
                for near, child in zip((centres @ query).tolist(), children):
                    heapq.heappush(queue, (-near, child))


def _similar(k: int):
    """The ``k`` nearest rows of a block to each query, by exact cosine."""

    def top(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and queries.num_rows:
            ids, vectors = rows.column("vec_id").to_numpy(), matrix(rows.column("vector"))
            asked, wanted = queries.column("vec_id").to_numpy(), matrix(queries.column("vector"))
            found = list(nearest_rows(ids, vectors, asked, wanted, k))
        columns = [np.concatenate(x) for x in zip(*found)] or [
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        ]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return top


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each vector with the query; equal vectors get equal results."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / lengths


def nearest_rows(
    ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, wanted: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    units, aims = unit(vectors), unit(wanted)
    for first in range(0, len(asked), 128):
        near = aims[first : first + 128] @ units.T
        for i, row in enumerate(near, first):
            row[ids == asked[i]] = -np.inf
            places = np.flatnonzero(row > -np.inf)
            if len(places) > k:
                places = np.flatnonzero(row >= np.partition(row, -k)[-k] - 1e-12)
            scores = cosines(vectors[places], wanted[i])
            chosen = best(ids[places], scores, k)
            yield np.full(len(chosen), asked[i]), ids[places[chosen]], scores[chosen]


def _calibrated(rows: DataFrame, tree: KMeansTree, k: int) -> int:
    """Leaves to visit so that ``RECALL`` of the true neighbours are met."""
    probes = rows.orderBy(F.xxhash64(F.lit(11), "vec_id")).limit(CALIBRATION_QUERIES).toPandas()
    asked, wanted = probes.vec_id.to_numpy(), np.stack(probes.vector).astype(np.float64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, vectors = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"))
                leaf = dict(zip(ids.tolist(), tree.file(unit(vectors)).tolist()))
                query, vec, score = (
                    np.concatenate(x) for x in zip(*nearest_rows(ids, vectors, asked, wanted, k))
                )
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": query,
                        "vec_id": vec,
                        "score": score,
                        "leaf": np.array([leaf[v] for v in vec.tolist()], np.int32),
                    }
                )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (
        rows.mapInArrow(scan, "query_id long, vec_id long, score double, leaf int")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "leaf")
        .collect()
    )
    turn = {
        q: {leaf: n for n, leaf in enumerate(tree.visit(aim), 1)}
        for q, aim in zip(asked.tolist(), unit(wanted))
    }
    needed = sorted(turn[r.query_id][r.leaf] for r in true)
    return needed[min(len(needed) - 1, int(RECALL * len(needed)))] if needed else tree.leaves


def nearest_by_cosine(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each row whose ``vec_id`` is divisible by ``every``, the ``k`` most
    similar other rows found.

    Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (the cosine of
    the original vectors); ties go to the smaller vec_id.  Rows that
    ``usable_vectors`` leaves out and zero vectors take no part.  Where there
    are fewer than ``k`` candidates all are returned.
    """
    spark = embeddings.sparkSession
    staged = Staged(spark, "tree-search")
    rows = staged.save(usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0)))
    sample = rows.orderBy(F.xxhash64(F.lit(5), "vec_id")).limit(SAMPLE_ROWS).select("vector").toPandas()
    if not len(sample):
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score")
    tree = KMeansTree(unit(np.stack(sample.vector).astype(np.float64)))
    visits = _calibrated(rows, tree, k)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = pa.array(tree.file(unit(matrix(batch.column("vector")))))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaf], names=["vec_id", "vector", "leaf"])

    index = staged.save(
        first_copies(rows, k + 1).mapInArrow(filed, "vec_id long, vector array<float>, leaf int")
    )
    sizes = {r.leaf: r["count"] for r in index.groupBy("leaf").count().collect()}
    parts = {leaf: -(-n // BLOCK_ROWS) for leaf, n in sizes.items()}

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaves, part = [], [], []
            for i, query in enumerate(unit(matrix(batch.column("vector"))) if batch.num_rows else ()):
                met = 0
                for turn, leaf in enumerate(tree.visit(query)):
                    if turn >= visits and met > k:
                        break
                    met += sizes.get(leaf, 0)
                    for p in range(parts.get(leaf, 0)):
                        row.append(i)
                        leaves.append(leaf)
                        part.append(p)
            sent = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*sent.columns, pa.array(leaves, pa.int32()), pa.array(part, pa.int32())],
                names=["vec_id", "vector", "leaf", "part"],
            )

    asked = rows.where(F.col("vec_id") % every == 0)
    query_parts = max(1, -(-asked.count() // BLOCK_QUERIES))
    queries = asked.mapInArrow(routed, "vec_id long, vector array<float>, leaf int, part int").withColumn(
        "query_part", part_of("vec_id", query_parts)
    )
    split = spark.createDataFrame(sorted(parts.items()), "leaf int, parts int")
    spread = index.join(F.broadcast(split), "leaf").select(
        "vec_id",
        "vector",
        "leaf",
        part_of("vec_id", F.col("parts")).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"),
    )
    return search_blocks(spread, queries, ["leaf", "part", "query_part"], _similar(k), k, "double")
