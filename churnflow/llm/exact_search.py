"""Exact highest inner products over integer vectors, by vector approximation.

Each block of vectors keeps a small approximation beside the vectors: every
component as one of 256 cells.  A query first scans the cells, which bound its
score with every vector from above, and then reads exact vectors in the order
of those bounds until no unread vector can reach its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.vectors import best, first_copies, matrix, part_of, search_blocks, usable_vectors
from churnflow.runtime import Staged

#: Vectors and queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096
CELLS = 256
#: Exact vectors read first; four times as many after each failed test.
FIRST_READ = 64


def quantised(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component as a 64-bit integer."""
    return np.floor(scale * vectors).astype(np.int64)


class Approximation:
    """Cells of a block of integer vectors and the score bounds they give."""

    def __init__(self, values: np.ndarray):
        low, high = values.min(axis=0), values.max(axis=0)
        self.step = (high - low) // CELLS + 1
        self.low = low
        self.cells = ((values - low) // self.step).astype(np.uint8)

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """No vector's inner product with a query exceeds its bound."""
        queries = queries.astype(np.float64)
        half = (self.step - 1) / 2
        base = queries @ (self.low + half) + np.abs(queries) @ half
        bounds = (queries * self.step) @ self.cells.T.astype(np.float64) + base[:, None]
        return bounds + 1e-9 * np.abs(bounds) + 1e-6


def nearest(
    ids: np.ndarray, values: np.ndarray, bounds: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the ``k`` best, reading vectors by falling bound."""
    n, read = len(ids), FIRST_READ
    while True:
        if read >= n:
            places, rest = np.flatnonzero(bounds > -np.inf), -np.inf
        else:
            order = np.argpartition(-bounds, read)
            places, rest = order[:read], bounds[order[read]]
            places = places[bounds[places] > -np.inf]
        scores = values[places] @ query
        chosen = best(ids[places], scores, k)
        if rest == -np.inf or (len(chosen) == k and scores[chosen[-1]] > rest):
            return ids[places[chosen]], scores[chosen]
        read *= 4


def _top(k: int, scale: int):
    def top(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and queries.num_rows:
            ids = rows.column("vec_id").to_numpy()
            values = quantised(matrix(rows.column("vector")), scale)
            asked = queries.column("vec_id").to_numpy()
            wanted = quantised(matrix(queries.column("vector")), scale)
            approximation = Approximation(values)
            for first in range(0, len(asked), 128):
                bounds = approximation.upper_bounds(wanted[first : first + 128])
                for i, bound in enumerate(bounds, first):
                    bound[ids == asked[i]] = -np.inf
                    near, scores = nearest(ids, values, bound, wanted[i], k)
                    found.append((np.full(len(near), asked[i]), near, scores))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return top


def highest_inner_products(
    embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256
) -> DataFrame:
    """For each row whose ``vec_id`` is divisible by ``every``, the ``k`` other
    rows of highest inner product, exactly.

    Vectors (column ``embedding``) count as floor(scale * x) per component.
    Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (long); ties go
    to the smaller vec_id, and fewer than ``k`` rows come back only where there
    are no more.  Rows that ``usable_vectors`` leaves out take no part.
    Scores must fit 64 bits.
    """
    spark = embeddings.sparkSession
    rows = Staged(spark, "exact-search").save(usable_vectors(embeddings))
    asked = rows.where(F.col("vec_id") % every == 0)
    row_parts = max(1, -(-rows.count() // BLOCK_ROWS))
    query_parts = max(1, -(-asked.count() // BLOCK_QUERIES))
    spread = first_copies(rows, k + 1).withColumns(
        {
            "part": part_of("vec_id", row_parts),
            "query_part": F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))),
        }
    )
    sent = asked.withColumns(
        {
            "part": F.explode(F.sequence(F.lit(0), F.lit(row_parts - 1))),
            "query_part": part_of("vec_id", query_parts),
        }
    )
    return search_blocks(spread, sent, ["part", "query_part"], _top(k, scale), k, "long")
