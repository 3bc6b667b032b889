"""Shared steps of the vector searches: which vectors take part, and search in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score {}"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that can be compared.

    Left out are rows without an id, null and empty vectors, vectors with a
    null, NaN or infinite component, and vectors of another length than the
    most common one.  Rows that repeat a vec_id count once.
    """
    finite = F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    ).where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths.n if lengths else 0)).dropDuplicates(["vec_id"])


def first_copies(rows: DataFrame, copies: int) -> DataFrame:
    """At most ``copies`` rows of each distinct vector, those of the smallest ids.

    Equal vectors score alike and ties go to the smaller id, so the rest can
    never be among a query's nearest ``copies - 1``.  The limit is applied
    before the shuffle too, which keeps a much repeated vector cheap.
    """
    order = Window.partitionBy("vector").orderBy("vec_id")
    return rows.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= copies).drop("copy")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix of doubles."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_blocks(
    rows: DataFrame,
    queries: DataFrame,
    keys: list[str],
    top: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    score_type: str,
) -> DataFrame:
    """Run ``top`` on each block of rows with the queries sent to it, then keep
    each query's ``k`` best over all blocks, ranked from 1."""
    found = (
        rows.groupBy(*keys)
        .cogroup(queries.groupBy(*keys))
        .applyInArrow(top, FOUND.format(score_type))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def part_of(key: str, parts: int | Column) -> Column:
    """A part number from 0 to ``parts`` - 1 by a hash of the key."""
    return F.pmod(F.xxhash64(key), parts if isinstance(parts, Column) else F.lit(parts)).cast("int")
