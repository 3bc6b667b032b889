"""Running totals over a value order, computed without a global window.

A window with no partition key moves every row to one task.  Here the rows
(already one per distinct value) are cut into value ranges at approximate
quantiles, totals per range are summed (one small row per range), turned into
range offsets, and each range then runs its own window.  The only data that
meets in one place is one row per range, bounded by ``ranges``.

Exact quantiles and exact ROC and precision-recall areas build on this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.runtime import Staged


def running_totals(counts: DataFrame, order_col: str, measures: Sequence[str],
                   ranges: int = 256, by: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<m>``: the sum of ``m`` over rows whose ``order_col`` is <=
    this row's, for a table holding one row per distinct ``order_col``.

    Ties within ``order_col`` must already be combined by the caller.  With
    ``by`` each group has its own totals; groups are to be few, such as the
    columns of a table, as ``ranges`` rows of each meet in one place."""
    by = list(by)
    fractions = [i / ranges for i in range(1, ranges)]
    cuts = counts.groupBy(*by).agg(
        F.array_distinct(F.percentile_approx(order_col, fractions, 10_000)).alias("__cuts")
    )
    v = F.col(order_col)
    with_cuts = counts.join(F.broadcast(cuts), by) if by else counts.crossJoin(F.broadcast(cuts))
    ranged = with_cuts.withColumn(
        "__range", F.size(F.filter(F.col("__cuts"), lambda c: c < v))
    ).drop("__cuts")
    per_range = ranged.groupBy(*by, "__range").agg(*[F.sum(m).alias(f"__t_{m}") for m in measures])
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *by, "__range",
        *[F.coalesce(F.sum(f"__t_{m}").over(before), F.lit(0)).alias(f"__o_{m}") for m in measures],
    )
    within = Window.partitionBy(*by, "__range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = ranged.join(F.broadcast(offsets), [*by, "__range"])
    out = out.withColumns(
        {f"cum_{m}": F.col(f"__o_{m}") + F.sum(m).over(within) for m in measures}
    )
    return out.drop("__range", *[f"__o_{m}" for m in measures])


def with_position(df: DataFrame, order: Sequence[Column], staged: Staged) -> DataFrame:
    """Add ``position``: each row's place, from 1, in the given order, which
    must leave no ties.

    Rows are cut into ranges of that order and written, so a range keeps its rows
    when a task is run again.  Each range numbers its own rows after the sizes
    of the ranges before it, one small row each."""
    ranged = staged.save(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n")).select(
        "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return ranged.join(F.broadcast(offsets), "__range").withColumn(
        "position", F.col("__before") + within).drop("__range", "__before")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(value, n): rows per distinct non-null value, partially aggregated."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def quantiles_from_counts(counts: DataFrame, probabilities: Sequence[float], weights: Sequence[str] = ("n",),
                          ranges: int = 256) -> list[list[float | None]]:
    """For a table with one row per distinct ``value``, the smallest value whose
    cumulative count reaches q times the total, for each q; one list per count
    column in ``weights``.

    The values are cut into ranges, and one row per range shows in which of them
    the quantiles lie; only the values of those ranges are put in order."""
    weights = list(weights)
    fractions = [i / ranges for i in range(1, ranges)]
    cuts = counts.agg(F.percentile_approx("value", fractions, 10_000)).first()[0]
    if cuts is None:
        return [[None] * len(probabilities) for _ in weights]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))])
    ranged = counts.where(F.col("value").isNotNull()).withColumn(
        "__range", F.size(F.filter(bounds, lambda c: c < F.col("value"))))
    sizes = sorted(ranged.groupBy("__range").agg(*[F.sum(w) for w in weights]).collect())  # a row per range
    found = []  # per weight and q: the range, the count before it, and the count to reach
    for i in range(1, len(weights) + 1):
        total = sum(row[i] for row in sizes)
        for q in probabilities:
            before, place = 0, None
            for row in sizes:
                if row[i] and before + row[i] >= float(q) * total:
                    place = row[0]
                    break
                before += row[i]
            found.append((weights[i - 1], place, before, float(q) * total))
    places = sorted({place for _, place, _, _ in found if place is not None})
    within = Window.partitionBy("__range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = ranged.where(F.col("__range").isin(*places)).withColumns(
        {f"__cum_{w}": F.sum(w).over(within) for w in weights})
    firsts = reached.agg(*[
        F.min(F.when((F.col("__range") == F.lit(place)) & (F.col(w) > 0)
                     & (F.lit(before) + F.col(f"__cum_{w}") >= F.lit(least)), F.col("value"))).cast("double").alias(f"__e{j}")
        for j, (w, place, before, least) in enumerate(found)]).first()
    return [list(firsts[i:i + len(probabilities)]) for i in range(0, len(found), len(probabilities))]


def column_edges(counts: DataFrame, parts: int) -> dict[str, list[float]]:
    """For (column_name, value, n) rows, one per distinct value, the values that
    cut each column into ``parts`` equal parts: the smallest value with at
    least i/parts of the column's rows at or below it.  Equal edges merge."""
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("__total"))
    reached = running_totals(counts, "value", ["n"], by=["column_name"]).join(
        F.broadcast(totals), "column_name")
    edges = reached.groupBy("column_name").agg(F.array_sort(F.array_distinct(F.array(*[
        F.min(F.when(F.col("cum_n") * parts >= F.col("__total") * i, F.col("value")))
        for i in range(1, parts)
    ]))).alias("edges"))
    return {r["column_name"]: list(r["edges"]) for r in edges.collect()}  # one row per column


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> DataFrame:
    """(edge_index, q, edge): for each q the smallest value v such that at
    least q*n of the n non-null values are <= v.  NaN should be removed or
    filled by the caller.

    The per-value counts are computed once and reused by every branch; the
    edges (one value per q) are the only data that reach the driver."""
    spark = df.sparkSession
    counts = value_counts(df, column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        edges, = quantiles_from_counts(counts, probabilities)
    finally:
        counts.unpersist()
    rows = [(i + 1, float(q), e) for i, (q, e) in enumerate(zip(probabilities, edges))]
    return spark.createDataFrame(rows, "edge_index INT, q DOUBLE, edge DOUBLE")
