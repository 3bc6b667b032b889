"""Population stability: how far a feature's distribution has moved.

Both sides are reduced to rows per bin with map-side aggregation, so
whatever follows works on a few bins per column and period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.functions.gaps import present_double
from churnflow.operators.ordered import column_edges

#: Shares below this count as this, so that an empty bin has a logarithm.
SMALLEST_SHARE = 0.0001


def numeric_edges(df: DataFrame, columns: Sequence[str], parts: int = 10) -> dict[str, list[float]]:
    """Exact quantile edges of every column's present values, in one pass."""
    pairs = [F.struct(F.lit(c).alias("column_name"), present_double(df, c).alias("value"))
             for c in columns]
    counts = (df.select(F.inline(F.array(*pairs))).where("value IS NOT NULL")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).persist())
    try:
        return column_edges(counts, parts)
    finally:
        counts.unpersist()


def _numeric_bin(value: Column, edges: Sequence[float]) -> Column:
    """The lowest edge at or above the value, by number; a gap has the empty bin."""
    below = sum((F.when(value > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    return F.when(value.isNull(), F.lit("")).otherwise(below.cast("string"))


def rows_per_bin(df: DataFrame, edges: Mapping[str, Sequence[float]], numerics: Sequence[str],
                 categoricals: Sequence[str], period: Sequence[str] = ()) -> DataFrame:
    """(period..., column_name, bin, n).  Each exact text is a bin of its own;
    null and empty text share one."""
    bins = {c: _numeric_bin(present_double(df, c), edges.get(c, ())) for c in numerics}
    bins |= {c: F.coalesce(F.col(c), F.lit("")) for c in categoricals}
    pairs = [F.struct(F.lit(c).alias("column_name"), b.alias("bin")) for c, b in bins.items()]
    return (df.select(*period, F.inline(F.array(*pairs)))
            .groupBy(*period, "column_name", "bin").agg(F.count(F.lit(1)).alias("n")))


def stability_index(expected: DataFrame, actual: DataFrame, period: str) -> DataFrame:
    """(period, column_name, rows, psi) from two :func:`rows_per_bin` tables,
    the second by ``period``.  The sum runs over the bins of either side."""
    share = F.col("n") / F.sum("n").over(Window.partitionBy("column_name"))
    expected = expected.select("column_name", "bin", share.alias("e"))
    actual = actual.withColumn("rows", F.sum("n").over(Window.partitionBy(period, "column_name")))
    key = [period, "column_name", "rows"]
    wanted = actual.select(*key).distinct().join(expected, "column_name").select(
        *key, "bin", "e", F.lit(0.0).alias("a"))
    seen = actual.select(*key, "bin", F.lit(0.0).alias("e"), (F.col("n") / F.col("rows")).alias("a"))
    floor = F.lit(SMALLEST_SHARE)
    bins = wanted.unionByName(seen).groupBy(*key, "bin").agg(
        F.greatest(F.max("a"), floor).alias("a"), F.greatest(F.max("e"), floor).alias("e"))
    return bins.groupBy(*key).agg(
        F.sum((F.col("a") - F.col("e")) * F.ln(F.col("a") / F.col("e"))).alias("psi"))
