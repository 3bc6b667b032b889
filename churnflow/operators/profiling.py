"""Profiling aggregates: schema, gaps, class balance, summaries, crosstabs.

Each profile is one aggregate over the table, so it costs one scan however
many columns it covers; wide one-row results are turned into long form with
``inline`` over an array of structs, never by looping on the driver.
Grouped counts rely on Spark's partial (map-side) aggregation, so a hot key
such as one market holding a third of the rows is combined before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow.functions.gaps import missing, present_double


def _long_form(agg_df: DataFrame, structs: list[Column], keys: Sequence[str] = ()) -> DataFrame:
    return agg_df.select(*keys, F.inline(F.array(*structs)))


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, SQL type name, nullability.
    Reads the schema only, never the rows."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position INT, column_name STRING, data_type STRING, nullable BOOLEAN"
    )


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None,
                    empty_text: bool = False) -> DataFrame:
    """Count gap cells of every column in one pass: (column_name, missing)."""
    cols = list(columns or df.columns)
    agg = df.agg(*[F.count_if(missing(df, c, empty_text)).alias(c) for c in cols])
    return _long_form(
        agg,
        [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in cols],
    )


def missing_profile_by(df: DataFrame, group: str, columns: Sequence[str],
                       empty_text: bool = True) -> DataFrame:
    """Per group value and column: rows of the group and its gap cells."""
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(missing(df, c, empty_text)).alias(f"__m_{i}") for i, c in enumerate(columns)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("rows"),
            F.col(f"__m_{i}").alias("missing"),
        )
        for i, c in enumerate(columns)
    ]
    return _long_form(agg, structs, keys=[group])


def class_balance(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows per exact value; null is a group of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def grouped_counts(df: DataFrame, keys: Sequence[str], count_name: str) -> DataFrame:
    """Rows per present combination of key values."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def churn_by_service_calls(df: DataFrame, calls: str, label: str) -> DataFrame:
    """Counts by service calls and label, in the analyst's order: calls
    ascending, label descending, count ascending, nulls first in each key."""
    counts = grouped_counts(df, [calls, label], "churn_count")
    return counts.orderBy(
        F.col(calls).asc_nulls_first(),
        F.col(label).desc_nulls_first(),
        F.col("churn_count").asc_nulls_first(),
    )


def _stats_struct(df: DataFrame, c: str, with_range: bool) -> Column:
    v = present_double(df, c)
    fields = [
        F.lit(c).alias("column_name"),
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
    ]
    if with_range:
        fields += [F.min(v).alias("min"), F.max(v).alias("max")]
    return F.struct(*fields)


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count of present values, mean, sample stddev, min and max per column,
    over values that are neither null nor NaN, as doubles.  One scan."""
    agg = df.agg(*[_stats_struct(df, c, True).alias(f"__s{i}") for i, c in enumerate(columns)])
    return _long_form(agg, [F.col(f"__s{i}") for i in range(len(columns))])


def numeric_summary_by(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Count, mean and sample stddev per group value and column."""
    agg = df.groupBy(group).agg(
        *[_stats_struct(df, c, False).alias(f"__s{i}") for i, c in enumerate(columns)]
    )
    return _long_form(agg, [F.col(f"__s{i}") for i in range(len(columns))], keys=[group])


def crosstab(df: DataFrame, row: str, column: str, declared: Sequence[str]) -> DataFrame:
    """Contingency table of ``row`` against the declared values of ``column``.

    One aggregate with a conditional count per declared value (named
    ``<value>_count`` in lower case) and ``other_count`` for everything else,
    null included.  The row key keeps its name and type, null stays a real
    null, and pairs that never occur count 0.  No pass is spent discovering
    the pivot values."""
    c = F.col(column)
    counts = [F.count_if(c == F.lit(v)).alias(f"{v.lower()}_count") for v in declared]
    other = F.count_if(c.isNull() | ~c.isin(*declared)).alias("other_count")
    return df.groupBy(row).agg(*counts, other)


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, present, mean) of every numeric column in one pass."""
    structs = []
    for c in columns:
        v = present_double(df, c)
        structs.append(
            F.struct(F.lit(c).alias("column_name"), F.count(v).alias("present"),
                     F.avg(v).alias("mean"))
        )
    agg = df.agg(*[s.alias(f"__m{i}") for i, s in enumerate(structs)])
    return _long_form(agg, [F.col(f"__m{i}") for i in range(len(columns))])


def unpivot_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column_name, value) with one row per input row and column."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
             for c in columns]
    return df.select(*keep, F.inline(F.array(*pairs)))


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, mode, rows): the most frequent value that is neither null
    nor empty; a tie goes to the smaller value; null mode and 0 rows when a
    column has no candidate.

    Counts per (column, value) are partially aggregated before the shuffle;
    the winner per column is a ``min_by`` over (-count, value), itself a
    partial aggregate, so no group is ever gathered into one task."""
    spark = df.sparkSession
    long = unpivot_text(df, columns)
    counts = (
        long.where(F.col("value").isNotNull() & (F.col("value") != F.lit("")))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg"), F.col("value")))
        .alias("best")
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                  "column_name STRING, __pos INT")
    return (
        F.broadcast(names)
        .join(best, "column_name", "left")
        .select(
            "column_name",
            F.col("best.value").alias("mode"),
            F.coalesce(F.col("best.n"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int, spread: int = 64) -> DataFrame:
    """The k most frequent raw values per column, gaps included:
    (column_name, rank, value, rows); ties go to the smaller value, null last.

    Candidates are first cut to k per (column, hash bucket of the value), so
    the final ranking sees at most ``k * spread`` rows per column however
    many distinct values a column has."""
    counts = (
        unpivot_text(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = [F.col("rows").desc(), F.col("value").asc_nulls_last()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(spread))
    local = (
        counts.withColumn("__b", bucket)
        .withColumn("__r", F.row_number().over(Window.partitionBy("column_name", "__b").orderBy(*order)))
        .where(F.col("__r") <= k)
    )
    ranked = local.withColumn(
        "rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order))
    ).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "rows")


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """(column_name, present, q25, q50, q75) per column in one pass, from
    Spark's mergeable quantile sketch; rank error at most n / accuracy."""
    structs = []
    for c in columns:
        v = present_double(df, c)
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        structs.append(
            F.struct(F.lit(c).alias("column_name"), F.count(v).alias("present"),
                     q.alias("__q"))
        )
    agg = df.agg(*[s.alias(f"__m{i}") for i, s in enumerate(structs)])
    return _long_form(agg, [F.col(f"__m{i}") for i in range(len(columns))]).select(
        "column_name", "present",
        F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"),
    )


def approx_distinct_by(df: DataFrame, group: str, column: str, rsd: float = 0.01,
                       name: str = "distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct values per group; each group's
    sketch is built from its own rows only."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).alias(name))


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """First n rows in a stable order (a top-n, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
