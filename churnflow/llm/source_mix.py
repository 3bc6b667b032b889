"""Mixing document sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A document is expected to appear
``target / source words`` times, tilted a little towards shorter documents so
that one long text weighs less in a draw.  The whole part of that number is
certain; for the rest documents are ranked by random odds divided by the odds
of their inclusion, and the first ones are taken until the source's words
reach its target.  The random numbers are hashes of the document, so a rerun
draws the same mix.

No source is sorted as a whole: a histogram of the ranks finds the narrow band
in which the target is reached, and only that band is put in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.runtime import Staged

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of name, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the whole mix, and the most of one source or document, relative to what there is.
TOTAL_SHARE, MOST = 1.5, 2.0
#: A document twice as long is expected ``2 ** -LENGTH_TILT`` times as often.
LENGTH_TILT = 0.05
RANK_BANDS = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(
    sizes: dict[str | None, int], weights=WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST
) -> dict[str | None, float]:
    """Words to take of each source: by weight, at most ``most`` times its size,
    the excess shared among the others by weight."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in names if s in open_)
        full = [s for s in names if s in open_ and weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            open_.remove(s)
    return targets


def expected_copies(words: dict[int, int], target: float, tilt: float, most: float) -> dict[int, float]:
    """Copies expected of a document of each length class so that a source's words meet its target."""
    low, high = 0.0, most * 2.0 ** (tilt * (max(words) + 1))
    for _ in range(100):
        scale = (low + high) / 2
        copies = {level: min(most, scale * 2.0 ** (-tilt * level)) for level in words}
        if sum(copies[level] * n for level, n in words.items()) < target:
            low = scale
        else:
            high = scale
    return {level: min(most, high * 2.0 ** (-tilt * level)) for level in words}


def _draw(seed: int) -> Column:
    """A number between 0 and 1 that depends on the document alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11)
    return (bits + F.lit(0.5)) / F.lit(2.0**53)


def _level() -> Column:
    return F.floor(F.log2(F.col("size") + 1)).cast("int")


def _ranked(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``docs`` with their plan row and ``rank``: random odds over inclusion odds, scaled to 0..1."""
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("chance")) / F.col("chance")
    same = F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("level") == F.col("plan_level"))
    return (
        docs.withColumns({"draw": _draw(seed), "level": _level()})
        .join(plan, same)
        .withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)))
    )


def mix_plan(
    sizes: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST, tilt: float = LENGTH_TILT, seed: int = 17
) -> DataFrame:
    """Per source and length class: certain copies, the chance of one more, and
    the highest rank that still gets it.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` and is read twice.  Only
    sums per source and length class reach the driver.
    """
    spark = sizes.sparkSession
    counted = sizes.groupBy("source", _level().alias("level")).agg(F.sum("size").alias("words")).collect()
    classes: dict[str | None, dict[int, int]] = {}
    for row in counted:
        classes.setdefault(row.source, {})[row.level] = row.words
    totals = {source: sum(words.values()) for source, words in classes.items()}
    targets = source_targets(totals, weights, share, most)
    plan = []
    for source, words in classes.items():
        copies = expected_copies(words, targets[source], tilt, most)
        certain = {k: math.floor(c + 1e-9) for k, c in copies.items()}
        rest = max(0.0, targets[source] - sum(certain[k] * n for k, n in words.items()))
        plan += [
            (source, k, totals[source], targets[source], certain[k], max(0.0, copies[k] - certain[k]), rest)
            for k in words
        ]
    columns = "plan_source string, plan_level int, source_size long, target double, certain int, chance double"
    band = F.least(F.floor(F.col("rank") * RANK_BANDS), F.lit(RANK_BANDS - 1)).cast("int")
    drawn = (
        _ranked(sizes, spark.createDataFrame(plan, f"{columns}, rest double"), seed)
        .where("rank is not null")
        .select("source", "doc_id", "size", "rank", "rest", band.alias("band"))
    )
    upto = Window.partitionBy("source").orderBy("band")
    bands = (
        drawn.groupBy("source", "band")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .select(F.col("source").alias("band_source"), F.col("band").alias("last_band"), "before")
    )
    inside = Window.partitionBy("source").orderBy("rank", "doc_id")
    cuts = (
        drawn.join(bands, F.col("source").eqNullSafe(F.col("band_source")) & (F.col("band") == F.col("last_band")))
        .withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("source", "last_band")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("rank"))).alias("cut"))
        .collect()
    )
    last = {r.source: r.last_band / RANK_BANDS if r.cut is None else r.cut for r in cuts}
    return spark.createDataFrame(
        [(*row[:6], last.get(row[0], 1.0 if row[6] > 0 else 0.0)) for row in plan], f"{columns}, cut double"
    )


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size`` and others) with ``source_size``,
    ``target`` and ``copies``, how often the mix takes the document."""
    extra = F.coalesce((F.col("rank") <= F.col("cut")).cast("int"), F.lit(0))
    return _ranked(docs, plan, seed).select(
        *docs.columns, "source_size", "target", (F.col("certain") + extra).alias("copies")
    )


def _sized(docs: DataFrame, *others: Column) -> DataFrame:
    return docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"), *others
    )


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes of each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target`` of its
    source, and ``taken`` words, repeats counted.  A null source is a source of
    its own, null and empty texts have size 0, and rows equal in doc_id and
    size are taken together.
    """
    sizes = Staged(docs.sparkSession, "mix").save(_sized(docs))
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    return with_copies(sizes, mix_plan(sizes, **options)).select(
        "doc_id", "size", "source_size", "target", taken
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every taken row once per copy, columns as in ``docs``."""
    sizes = Staged(docs.sparkSession, "mix").save(_sized(docs))
    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    taken = with_copies(_sized(docs, held), mix_plan(sizes, **options)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
