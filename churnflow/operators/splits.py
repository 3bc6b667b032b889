"""Train/holdout parts and cross-validation folds from a key hash.

Assignment is a column expression over the row key, so it costs no shuffle,
does not depend on partitioning or on the other rows, and repeats of a row
share its part and fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.functions.hashing import FOLD_SALT, SPLIT_SALT, fold_of, split_label


def with_split(df: DataFrame, key: str, train_percent: int = 80, salt: str = SPLIT_SALT,
               name: str = "split") -> DataFrame:
    """Add ``split``: 'train' or 'holdout'."""
    return df.withColumn(name, split_label(F.col(key), train_percent, salt))


def with_fold(df: DataFrame, key: str, k: int, salt: str = FOLD_SALT,
              name: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1."""
    if k < 2:
        raise ValueError("cross-validation needs at least two folds")
    return df.withColumn(name, fold_of(F.col(key), k, salt))


def part_counts(df: DataFrame, parts: tuple[str, ...] = ("train", "holdout"),
                split: str = "split") -> DataFrame:
    """(split, rows) for every named part, 0 for an empty one."""
    agg = df.agg(*[F.count_if(F.col(split) == F.lit(p)).alias(p) for p in parts])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("split"), F.col(p).alias("rows")) for p in parts
    ])))
