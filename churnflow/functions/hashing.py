"""Reproducible row assignment from a key hash.

A row's part or fold depends only on its key: the first eight hex digits of
the lower-case MD5 of a salt followed by the decimal key, read as an integer.
The result does not depend on partitioning, row order or the other rows, and
exact repeats of a row always land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "split:24:"
FOLD_SALT = "fold:24:"


def key_hash(key: Column, salt: str) -> Column:
    """Integer value of the first 8 hex digits of md5(salt || key)."""
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def train_flag(key: Column, train_percent: int = 80, salt: str = SPLIT_SALT) -> Column:
    """True when the row belongs to the training part."""
    return (key_hash(key, salt) % F.lit(100)) < F.lit(train_percent)


def split_label(key: Column, train_percent: int = 80, salt: str = SPLIT_SALT) -> Column:
    return F.when(train_flag(key, train_percent, salt), F.lit("train")).otherwise(F.lit("holdout"))


def fold_of(key: Column, k: int, salt: str = FOLD_SALT) -> Column:
    return (key_hash(key, salt) % F.lit(k)).cast("int")
