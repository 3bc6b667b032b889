"""What counts as a gap.

A gap is null; for floating-point columns also NaN; and, where a rule says
so, the empty string for text columns.  NaN is only ever tested on
floating-point columns, so string columns never meet a numeric cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def missing(df: DataFrame, name: str, empty_text: bool = False) -> Column:
    """True where the value is null, NaN (floating columns) or, when
    ``empty_text`` is set, the empty string (text columns).  Never null."""
    c = F.col(name)
    cond = c.isNull()
    if is_floating(df, name):
        cond = cond | F.isnan(c)
    if empty_text and is_text(df, name):
        cond = cond | (c == F.lit(""))
    return F.coalesce(cond, F.lit(False))


def numeric_missing(c: Column) -> Column:
    """Null or NaN for a column already widened to double."""
    return c.isNull() | F.isnan(c)


def text_missing(c: Column) -> Column:
    """Null or empty string."""
    return c.isNull() | (c == F.lit(""))


def present_double(df: DataFrame, name: str) -> Column:
    """The value as a double, or null when it is a gap (null or NaN)."""
    c = F.col(name).cast("double")
    return F.when(~numeric_missing(c), c)
