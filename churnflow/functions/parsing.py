"""Text to typed values, without failing on junk.

Numeric text is matched against a strict pattern first and only then cast,
so unparsable input becomes a gap under ANSI mode instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction.  The patterns end with \z, not
# $, because $ also matches before a final line terminator such as "\r".
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Optional sign and base-10 digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_double(text: Column) -> Column:
    """A decimal number becomes its double, 'NaN' becomes NaN, anything else null."""
    return (
        F.when(text == F.lit("NaN"), F.lit(float("nan")))
        .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    )


def parse_int(text: Column) -> Column:
    """A base-10 integer within the 32-bit range, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
