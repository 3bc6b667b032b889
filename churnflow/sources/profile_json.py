"""Read JSON Lines under a declared schema, flagging malformed lines.

Each line is parsed into a VARIANT, so a value's JSON type stays visible:
an age is kept only when it is written as a JSON integer within the 32-bit
range (not quoted, fractional or too large), a name only when it is a JSON
string, kept exactly as written.  A line that is not one complete JSON
object gives a row of nulls flagged ``malformed``; a blank line gives no row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type_of(v: Column) -> Column:
    return F.when(v.isNotNull(), F.schema_of_variant(v))


@dataclass(frozen=True)
class ProfileParse:
    rows: DataFrame          # file_name, line_no, age, name, malformed
    malformed_per_file: DataFrame  # file_name, lines, malformed


def parse_profile_lines(lines: DataFrame, body_col: str = "body") -> ProfileParse:
    """Parse (file_name, line_no, body) rows under ``age INT, name STRING``."""
    v = F.try_parse_json(F.col(body_col))
    staged = (
        lines.where(F.trim(F.col(body_col)) != F.lit(""))
        .select("file_name", "line_no", v.alias("__v"))
        .withColumn("__obj", F.coalesce(
            F.schema_of_variant(F.col("__v")).startswith("OBJECT"), F.lit(False)))
        .withColumn("__age", _field(F.col("__v"), "age"))
        .withColumn("__name", _field(F.col("__v"), "name"))
    )
    age = F.when(
        F.col("__obj") & _type_of(F.col("__age")).isin(*_INTEGER_TYPES),
        F.try_variant_get(F.col("__v"), "$.age", "int"),
    )
    name = F.when(
        F.col("__obj") & (_type_of(F.col("__name")) == F.lit("STRING")),
        F.try_variant_get(F.col("__v"), "$.name", "string"),
    )
    rows = staged.select(
        "file_name", "line_no",
        age.cast("int").alias("age"), name.alias("name"),
        (~F.col("__obj")).alias("malformed"),
    )
    return ProfileParse(rows, malformed_counts(rows))


def malformed_counts(rows: DataFrame) -> DataFrame:
    """Lines and malformed lines per file."""
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("malformed").alias("malformed")
    )
