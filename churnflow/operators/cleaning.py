"""Filling, validation, quarantine and de-duplication.

Fill values are fitted state: one aggregate computes every mean and one
grouped aggregate every mode, and the results (one value per column) are
applied in a single projection.  Validation is one aggregate that reports
every failing column at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.functions.gaps import missing, numeric_missing, present_double, text_missing
from churnflow.operators.profiling import column_modes
from churnflow.roles import Roles


class MissingValuesError(ValueError):
    """A column has no value to learn from, or still holds gaps."""

    def __init__(self, columns: Sequence[str], message: str):
        self.columns = list(columns)
        super().__init__(f"{message}: {', '.join(self.columns)}")


@dataclass(frozen=True)
class FillValues:
    """Learned fill values: a mean per numeric and a mode per categorical."""

    means: dict[str, float]
    modes: dict[str, str]


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Mean of the present (non-null, non-NaN) values of each column, one scan.
    A column without any present value is an error naming it."""
    if not columns:
        return {}
    row = df.agg(*[F.avg(present_double(df, c)).alias(c) for c in columns]).first()
    empty = [c for c in columns if row[c] is None]
    if empty:
        raise MissingValuesError(empty, "no present value to compute a mean")
    return {c: float(row[c]) for c in columns}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Most frequent non-empty value of each column, ties to the smaller."""
    if not columns:
        return {}
    rows = column_modes(df, columns).collect()  # one row per column
    empty = [r["column_name"] for r in rows if r["mode"] is None]
    if empty:
        raise MissingValuesError(empty, "no present value to compute a mode")
    return {r["column_name"]: r["mode"] for r in rows}


def fit_fill_values(df: DataFrame, numerics: Sequence[str],
                    categoricals: Sequence[str]) -> FillValues:
    return FillValues(fit_means(df, numerics), fit_modes(df, categoricals))


def fill_numeric_exprs(means: Mapping[str, float]) -> dict[str, Column]:
    """Widen to double (unparsable text becomes a gap) and fill null or NaN."""
    out = {}
    for c, m in means.items():
        v = F.col(c).try_cast("double")
        out[c] = F.when(numeric_missing(v), F.lit(float(m))).otherwise(v)
    return out


def fill_text_exprs(modes: Mapping[str, str]) -> dict[str, Column]:
    """Replace null or empty text with the mode; every other value is kept."""
    return {c: F.when(text_missing(F.col(c)), F.lit(m)).otherwise(F.col(c))
            for c, m in modes.items()}


def apply_fill_values(df: DataFrame, fills: FillValues) -> DataFrame:
    """One projection filling every column in place."""
    return df.withColumns({**fill_numeric_exprs(fills.means), **fill_text_exprs(fills.modes)})


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Widen numeric columns to double and fill gaps with the same table's means."""
    return df.withColumns(fill_numeric_exprs(fit_means(df, columns)))


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null or empty text with the same table's modes."""
    return df.withColumns(fill_text_exprs(fit_modes(df, columns)))


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Widen columns to double; text that is not a number becomes null."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in columns})


def _violation(df: DataFrame, roles: Roles, c: str) -> Column:
    if c in roles.numerics:
        return missing(df, c)
    return missing(df, c, empty_text=True)


def completeness_violations(df: DataFrame, roles: Roles) -> DataFrame:
    """Columns breaking the loader's completeness rules, in one pass:
    (column_name, role, violations) for every column with at least one.

    Numerics may hold no null or NaN; the label and categoricals no null or
    empty string."""
    cols = [c for c in roles.schema_order if c in df.columns]
    role_of = {roles.label: "label", **{c: "categorical" for c in roles.categoricals},
               **{c: "numeric" for c in roles.numerics}}
    agg = df.agg(*[F.count_if(_violation(df, roles, c)).alias(f"__v{i}") for i, c in enumerate(cols)])
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(role_of[c]).alias("role"),
                 F.col(f"__v{i}").alias("violations"))
        for i, c in enumerate(cols)
    ])))
    return long.where(F.col("violations") > 0)


def require_complete(df: DataFrame, roles: Roles, columns: Sequence[str]) -> None:
    """Raise naming every listed column that still holds a gap (one pass)."""
    row = df.agg(*[F.count_if(_violation(df, roles, c)).alias(c) for c in columns]).first()
    bad = [c for c in columns if row[c]]
    if bad:
        raise MissingValuesError(bad, "columns still hold gaps after filling")


def label_gap_reason(label: Column) -> Column:
    """'label_null', 'label_empty' or null for a usable label value."""
    return F.when(label.isNull(), F.lit("label_null")).when(label == F.lit(""), F.lit("label_empty"))


def split_unlabelled(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with a ``reason`` column, remaining rows)."""
    reason = label_gap_reason(F.col(label))
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNotNull()), df.where(reason.isNull())


def labelled_rows(df: DataFrame, roles: Roles) -> DataFrame:
    """Rows whose label is exactly the positive or the negative class."""
    return df.where(F.col(roles.label).isin(roles.positive, roles.negative))


def unusable_label_counts(df: DataFrame, roles: Roles) -> DataFrame:
    """(reason, rows) of the rows :func:`labelled_rows` leaves out: 'label_null',
    'label_empty', or 'label_other' for any other text."""
    label = F.col(roles.label)
    usable = F.coalesce(label.isin(roles.positive, roles.negative), F.lit(False))
    reason = F.coalesce(label_gap_reason(label), F.lit("label_other"))
    return df.where(~usable).groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def with_label(df: DataFrame, roles: Roles, name: str = "label") -> DataFrame:
    """Add a 1.0 / 0.0 label; the positive class is named, never inferred."""
    return df.withColumn(
        name, (F.col(roles.label) == F.lit(roles.positive)).cast("double")
    )


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls equal nulls and NaN equals NaN.
    Partial aggregation removes repeats before the shuffle."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A ``max_by`` aggregate, so repeats combine map-side and a hot key never
    has its rows gathered into one task."""
    return _row_per_key(df, keys, order, F.max_by)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    return _row_per_key(df, keys, order, F.min_by)


def _row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    cols = df.columns
    picked = df.groupBy(*keys).agg(
        pick(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("__row")
    )
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in cols])
