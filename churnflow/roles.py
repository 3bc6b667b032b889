"""Column roles of a subscriber table.

Every operator takes its column names from a :class:`Roles` value instead of
hard-coding them, so the same code serves any labelled table.  Roles are read
from a small role table (one row per schema column) or built by hand.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The reduced recipe keeps the plans plus these six hand-picked numerics, in
# this order (the order they were picked in, not schema order).
REDUCED_NUMERIC_ORDER = (
    "numbercustomerservicecalls",
    "totaldaycharge",
    "totaldayminutes",
    "totaleveminutes",
    "totalevecharge",
    "totalintlcalls",
)


@dataclass(frozen=True)
class Roles:
    """Which column plays which part.

    ``numerics`` and ``categoricals`` keep schema order; ``binned`` maps a
    numeric column to its number of quantile bins; ``reduced`` names the
    inputs of the hand-picked feature recipe.
    """

    label: str
    categoricals: tuple[str, ...]
    numerics: tuple[str, ...]
    schema_order: tuple[str, ...]
    declared_types: dict[str, str] = field(default_factory=dict)
    binned: dict[str, int] = field(default_factory=dict)
    reduced: tuple[str, ...] = ()
    positive: str = "Yes"
    negative: str = "No"

    @property
    def features(self) -> tuple[str, ...]:
        """Every input column, label excluded, in schema order."""
        return tuple(c for c in self.schema_order if c != self.label)

    @property
    def integer_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.numerics if self.declared_types.get(c) == "integer")

    @property
    def double_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.numerics if self.declared_types.get(c) != "integer")

    def unbinned_numerics(self) -> tuple[str, ...]:
        return tuple(c for c in self.numerics if c not in self.binned)

    def reduced_numerics(self) -> tuple[str, ...]:
        """Numeric inputs of the reduced recipe, in the recipe's own order."""
        chosen = [c for c in REDUCED_NUMERIC_ORDER if c in self.reduced]
        rest = [c for c in self.numerics if c in self.reduced and c not in chosen]
        return tuple(chosen + rest)

    def reduced_categoricals(self) -> tuple[str, ...]:
        return tuple(c for c in self.categoricals if c in self.reduced)

    @staticmethod
    def from_table(role_table: DataFrame) -> "Roles":
        """Read roles from a table of (column_name, position, role, declared_type,
        bins, in_reduced_set).  The table has one row per schema column, so
        collecting it is bounded by the schema width, not the data."""
        rows = (
            role_table.select(
                "column_name", "position", "role", "declared_type", "bins", "in_reduced_set"
            )
            .orderBy(F.col("position"))
            .collect()
        )
        order = tuple(r["column_name"] for r in rows)
        labels = [r["column_name"] for r in rows if r["role"] == "label"]
        if len(labels) != 1:
            raise ValueError(f"expected one label column, found {labels}")
        return Roles(
            label=labels[0],
            categoricals=tuple(r["column_name"] for r in rows if r["role"] == "categorical"),
            numerics=tuple(r["column_name"] for r in rows if r["role"] == "numeric"),
            schema_order=order,
            declared_types={r["column_name"]: r["declared_type"] for r in rows},
            binned={r["column_name"]: int(r["bins"]) for r in rows if r["bins"] is not None},
            reduced=tuple(r["column_name"] for r in rows if r["in_reduced_set"]),
        )
