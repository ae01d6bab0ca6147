"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def column(value: ColumnOrName | float) -> Column:
    """Coerce a column, column name or number to a ``Column``."""
    return col(value) if isinstance(value, str) else lit(value)


def sql_double(value: float) -> str:
    """Format a value as an exact SQL double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without inlining expensive expressions into later filters or join keys.

    The optimizer copies a column's whole expression into every predicate it pushes down, which can make a stage
    over ten times slower. Passing the values through a generator blocks that pushdown.
    """
    column_names = ", ".join(columns)
    return df.withColumns(dict(columns)).selectExpr(
        f"* EXCEPT ({column_names})", f"inline(array(struct({column_names})))"
    )
