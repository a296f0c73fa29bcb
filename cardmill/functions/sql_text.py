"""Helpers for building expressions as SQL strings.

The feature tables have hundreds of columns. A SQL string is passed to Spark in a single call, whereas
the equivalent tree of `Column` objects costs several calls per node.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | None


def literal(value: Scalar) -> str:
    """Format `value` as a SQL literal, preserving full float precision."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def to_sql_array(values: Iterable[str]) -> str:
    """Format zero or more strings as a SQL array."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def finite(column: str, otherwise: float | None = None) -> str:
    """Return SQL that casts a column to double and replaces null, NaN and infinite values with `otherwise`."""
    value = f"double({quote_identifier(column)})"
    return (
        f"IF(abs({value}) < CAST('Infinity' AS DOUBLE), {value}, {literal(otherwise)})"
    )


def named_columns(**expressions: str | Column) -> list[Column]:
    """Alias each SQL string or `Column` with its keyword, for use in `agg` and `select`."""
    return [
        (
            F.expr(f"{value} AS {quote_identifier(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]
