"""Numeric helpers that give all jobs the same null and zero handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY_TOTAL_TYPE = "decimal(28,2)"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`. A `Column` is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def clip(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clip `value` to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, returning null when the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents as a double. Sums are exact up to 90 trillion and far cheaper than decimals."""
    return (as_column(amount) * 100).cast("double")


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of an amount, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
