"""Filter source tables by month.

Each scan applies a range filter to the raw column to enable Parquet predicate pushdown, then drops rows
with invalid dates and adds the month index as `month`. If `months` is omitted, all months are kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardmill.functions.dates import (
    DUE_DAY,
    billing_period,
    to_month_index,
    packed_date,
    parse_month,
    text_date,
)
from cardmill.months import Months, to_label


def scan_month(
    events_df: DataFrame, date_column: str, months: Months | None = None
) -> DataFrame:
    """Return the events in the given calendar months, with `date_column` parsed as a date."""
    if months:
        events_df = _filter_stored_range(
            events_df, date_column, f"{months.labels[0]}01", f"{months.labels[-1]}31"
        )
    return _filter_to_months(
        _filter_valid_dates(events_df, date_column).withColumn(
            "month", to_month_index(date_column)
        ),
        months,
    )


def scan_period(
    snapshots_df: DataFrame, month_column: str, months: Months | None = None
) -> DataFrame:
    """Return the rows of a monthly table whose yyyyMM `month_column` is in the given months."""
    if months:
        snapshots_df = _filter_stored_range(
            snapshots_df, month_column, months.labels[0], months.labels[-1]
        )
    parsed_df = snapshots_df.withColumn("month", parse_month(month_column))
    return _filter_to_months(parsed_df.filter("month IS NOT NULL"), months)


def scan_billing_window(
    payments_df: DataFrame, cycles: Months | None = None, due_day: int = DUE_DAY
) -> DataFrame:
    """Return the payments in the given billing cycles, with `payment_date` parsed and the cycle added as `month`.

    A month's cycle runs from the day after the previous month's due date through its own due date.
    """
    cycle = billing_period("payment_date", due_day)
    if cycles:
        start_date = f"{to_label(max(cycles.indices[0] - 1, 0))}{due_day + 1:02d}"
        payments_df = _filter_stored_range(
            payments_df, "payment_date", start_date, f"{cycles.labels[-1]}{due_day:02d}"
        )
    return _filter_to_months(
        _filter_valid_dates(payments_df, "payment_date").withColumn("month", cycle),
        cycles,
    )


def parse_date_column(df: DataFrame, column: str) -> Column:
    """Parse a yyyyMMdd string or integer column as a date."""
    return text_date(column) if _is_string_column(df, column) else packed_date(column)


def get_distinct_months(df: DataFrame) -> Months:
    """Return the distinct months in the `month` column of a scan result."""
    return Months(
        tuple(sorted(month for (month,) in df.select("month").distinct().collect()))
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def _filter_stored_range(
    df: DataFrame, column: str, lower_bound: str, upper_bound: str
) -> DataFrame:
    to_column_type = str if _is_string_column(df, column) else int
    return df.filter(
        F.col(column).between(to_column_type(lower_bound), to_column_type(upper_bound))
    )


def _filter_valid_dates(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, parse_date_column(df, column)).filter(
        F.isnotnull(column)
    )


def _filter_to_months(df: DataFrame, months: Months | None) -> DataFrame:
    return (
        df
        if months is None or months.is_range
        else df.filter(F.col("month").isin(*months.indices))
    )
