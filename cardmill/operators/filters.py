"""Row filters shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.sql_text import Scalar
from cardmill.months import Months, format_month_end


def filter_codes(df: DataFrame, **codes: Scalar) -> DataFrame:
    """Keep rows where every named column equals the given value."""
    for column, code in codes.items():
        df = df.filter(F.col(column) == code)
    return df


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, this is pushed down to the Parquet reader."""
    for column in columns:
        df = df.filter(F.isnotnull(column))
    return df


def filter_non_negative(df: DataFrame, column: str = "amount") -> DataFrame:
    """Keep rows where `column` is at least zero. Drops nulls and also NaN, which Spark orders above all numbers."""
    if dict(df.dtypes)[column] in ("float", "double"):
        df = df.filter(~F.isnan(column))
    return df.filter(F.col(column) >= 0)


def filter_as_of(
    df: DataFrame, date_columns: Sequence[str], months: Months
) -> DataFrame:
    """Emit each row once for every `month` that ends on or after all of its yyyyMMdd dates.

    Dates are compared as strings, so '0' ("never") always passes and null never does. This does not
    reconstruct historical state: a row updated after a month is simply absent from that month.
    """
    month_ends = F.lit([format_month_end(index) for index in months.indices]).cast(
        "array<string>"
    )
    month_indices = F.lit(list(months.indices)).cast("array<int>")
    calendar = F.inline(F.arrays_zip(month_indices, month_ends)).alias(
        "month", "_month_end"
    )
    monthly_df = drop_missing(df, *date_columns).select("*", calendar)
    for column in date_columns:
        monthly_df = monthly_df.filter(F.col(column) <= F.col("_month_end"))
    return monthly_df.drop("_month_end")
