"""Trailing window aggregations over monthly values.

The input has one row per customer and `month`, so a window's size is bounded by the months it spans.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Window bounds by name. m1 is the current row's month, m2 the previous calendar month, and so on.
WINDOWS = {"m1": (1, 1), "m1_m3": (1, 3), "m4_m6": (4, 6), "m1_m6": (1, 6)}
HISTORY_MONTHS = max(oldest for _, oldest in WINDOWS.values()) - 1


class TrailingAggregate(NamedTuple):
    """An aggregate function applied to a monthly column over one of the `WINDOWS`."""

    function: str
    column: str
    window: str = "m1"


def trailing_window(key: str, window: str) -> WindowSpec:
    """Return one of the `WINDOWS` as a range frame over calendar months, so gaps never pull in older months."""
    newest, oldest = WINDOWS[window]
    return Window.partitionBy(key).orderBy("month").rangeBetween(1 - oldest, 1 - newest)


def add_trailing_features(
    monthly_df: DataFrame, features: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Add the trailing aggregates to every row, ignoring missing months and nulls."""
    windows = {window: trailing_window("customer_id", window) for window in WINDOWS}
    return monthly_df.withColumns(
        {
            name: F.expr(f"{function}({column})").over(windows[window])
            for name, (function, column, window) in features.items()
        }
    )


def add_missing_months(monthly_df: DataFrame) -> DataFrame:
    """Add a null-filled row for each missing month within `HISTORY_MONTHS` after one of a customer's rows."""
    next_month = F.lead("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    fill_range_df = monthly_df.withColumn(
        "_last_seen", F.least(F.col("month") + HISTORY_MONTHS, next_month - 1)
    )
    exploded_df = fill_range_df.withColumn(
        "_viewer", F.explode(F.sequence("month", "_last_seen"))
    )
    value_columns = monthly_df.drop("customer_id", "month").columns
    value_exprs = [
        F.when(F.col("_viewer") == F.col("month"), F.col(column)).alias(column)
        for column in value_columns
    ]
    return exploded_df.select(
        "customer_id", F.col("_viewer").alias("month"), *value_exprs
    )
