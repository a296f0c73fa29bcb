"""Credit limit history per card, derived from the change log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions.sql_text import named_columns
from cardmill.operators.filters import drop_missing
from cardmill.operators.joins import join_null_safe
from cardmill.operators.limit_stats import filter_complete_changes


def compute_daily_limits(change_log: DataFrame) -> DataFrame:
    """Return the `limit_amount` per card and logged `day`. The log has no time of day, so the maximum is used."""
    changes = filter_complete_changes(drop_missing(change_log, "card_no"))
    return changes.groupBy("card_no", *named_columns(day="input_date")).agg(
        *named_columns(limit_amount="max(limit_amount_to)")
    )


def build_limit_periods(change_log: DataFrame) -> DataFrame:
    """Build each card's validity periods, one per run of an unchanged limit. The last period is open-ended."""
    card_window = Window.partitionBy("card_no").orderBy("day")
    daily_limits = compute_daily_limits(change_log).withColumn(
        "previous_limit", F.lag("limit_amount").over(card_window)
    )
    return daily_limits.filter("previous_limit IS DISTINCT FROM limit_amount").select(
        "card_no",
        *named_columns(
            valid_from="day", valid_to=F.date_sub(F.lead("day").over(card_window), 1)
        ),
        "limit_amount",
        "previous_limit",
    )


def with_limit_on_day(df: DataFrame, change_log: DataFrame) -> DataFrame:
    """Add the `limit_amount` in effect for each row's `card_no` and `day`, or null if unknown.

    Each row is joined to a single array of its card's changes, which has at most one entry per day.
    """
    changes = (
        compute_daily_limits(change_log)
        .groupBy("card_no")
        .agg(*named_columns(changes="collect_list(struct(day, limit_amount))"))
    )
    effective_limit = "array_max(filter(changes, change -> change.day <= day)).limit_amount AS limit_amount"
    return join_null_safe(df, changes, ["card_no"], "left").selectExpr(
        *df.columns, effective_limit
    )
