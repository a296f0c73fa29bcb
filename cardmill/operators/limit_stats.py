"""Statistics on credit limits and limit changes."""

from pyspark.sql import DataFrame

from cardmill.functions.codes import is_limit_increase
from cardmill.functions.measures import available_credit_ratio
from cardmill.functions.sql_text import named_columns
from cardmill.operators.cards import join_unexpired_cards
from cardmill.operators.dedup import dedup_keep_max
from cardmill.operators.filters import drop_missing
from cardmill.sources.scans import scan_month

LIMIT_AMOUNT_COLUMNS = ("limit_amount_from", "limit_amount_to")
# Deduplication key: log rows that match on these columns describe the same change.
CHANGE_KEY = ("customer_id", "card_no", "input_date", "log_type")


def filter_complete_changes(change_log: DataFrame) -> DataFrame:
    """Keep log rows with a valid date and both limit amounts. Duplicates are not removed."""
    return scan_month(drop_missing(change_log, *LIMIT_AMOUNT_COLUMNS), "input_date")


def filter_limit_increases(change_log: DataFrame) -> DataFrame:
    """Keep complete log rows that record a limit increase and have a non-null `customer_id`."""
    return filter_complete_changes(drop_missing(change_log, "customer_id")).filter(
        is_limit_increase()
    )


def deduplicate_limit_changes(
    change_log: DataFrame, nulls_win: bool = True
) -> DataFrame:
    """Keep the row with the highest new limit for each change, then drop it if either amount is null.

    With `nulls_win`, a null new limit ranks highest, so the whole change is dropped.
    """
    deduplicated_df = dedup_keep_max(
        change_log, CHANGE_KEY, "limit_amount_to", ["limit_amount_from"], nulls_win
    )
    return drop_missing(deduplicated_df, *LIMIT_AMOUNT_COLUMNS)


def limit_change_stats(changes: DataFrame) -> DataFrame:
    """Aggregate increases and other changes per customer and `month`: day counts, latest dates and new limits.

    `limit_amount_to` must not be null. If a change type did not occur, its columns are null, including the count.
    """
    daily_changes = (
        changes.withColumn("is_increase", is_limit_increase())
        .groupBy("customer_id", "month", "input_date")
        .agg(
            *named_columns(
                raised_to="max(IF(is_increase, limit_amount_to, NULL))",
                other="any(NOT is_increase)",
            )
        )
    )
    increase_date = "IF(raised_to IS NOT NULL, input_date, NULL)"
    return daily_changes.groupBy("customer_id", "month").agg(
        *named_columns(
            count_inc="nullif(count(raised_to), 0)",
            max_limit="max(raised_to)",
            count_chg="sum(IF(other, 1, NULL))",
            last_inc_limit_date=f"max({increase_date})",
            last_inc_limit_amount_to=f"max_by(raised_to, {increase_date})",
            last_chg_limit_date="max(IF(other, input_date, NULL))",
        )
    )


def customer_limits(snapshots: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute max available credit, max limit and their ratio over unexpired cards, per customer and `month`.

    The two maxima may come from different cards. The limit defaults to 0 if it is null on every card.
    """
    limits = (
        join_unexpired_cards(snapshots, cards)
        .groupBy("customer_id", "month")
        .agg(
            *named_columns(
                available_cr_limit="max(available_cr_limit)",
                limit_cr="coalesce(max(limit_cr), 0)",
            )
        )
    )
    available_ratio = available_credit_ratio("available_cr_limit", "limit_cr")
    return limits.withColumn("pct_available_cr_limit", available_ratio)
