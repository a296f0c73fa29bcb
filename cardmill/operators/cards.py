"""Lookups against the card register.

The register grows with the portfolio, so nothing here forces a broadcast join. Spark chooses one based on
measured size, and rows with a skewed card key are joined without being shuffled.
"""

from pyspark.sql import DataFrame

from cardmill.functions.codes import card_type
from cardmill.functions.sql_text import named_columns
from cardmill.operators.filters import drop_missing
from cardmill.operators.skew import skew_aware_join

DEFAULT_CARD_TYPE = "CR"


def card_types(cards_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of `card_no` and `card_type`."""
    return (
        drop_missing(cards_df, "card_no")
        .select("card_no", card_type().alias("card_type"))
        .distinct()
    )


def join_card_type(df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Add `card_type`, defaulting to 'CR' for unmatched cards. Rows of a card with both types are duplicated."""
    return skew_aware_join(df, card_types(cards_df), ["card_no"], "left").fillna(
        {"card_type": DEFAULT_CARD_TYPE}
    )


def join_unexpired_cards(snapshots_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Keep the snapshots whose card is registered to that customer and unexpired in `period_no`."""
    join_keys = ["customer_id", "card_no"]
    grouped_cards = drop_missing(cards_df, *join_keys).groupBy(*join_keys)
    expiry_df = grouped_cards.agg(
        *named_columns(_last_month="max(substr(expire_date, 1, 6))")
    )
    matched_df = skew_aware_join(
        drop_missing(snapshots_df, *join_keys), expiry_df, join_keys, "inner"
    )
    return matched_df.filter("period_no <= _last_month").drop("_last_month")
