"""Detection of purchases that were cancelled by reversals.

A purchase and its reversals share a key. The group is cancelled when one of its rows is marked as a
reversal and its amounts sum to exactly zero, so a partial or unmarked refund does not cancel it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.sql_text import named_columns
from cardmill.operators.dedup import (
    deduplicate_transactions,
    deduplicate_transactions_by_sort,
)
from cardmill.operators.joins import broadcast_if_small, join_null_safe
from cardmill.operators.skew import (
    HotKeys,
    Transform,
    repartition_by_row_count,
    skew_aware_join,
)
from cardmill.operators.validation import StageObserver, unwatched
from cardmill.workspace import materialize

# The most selective column comes first, so most sort comparisons are resolved on it alone.
REVERSAL_KEY = ("ref_no", "customer_id", "card_no", "sales_date", "sale_time")
IS_REVERSAL = "reverse_adj <=> '3'"

_DISTINCT_TRANSACTIONS_LABEL = "distinct transactions"


def is_cancelled(over_clause: str = "") -> str:
    """Build the cancellation condition as a SQL aggregate, or as a window expression if `over_clause` is given."""
    return f"bool_or({IS_REVERSAL}) {over_clause} AND coalesce(sum(amount) {over_clause}, 0) = 0"


def find_reversal_candidates(transactions: DataFrame) -> DataFrame:
    """Return all rows of the groups that contain a marked reversal."""
    reversal_keys = transactions.filter(IS_REVERSAL).select(*REVERSAL_KEY).distinct()
    return skew_aware_join(transactions, reversal_keys, REVERSAL_KEY, "left_semi")


def find_zero_sum_groups(transactions: DataFrame) -> DataFrame:
    """Return the keys of cancelled groups, with `is_cancelled` set. Expects deduplicated transactions."""
    return (
        transactions.groupBy(*REVERSAL_KEY)
        .agg(*named_columns(is_cancelled=is_cancelled()))
        .filter("is_cancelled")
    )


def flag_cancelled(
    transactions: DataFrame,
    card_attributes: DataFrame | None = None,
    then: Transform = lambda df: df,
    watch: StageObserver = unwatched,
    hot_cards: HotKeys | None = None,
) -> DataFrame:
    """Deduplicate transactions and add an `is_cancelled` flag for each row's reversal group.

    Both steps share one shuffle by card, which is reused by the left join to `card_attributes` on `card_no` and by
    `then`, a follow-up transform that processes each card independently. Hot cards are salted by reversal key within
    the same shuffle. Only groups that are hot themselves, such as a row duplicated millions of times, are read
    separately and use partial aggregation. Pass `hot_cards` if already computed for these rows to save a scan.
    """
    hot_cards = hot_cards or HotKeys.find(transactions, ["card_no"])
    if hot_cards.is_hot is None:
        partitioned_df = repartition_by_row_count(
            transactions, ["card_no"], hot_cards.n_rows
        )
        flagged_df = watch(
            _DISTINCT_TRANSACTIONS_LABEL,
            _flag_cancelled_by_window(partitioned_df, REVERSAL_KEY),
        )
        return then(
            flagged_df
            if card_attributes is None
            else flagged_df.join(card_attributes, "card_no", "left")
        )

    hot_groups = HotKeys.find(transactions.filter(hot_cards.is_hot), REVERSAL_KEY)
    if hot_groups.is_hot is None:
        return then(
            _flag_cancelled_salted(transactions, card_attributes, hot_cards, watch)
        )
    in_hot_group = hot_cards.is_hot & hot_groups.is_hot
    hot_flagged_df = watch(
        _DISTINCT_TRANSACTIONS_LABEL,
        _flag_cancelled_by_join(transactions.filter(in_hot_group)),
    )
    if card_attributes is not None:
        hot_flagged_df = hot_flagged_df.join(
            hot_cards.part_of(card_attributes), "card_no", "left"
        )
    return then(
        _flag_cancelled_salted(
            transactions.filter(~in_hot_group), card_attributes, hot_cards, watch
        ).unionByName(hot_flagged_df)
    )


def drop_cancelled_transactions(
    transactions: DataFrame,
    card_attributes: DataFrame | None = None,
    watch: StageObserver = unwatched,
    hot_cards: HotKeys | None = None,
) -> DataFrame:
    """Deduplicate transactions and drop the cancelled ones. See `flag_cancelled`."""
    flagged_df = flag_cancelled(
        transactions, card_attributes, watch=watch, hot_cards=hot_cards
    )
    return flagged_df.filter("NOT is_cancelled").drop("is_cancelled")


def _flag_cancelled_by_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    return deduplicate_transactions_by_sort(df, keys).selectExpr(
        "*", f"{is_cancelled(over_clause)} AS is_cancelled"
    )


def _flag_cancelled_salted(
    df: DataFrame,
    card_attributes: DataFrame | None,
    hot_cards: HotKeys,
    watch: StageObserver,
) -> DataFrame:
    salted_df = df.withColumn("_part", F.pmod(F.hash(*REVERSAL_KEY), hot_cards.n_parts))
    partitioned_df = repartition_by_row_count(
        salted_df, ["card_no", "_part"], hot_cards.n_rows
    )
    flagged_df = watch(
        _DISTINCT_TRANSACTIONS_LABEL,
        _flag_cancelled_by_window(partitioned_df, [*REVERSAL_KEY, "_part"]),
    )
    if card_attributes is not None:
        replicated_attributes = card_attributes.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), hot_cards.n_parts - 1))
        )
        flagged_df = flagged_df.join(
            replicated_attributes, ["card_no", "_part"], "left"
        )
    return flagged_df.drop("_part")


def _flag_cancelled_by_join(df: DataFrame) -> DataFrame:
    deduplicated_df = materialize(deduplicate_transactions(df))
    cancelled_keys = broadcast_if_small(find_zero_sum_groups(deduplicated_df))
    return join_null_safe(deduplicated_df, cancelled_keys, REVERSAL_KEY, "left").fillna(
        {"is_cancelled": False}
    )
