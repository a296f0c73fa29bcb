"""Clean raw card transactions and extract the purchases that count as spend."""

import threading
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardmill.functions.codes import merchant_group
from cardmill.functions.sql_text import named_columns
from cardmill.months import Months
from cardmill.operators.cards import DEFAULT_CARD_TYPE, card_types
from cardmill.operators.filters import drop_missing, filter_codes, filter_non_negative
from cardmill.operators.reversals import drop_cancelled_transactions
from cardmill.operators.skew import HotKeys
from cardmill.operators.validation import StageObserver, unwatched
from cardmill.sources.scans import scan_month

# Settled rows that match on these columns are duplicates of the same transaction.
DEDUP_KEY = (
    "customer_id",
    "card_no",
    "period_no",
    "ref_no",
    "sales_date",
    "sale_time",
    "amount",
    "delete_flag",
    "reverse_adj",
    "sub_prod_type",
    "merchant_code",
)


def settled_transactions(
    transactions: DataFrame, months: Months | None = None
) -> DataFrame:
    """The settled, validly dated rows, copies included: their `IDENTITY`, `month` and `is_online`."""
    settled_df = scan_month(
        filter_codes(transactions, send_status=1), "sales_date", months
    )
    return settled_df.selectExpr(
        *DEDUP_KEY, "month", "online_flag <=> 'Y' AS is_online"
    )


def online_transactions(
    transactions: DataFrame, months: Months | None = None
) -> DataFrame:
    """Return the settled online rows. Those that differ only in statement month count as duplicates."""
    return settled_transactions(
        filter_codes(transactions, online_flag="Y"), months
    ).drop("period_no")


class HotCards(NamedTuple):
    """Hot `card_no` keys and row counts for `settled_transactions` and `online_transactions`."""

    settled: HotKeys
    online: HotKeys


class HotCardCache:
    """Caches the `HotCards` of one transaction table, so jobs sharing an instance count the same months only once."""

    def __init__(self) -> None:
        self._found: dict[Months | None, HotCards] = {}
        self._lock = threading.Lock()

    def of(self, transactions: DataFrame, months: Months | None) -> HotCards:
        with self._lock:
            if months not in self._found:
                settled_df = settled_transactions(transactions, months)
                self._found[months] = HotCards(
                    *HotKeys.find_among(settled_df, ["card_no"], ["true", "is_online"])
                )
            return self._found[months]


def extract_purchases(
    settled_df: DataFrame,
    cards: DataFrame | None = None,
    watch: StageObserver = unwatched,
    hot_cards: HotKeys | None = None,
) -> DataFrame:
    """Remove duplicates, cancelled transactions and refunds from settled rows, and add `merchant_group`.

    If `cards` is provided, each purchase appears once for every `card_type` of its card.
    """
    if cards is None:
        uncancelled_df = drop_cancelled_transactions(
            settled_df, watch=watch, hot_cards=hot_cards
        )
    else:
        with_card_type_df = drop_cancelled_transactions(
            settled_df, card_types(cards), watch, hot_cards
        )
        uncancelled_df = with_card_type_df.fillna({"card_type": DEFAULT_CARD_TYPE})
    return filter_non_negative(uncancelled_df).withColumn(
        "merchant_group", merchant_group()
    )


def purchases(transactions: DataFrame, months: Months | None = None) -> DataFrame:
    """Extract the valid purchases from raw transactions."""
    return extract_purchases(settled_transactions(transactions, months))


def aggregate_monthly_spend(purchases_df: DataFrame) -> DataFrame:
    """Sum purchases into an exact `spend` per non-null customer and `month`. Months without purchases have no row."""
    return (
        drop_missing(purchases_df, "customer_id")
        .groupBy("customer_id", "month")
        .agg(*named_columns(spend="sum(amount)"))
    )
