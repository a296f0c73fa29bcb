"""Mappings for the issuer's card, merchant, payment-status and channel codes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.functions.numbers import ColumnOrName, as_column


class MerchantRule(NamedTuple):
    """Maps merchant category codes to a group by inclusive range (compared as strings) or exact match."""

    group: str
    ranges: Sequence[tuple[str, str]]
    codes: Sequence[str] = ()


# Merchant category codes by group. The first matching rule wins, so 4511 counts as transportation.
MERCHANT_RULES = (
    MerchantRule("restaurants", [("5811", "5814")], ["5499", "5921"]),
    MerchantRule("transportation", [("3300", "3499"), ("4000", "4799")]),
    MerchantRule(
        "leisure",
        [("3500", "3999"), ("5815", "5818"), ("5941", "5946")],
        ["5733", "7011", "7832"],
    ),
    MerchantRule(
        "wellness", [("8000", "8999")], ["5122", "5912", "7298", "7992", "7997"]
    ),
    MerchantRule("airline", [("3000", "3299")], ["4511"]),
    MerchantRule("fashion", [("5600", "5699")], ["5311"]),
)
OTHER_GROUP = "other"
# Label for a rolled-up dimension in a report.
ALL_GROUP = "all"

# Values that get their own feature columns, in column order.
MERCHANT_GROUPS = (
    "restaurants",
    "transportation",
    "leisure",
    "wellness",
    "fashion",
    "airline",
)
PRODUCT_TYPES = ("JP", "CD", "CH")
CARD_TYPES = ("CR", "YC")

# Payment status characters. A, B: paid in full, on time or late. M, X: revolving, on time or late.
# 1 to 9: months delinquent. 0: no bill.
DELINQUENT_STATES = "123456789"
PAYMENT_STATES = "AMBX" + DELINQUENT_STATES
NO_BILL_STATE = "0"
STATUS_FLAGS = {
    "is_on_time": "AM",
    "is_late": "BX",
    "is_delinquent": DELINQUENT_STATES,
    "is_transactor": "AB",
    "is_revolver": "MX",
}

# Single-letter code for each promotion channel.
CHANNELS = {"web": "W", "mobile": "M", "call": "C"}


def card_type(business_code: ColumnOrName = "business_code") -> Column:
    """Return 'YC' if the business code starts with an uppercase Z, otherwise 'CR' (including for null)."""
    return F.when(as_column(business_code).startswith("Z"), "YC").otherwise("CR")


def merchant_group(
    code: ColumnOrName = "merchant_code", rules: Sequence[MerchantRule] = MERCHANT_RULES
) -> Column:
    """Return the group of the first rule that matches the code, or 'other' if none does."""
    code = as_column(code)
    group = F.when(code.isNull(), OTHER_GROUP)
    for rule in rules:
        is_match = code.isin(*rule.codes)
        for low, high in rule.ranges:
            is_match |= code.between(low, high)
        group = group.when(is_match, rule.group)
    return group.otherwise(OTHER_GROUP)


def payment_status_flags(
    history: ColumnOrName = "pay_history_all",
) -> dict[str, Column]:
    """Return five 0/1 flags for the latest status in a payment history. All are 0 for an unknown status."""
    latest_status = F.substring(history, 1, 1)
    return {
        flag: _to_binary_flag(latest_status.isin(*states))
        for flag, states in STATUS_FLAGS.items()
    }


def channel_flags(channel: ColumnOrName = "channel") -> dict[str, Column]:
    """Return a 0/1 flag for each promotion channel, matching its code case-insensitively."""
    return {
        name: _to_binary_flag(as_column(channel).isin(code, code.lower()))
        for name, code in CHANNELS.items()
    }


def is_limit_increase(log_type: ColumnOrName = "log_type") -> Column:
    """Return whether the log type contains 'increase' (case-insensitive), or false for null."""
    return F.coalesce(as_column(log_type).rlike("(?i)increase"), F.lit(False))


def _to_binary_flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
