"""Payment statistics per billing cycle. The input comes from `scan_billing_window`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.numbers import to_cents, sum_money
from cardmill.functions.sql_text import named_columns
from cardmill.operators.joins import union_by_name
from cardmill.operators.ranking import (
    with_running_totals,
    with_running_totals_by_window,
)
from cardmill.operators.skew import apply_per_key
from cardmill.operators.validation import StageObserver, unwatched

CYCLE_KEY = ("customer_id", "month")
# Payment types that get their own feature columns.
PAYMENT_TYPES = ("4",)

_SINGLE, _DAILY, _FIRST_TYPE = range(3)


def compute_payment_stats(
    payments: DataFrame,
    payment_types: Sequence[str] = PAYMENT_TYPES,
    watch: StageObserver = unwatched,
) -> DataFrame:
    """Compute the count, sum, max, min, mean and exact median of distinct payments per customer and cycle.

    These six statistics form a feature block. There is one block for individual payments, one for daily totals
    and one for each of `payment_types`. A block with no payments is all null; if only the amounts are null, its
    count and sum are 0. Medians for hot keys are computed with a distributed sort.
    """
    suffixes = [
        "",
        "_daily",
        *(f"_payment_type_{payment_type}" for payment_type in payment_types),
    ]
    group_cols = [*CYCLE_KEY, "block"]

    def prepare_amounts(df: DataFrame) -> DataFrame:
        return _expand_amounts_by_block(
            watch("distinct payments", df.distinct()), payment_types
        )

    def summarize_regular_keys(df: DataFrame) -> DataFrame:
        counts_df = prepare_amounts(df).withColumn(
            "n", F.isnotnull("cents").cast("bigint")
        )
        return _summarize(
            with_running_totals_by_window(counts_df, group_cols, ["cents"], ["n"]),
            suffixes,
        )

    def summarize_hot_keys(df: DataFrame) -> DataFrame:
        counts_df = (
            prepare_amounts(df)
            .groupBy(*group_cols, "cents")
            .agg(*named_columns(n="count(cents)"))
        )
        return _summarize(
            with_running_totals(counts_df, group_cols, ["cents"], ["n"]), suffixes
        )

    return apply_per_key(
        payments,
        CYCLE_KEY,
        summarize_regular_keys,
        summarize_hot_keys,
        weight=len(suffixes),
    )


def compute_payment_boundary_dates(payments: DataFrame) -> DataFrame:
    """Return the next cycle's first payment date and the current cycle's last, per customer and cycle `month`."""
    stacked_df = payments.selectExpr(
        "customer_id",
        "stack(2, month, NULL, payment_date, month - 1, payment_date, NULL) AS (month, in_next, in_current)",
    )
    return stacked_df.groupBy(*CYCLE_KEY).agg(
        *named_columns(
            next_first_pmt_date="min(in_next)", current_last_pmt_date="max(in_current)"
        )
    )


def sum_payments_per_cycle(payments: DataFrame) -> DataFrame:
    """Sum distinct payments into an exact `paid_amount` per customer and cycle, omitting cycles with no payments."""

    def sum_distinct_payments(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*CYCLE_KEY)
            .agg(sum_money("payment_amount").alias("paid_amount"))
        )

    return apply_per_key(payments, CYCLE_KEY, sum_distinct_payments)


def _expand_amounts_by_block(
    payments: DataFrame, payment_types: Sequence[str]
) -> DataFrame:
    """Emit each amount, in `cents`, once for every feature block it belongs to."""
    payments = payments.withColumn("cents", to_cents("payment_amount"))
    type_blocks = [
        F.when(F.col("payment_type") == payment_type, block)
        for block, payment_type in enumerate(payment_types, _FIRST_TYPE)
    ]
    individual_df = payments.select(
        *CYCLE_KEY,
        "cents",
        F.explode(F.array(F.lit(_SINGLE), *type_blocks)).alias("block"),
    )
    daily_df = payments.groupBy(*CYCLE_KEY, "payment_date").agg(
        *named_columns(cents="coalesce(sum(cents), 0)", block=F.lit(_DAILY))
    )
    return union_by_name(
        [individual_df.filter("block IS NOT NULL"), daily_df.drop("payment_date")]
    )


def _summarize(ranked_df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    is_median_row = "n_through * 2 >= n_total AND (n_through - n) * 2 <= n_total"
    agg_exprs = {}
    for block, suffix in enumerate(suffixes):
        count = f"sum(IF(block = {block}, n, NULL))"
        total = f"sum(IF(block = {block}, coalesce(cents * n, 0), NULL)) / 100"
        agg_exprs |= {
            f"count_pmt{suffix}": count,
            f"sum_pmt_amt{suffix}": total,
            f"max_pmt_amt{suffix}": f"max(IF(block = {block}, cents, NULL)) / 100",
            f"min_pmt_amt{suffix}": f"min(IF(block = {block}, cents, NULL)) / 100",
            f"avg_pmt_amt{suffix}": f"try_divide({total}, {count})",
            f"md_pmt_amt{suffix}": f"avg(IF(block = {block} AND {is_median_row}, cents, NULL)) / 100",
        }
    return ranked_df.groupBy(*CYCLE_KEY).agg(*named_columns(**agg_exprs))
