"""Spending features: each customer's monthly purchase statistics."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.months import Months, MonthSpec
from cardmill.operators.spend_stats import compute_card_type_stats
from cardmill.operators.transactions import (
    HotCardCache,
    extract_purchases,
    settled_transactions,
)
from cardmill.operators.validation import StageObserver, unwatched
from cardmill.plans.features.publishing import FEATURE_KEY, FeatureJob


def spending_features(
    transactions: DataFrame,
    cards: DataFrame,
    months: Months | None,
    watch: StageObserver = unwatched,
    card_counts: HotCardCache | None = None,
) -> DataFrame:
    """Compute 177 features for each customer-month with a valid purchase."""
    settled_df = settled_transactions(transactions, months)
    hot_cards = (card_counts or HotCardCache()).of(transactions, months).settled
    purchases_df = watch(
        "purchases",
        extract_purchases(
            watch("settled transactions", settled_df), cards, watch, hot_cards
        ),
    )
    return compute_card_type_stats(purchases_df, FEATURE_KEY, hot_cards.n_rows)


SPENDING = FeatureJob(
    name="spending",
    sources=("card_transactions", "cards"),
    build=spending_features,
    months="202301-202409",
    control_column="sum_amt",
)


def spending_monthly(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = SPENDING.months,
    target: str | None = None,
) -> DataFrame:
    """Build the monthly spending features by merchant group, product and card type.

    Duplicates, cancelled purchases and refunds are removed first. Every segment gets the count, sum, maximum,
    minimum and mean of its amounts and its last purchase date, for all cards and for each card type.
    """
    return SPENDING.run(spark, data_dir, months, target)
