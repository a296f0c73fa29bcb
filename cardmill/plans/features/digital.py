"""Digital features: each customer's monthly online activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.codes import channel_flags
from cardmill.functions.measures import online_promo_share
from cardmill.months import Months, MonthSpec
from cardmill.operators.joins import outer_join_populations
from cardmill.operators.spend_stats import compute_segment_stats
from cardmill.operators.transactions import (
    HotCardCache,
    online_transactions,
    extract_purchases,
)
from cardmill.operators.validation import StageObserver, unwatched
from cardmill.plans.features.publishing import FEATURE_KEY, FeatureJob
from cardmill.sources.scans import scan_month


def channel_counts(responses: DataFrame) -> DataFrame:
    """Count promotion responses by channel for each customer-month, and add the online channels' share."""
    count_exprs = [
        F.sum(flag).alias(f"count_promo_{channel}")
        for channel, flag in channel_flags().items()
    ]
    online_share = online_promo_share(
        "count_promo_web", "count_promo_mobile", "count_promo_call"
    )
    return (
        responses.groupBy(*FEATURE_KEY)
        .agg(*count_exprs)
        .withColumn("pct_ol_promo", online_share)
    )


def digital_features(
    transactions: DataFrame,
    responses: DataFrame,
    months: Months | None,
    watch: StageObserver = unwatched,
    card_counts: HotCardCache | None = None,
) -> DataFrame:
    """Compute 63 features for each customer-month with an online purchase or a promotion response."""
    online_df = online_transactions(transactions, months)
    hot_cards = (card_counts or HotCardCache()).of(transactions, months).online
    purchases_df = extract_purchases(
        watch("online transactions", online_df), watch=watch, hot_cards=hot_cards
    )
    spend_df = compute_segment_stats(
        watch("online purchases", purchases_df),
        FEATURE_KEY,
        tag="_ol",
        n_rows=hot_cards.n_rows,
    )
    responses = watch("promotion responses", scan_month(responses, "sent_date", months))
    promo_counts_df = channel_counts(
        watch("distinct promotion responses", responses.distinct())
    )
    return outer_join_populations(spend_df, promo_counts_df, FEATURE_KEY)


DIGITAL = FeatureJob(
    name="digital",
    sources=("card_transactions", "promo_responses"),
    build=digital_features,
    months="202301-202409",
    control_column="sum_ol_amt",
)


def digital_monthly(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = DIGITAL.months,
    target: str | None = None,
) -> DataFrame:
    """Build the monthly digital features: online spend by segment and promotion responses by channel.

    Transactions are filtered to online rows before cleaning, so an offline reversal does not cancel an online purchase.
    """
    return DIGITAL.run(spark, data_dir, months, target)
