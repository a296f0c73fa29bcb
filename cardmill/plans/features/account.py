"""Account features: each customer's monthly credit limits and limit changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.dates import text_date
from cardmill.months import Months, MonthSpec
from cardmill.operators.dedup import latest_per_key
from cardmill.operators.filters import filter_as_of
from cardmill.operators.joins import assemble_features
from cardmill.operators.limit_stats import (
    customer_limits,
    deduplicate_limit_changes,
    limit_change_stats,
)
from cardmill.operators.skew import apply_per_key
from cardmill.operators.validation import StageObserver, unwatched
from cardmill.plans.features.publishing import FEATURE_KEY, FeatureJob
from cardmill.sources.scans import scan_month, scan_period

LIMIT_DATES = ("last_incre_limit_date", "last_reduce_limit_date")


def account_holders(cards: DataFrame, months: Months) -> DataFrame:
    """For each month, return the customers with a card whose limit did not change after that month."""
    return filter_as_of(cards, LIMIT_DATES, months).select(*FEATURE_KEY).distinct()


def order_by_latest_increase() -> list[Column]:
    """Return the sort order for a customer's cards: latest limit increase first, with deterministic tie-breakers."""
    return [
        F.desc("last_incre_limit_date"),
        F.asc_nulls_last("card_no"),
        *map(F.desc_nulls_last, ["limit_cash", "limit_shop", "last_reduce_limit_date"]),
    ]


def get_last_increased_cards(cards: DataFrame, months: Months) -> DataFrame:
    """For each row of `account_holders`, return the limits and dates of the card with the latest limit increase."""

    def get_latest_per_month(df: DataFrame) -> DataFrame:
        return latest_per_key(
            filter_as_of(df, LIMIT_DATES, months),
            FEATURE_KEY,
            order_by_latest_increase(),
        )

    # Shuffle the cards before exploding them into one row per month.
    latest_df = apply_per_key(
        cards, ["customer_id"], get_latest_per_month, weight=len(months)
    )
    date_exprs = [text_date(column).alias(column) for column in LIMIT_DATES]
    return latest_df.select(*FEATURE_KEY, "limit_cash", "limit_shop", *date_exprs)


def account_features(
    cards: DataFrame,
    snapshots: DataFrame,
    log: DataFrame,
    months: Months,
    watch: StageObserver = unwatched,
) -> DataFrame:
    """Compute 13 features for each row of `account_holders`."""
    snapshots = watch("snapshots", scan_period(snapshots, "period_no", months))
    log = watch("logged limit changes", scan_month(log, "input_date", months))
    changes_df = watch("distinct limit changes", deduplicate_limit_changes(log))
    feature_dfs = [customer_limits(snapshots, cards), limit_change_stats(changes_df)]
    return assemble_features(
        get_last_increased_cards(watch("cards", cards), months),
        feature_dfs,
        FEATURE_KEY,
    )


ACCOUNT = FeatureJob(
    name="account",
    sources=("cards", "card_snapshots", "limit_changes"),
    build=account_features,
    months="202301-202312",
    control_column="limit_cr",
    population=account_holders,
)


def account_monthly(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = ACCOUNT.months,
    target: str | None = None,
) -> DataFrame:
    """Build the monthly account features: card limits, unused credit and the month's limit changes.

    The `cards` table has no history, so a card whose limit changed after a month is excluded from that month.
    """
    return ACCOUNT.run(spark, data_dir, months, target)
