"""Conversion attribution across the promotion response and card transaction streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.dates import to_month_index
from cardmill.functions.numbers import MONEY_TOTAL_TYPE
from cardmill.functions.sql_text import named_columns
from cardmill.operators.filters import drop_missing
from cardmill.operators.joins import union_by_name
from cardmill.operators.transactions import online_transactions
from cardmill.sources.scans import scan_month
from cardmill.sources.streams import read_stream
from cardmill.streaming.ledger import Rollup, maintain_rollup
from cardmill.workspace import resolve_target_path

CONVERSION_WINDOW_DAYS = 7


def stream_promo_conversions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find promotion sign-ups followed by an online purchase within a week, regardless of arrival order.

    A customer's responses on one day form one sign-up. A purchase can convert several sign-ups, and reversals are ignored.
    """
    target = resolve_target_path(spark, target, "promo_conversions")
    responses_df, transactions_df = (
        drop_missing(read_stream(spark, data_dir, table_name, target), "customer_id")
        for table_name in ("promo_responses", "card_transactions")
    )
    sign_ups_df = scan_month(responses_df, "sent_date").select(
        "customer_id", "sent_date", "month"
    )
    # Replicate each purchase into every month whose sign-ups it could convert.
    attribution_months = F.sequence(
        to_month_index(F.date_sub("sales_date", CONVERSION_WINDOW_DAYS)), "month"
    )
    purchases_df = online_transactions(transactions_df.filter("amount > 0")).withColumn(
        "month", F.explode(attribution_months)
    )
    events = union_by_name([sign_ups_df, purchases_df]).withColumn(
        "day", F.coalesce("sent_date", "sales_date")
    )
    rollup = Rollup(
        "customer_id", "day", _aggregate_daily_events, _attribute_conversions
    )
    return maintain_rollup(events, target, rollup).drop("date_of_data")


def _aggregate_daily_events(events: DataFrame, key: Sequence[str]) -> DataFrame:
    return events.groupBy(*key).agg(
        *named_columns(
            sent_date="max(sent_date)",
            bought_on="max(sales_date)",
            n="count(amount)",
            amount="sum(amount)",
        )
    )


def _attribute_conversions(days: DataFrame) -> DataFrame:
    """Attribute purchases to sign-ups with a sliding window over days, which avoids a range join."""
    conversion_window = (
        Window.partitionBy("customer_id", "month")
        .orderBy(F.unix_date("day"))
        .rangeBetween(0, CONVERSION_WINDOW_DAYS)
    )
    attributed_df = days.select(
        "customer_id",
        "month",
        "sent_date",
        *named_columns(
            first_purchase_date=F.min("bought_on").over(conversion_window),
            n_purchases=F.sum("n").over(conversion_window),
            total_amount=F.sum("amount").over(conversion_window).cast(MONEY_TOTAL_TYPE),
        ),
    )
    return drop_missing(attributed_df, "sent_date", "first_purchase_date")
