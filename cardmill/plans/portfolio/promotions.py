"""Last-touch attribution of purchases to promotion responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.codes import CHANNELS, OTHER_GROUP, channel_flags
from cardmill.functions.dates import to_timestamp_seconds, packed_time, text_time
from cardmill.functions.numbers import sum_money
from cardmill.functions.sql_text import named_columns
from cardmill.operators.columns import name_at_index, stamp_month
from cardmill.operators.filters import drop_missing
from cardmill.operators.joins import join_as_of, union_by_name
from cardmill.plans.ledger.cleaning import read_purchases
from cardmill.sources.scans import scan_month
from cardmill.sources.tables import read_table


def promo_attribution(
    spark: SparkSession,
    data_dir: str,
    window_hours: int = 168,
    ledger: str | None = None,
) -> DataFrame:
    """Attribute each online purchase to the customer's latest prior promotion response and report by channel.

    A customer's responses with the same timestamp form one touchpoint, with an attribution window of
    `window_hours`. The report has one row per touchpoint month and channel.
    """
    touchpoints_df = _deduplicate_touchpoints(
        read_table(spark, data_dir, "promo_responses")
    )
    online_purchases_df = drop_missing(
        read_purchases(spark, data_dir, ledger), "customer_id"
    ).filter("is_online")
    purchase_totals_df = (
        drop_missing(
            online_purchases_df.withColumn(
                "at", to_timestamp_seconds("sales_date", packed_time("sale_time"))
            ),
            "at",
        )
        .groupBy("customer_id", "at")
        .agg(*named_columns(n="count(*)", amount="sum(amount)"))
    )
    touchpoint_lookup_df = touchpoints_df.withColumn("touched_at", F.col("at"))
    attributed_df = join_as_of(
        purchase_totals_df,
        touchpoint_lookup_df,
        ["customer_id"],
        "at",
        within=window_hours * 3600,
    )
    conversions_df = (
        drop_missing(attributed_df, "touched_at")
        .groupBy("customer_id", "touched_at", "month", "channel")
        .agg(*named_columns(n="sum(n)", amount="sum(amount)"))
    )
    channel_name = name_at_index([*CHANNELS, OTHER_GROUP], "channel").alias(
        "channel_name"
    )
    grouped = union_by_name([touchpoints_df, conversions_df]).groupBy(
        "month", channel_name
    )
    return stamp_month(
        grouped.agg(
            *named_columns(
                n_touches="count(at)",
                n_converted="count(touched_at)",
                n_purchases="coalesce(sum(n), 0)",
                total_amount=sum_money("amount"),
            )
        )
    )


def _deduplicate_touchpoints(responses_df: DataFrame) -> DataFrame:
    """Return one row per customer and timestamp, keeping the lowest matching index into `CHANNELS`."""
    dated_df = scan_month(drop_missing(responses_df, "customer_id"), "sent_date")
    timestamped_df = drop_missing(
        dated_df.withColumn(
            "at", to_timestamp_seconds("sent_date", text_time("sent_time"))
        ),
        "at",
    )
    channel_indices = [
        F.when(flag == 1, index) for index, flag in enumerate(channel_flags().values())
    ]
    channel = F.min(F.coalesce(*channel_indices, F.lit(len(channel_indices))))
    return timestamped_df.groupBy("customer_id", "at", "month").agg(
        channel.alias("channel")
    )
