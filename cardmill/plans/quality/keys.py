"""Checks for join keys that cause fan-out and hot keys that cause data skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.errors import DataCheckError
from cardmill.functions.sql_text import named_columns
from cardmill.operators.cards import card_types
from cardmill.operators.columns import stamp_month
from cardmill.operators.joins import broadcast_if_small, join_null_safe, union_by_name
from cardmill.operators.transactions import settled_transactions
from cardmill.operators.validation import find_fanout_keys
from cardmill.sources.tables import read_table, read_tables

# Approximate ratio of the heavy-hitter threshold to the row count of an average hash bucket.
_BUCKET_HEADROOM = 10


def join_fanout_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find join keys that cause fan-out in the card type and payment status lookups.

    These are cards listed under both types and customer-months with multiple status rows. If `strict` is
    set, raise `DataCheckError` when any are found.
    """
    transactions_df, cards_df, attributes_df, status_df = read_tables(
        spark,
        data_dir,
        "card_transactions",
        "cards",
        "customer_attributes",
        "payment_status",
    )
    monthly_status_df = status_df.withColumnRenamed("period_no", "date_of_data")
    checks = {
        "card_type": find_fanout_keys(
            transactions_df, card_types(cards_df), ["card_no"]
        ),
        "payment_status": find_fanout_keys(
            attributes_df, monthly_status_df, ["customer_id", "date_of_data"]
        ),
    }
    fanout_df = union_by_name(
        keys_df.withColumn("check_name", F.lit(name))
        for name, keys_df in checks.items()
    ).select(
        "check_name",
        "card_no",
        "customer_id",
        "date_of_data",
        "n_matches",
        "n_base_rows",
        "extra_rows",
    )
    if strict and (
        counts_by_check := dict(fanout_df.groupBy("check_name").count().collect())
    ):
        raise DataCheckError(
            f"Keys that would multiply rows, by check: {counts_by_check}"
        )
    return fanout_df


def heavy_hitters(spark: SparkSession, data_dir: str, one_in: int = 100) -> DataFrame:
    """Find customers and merchant codes that account for at least 1 / `one_in` of a month's settled transactions.

    The first pass counts rows per hash bucket. A heavy hitter's bucket always meets the threshold, so the second
    pass counts only keys in those buckets. Counts are exact, and the long tail of rare keys is never shuffled.
    """
    settled_df = settled_transactions(read_table(spark, data_dir, "card_transactions"))
    keys_df = settled_df.selectExpr(
        "month",
        "stack(2, true, customer_id, NULL, false, NULL, merchant_code)"
        " AS (is_customer, customer_id, merchant_code)",
    ).withColumn(
        "bucket",
        F.pmod(F.xxhash64("customer_id", "merchant_code"), one_in * _BUCKET_HEADROOM),
    )
    is_heavy = F.col("est_rows") * one_in >= F.col("month_rows")

    bucket_keys = ["month", "is_customer", "bucket"]
    buckets_df = keys_df.groupBy(*bucket_keys).agg(*named_columns(est_rows="count(*)"))
    buckets_df = buckets_df.selectExpr(
        "*", "sum(est_rows) OVER (PARTITION BY month, is_customer) AS month_rows"
    )
    heavy_buckets_df = broadcast_if_small(buckets_df.filter(is_heavy).drop("est_rows"))

    non_null_keys_df = keys_df.filter(
        "customer_id IS NOT NULL OR merchant_code IS NOT NULL"
    )
    candidates_df = join_null_safe(
        non_null_keys_df, heavy_buckets_df, bucket_keys, "inner"
    )
    key_counts_df = candidates_df.groupBy("month", "customer_id", "merchant_code").agg(
        *named_columns(est_rows="count(*)", month_rows="max(month_rows)")
    )
    return stamp_month(key_counts_df.filter(is_heavy))
