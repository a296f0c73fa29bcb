"""Compute spend net of the refunds that the reversal rule does not catch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from cardmill.functions.sql_text import named_columns
from cardmill.operators.columns import stamp_month
from cardmill.operators.filters import drop_missing
from cardmill.operators.reversals import flag_cancelled
from cardmill.operators.transactions import settled_transactions
from cardmill.sources.tables import read_table

PURCHASE_KEY = ("ref_no", "customer_id", "card_no")


def net_spend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly spend net of partial, unflagged and delayed refunds.

    A refund is attributed to the month of the latest purchase with the same card and reference number on or
    before the refund date. If there is none, the refund is unmatched and stays in its own month.
    """
    transactions_df = drop_missing(
        read_table(spark, data_dir, "card_transactions"), "customer_id"
    )
    daily_df = flag_cancelled(
        settled_transactions(transactions_df), then=_match_refunds_to_purchases
    )
    monthly_df = daily_df.groupBy(
        "customer_id", F.coalesce("purchase_month", "month").alias("month")
    ).agg(
        *named_columns(
            gross_amount=sum_money("bought"),
            matched_refunds=sum_money(
                F.expr("IF(purchase_month IS NOT NULL, refunded, NULL)")
            ),
            unmatched_refunds=sum_money(
                F.expr("IF(purchase_month IS NULL, refunded, NULL)")
            ),
        )
    )
    net_amount = F.expr("gross_amount - matched_refunds - unmatched_refunds").cast(
        MONEY_TOTAL_TYPE
    )
    return stamp_month(monthly_df.withColumn("net_amount", net_amount))


def _match_refunds_to_purchases(flagged: DataFrame) -> DataFrame:
    """Return daily `bought` and `refunded` totals per purchase key, with the matching `purchase_month`."""
    uncancelled_df = drop_missing(flagged.filter("NOT is_cancelled"), "amount")
    daily_df = uncancelled_df.groupBy(*PURCHASE_KEY, "sales_date", "month").agg(
        *named_columns(
            bought="sum(IF(amount >= 0, amount, NULL))",
            refunded="sum(IF(amount < 0, -amount, NULL))",
        )
    )
    running_window = Window.partitionBy(*PURCHASE_KEY).orderBy("sales_date")
    is_refundable = F.expr(
        "bought IS NOT NULL AND ref_no IS NOT NULL AND card_no IS NOT NULL"
    )
    return daily_df.withColumn(
        "purchase_month",
        F.max(F.when(is_refundable, F.col("month"))).over(running_window),
    )
