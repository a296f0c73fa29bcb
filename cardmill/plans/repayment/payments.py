"""Payment timing and repayment ratio reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.dates import DUE_DAY
from cardmill.functions.numbers import MONEY_TOTAL_TYPE, sum_money, safe_divide
from cardmill.functions.sql_text import named_columns
from cardmill.operators.columns import stamp_month
from cardmill.operators.filters import drop_missing
from cardmill.operators.joins import assemble_features, union_by_name
from cardmill.operators.payment_stats import (
    CYCLE_KEY,
    sum_payments_per_cycle,
    compute_payment_boundary_dates,
)
from cardmill.operators.quantiles import stepped_quantile
from cardmill.operators.ranking import with_running_totals_by_window
from cardmill.operators.transactions import aggregate_monthly_spend
from cardmill.plans.features.payment import status_flags, add_days_from_due_date
from cardmill.plans.ledger.cleaning import read_purchases
from cardmill.sources.scans import scan_billing_window
from cardmill.sources.tables import read_table, read_tables


def payment_timing(
    spark: SparkSession, data_dir: str, due_day: int = DUE_DAY
) -> DataFrame:
    """Report how many days early or late customers pay each month, and count status rows with no matching payment."""
    status_df, payments_df = read_tables(spark, data_dir, "payment_status", "payments")
    flags_df = status_flags(status_df, None).filter("is_on_time = 1 OR is_late = 1")
    payers_df = flags_df.groupBy(
        *CYCLE_KEY, "is_on_time", "is_late", "is_transactor"
    ).agg(*named_columns(copies="count(*)"))
    payment_dates_df = compute_payment_boundary_dates(
        scan_billing_window(payments_df, due_day=due_day)
    )
    timing_df = add_days_from_due_date(
        assemble_features(payers_df, [payment_dates_df], CYCLE_KEY), due_day
    ).selectExpr(
        "month",
        "IF(is_on_time = 1, 'on_time', 'late') AS timing",
        "IF(is_transactor = 1, 'transactor', 'revolver') AS payer_type",
        "coalesce(no_day_bf_due, no_day_pass_due) AS value",
        "copies",
    )
    group_keys = ["month", "timing", "payer_type"]
    # A billing cycle has at most 31 days, which bounds the number of distinct values per group.
    histogram_df = timing_df.groupBy(*group_keys, "value").agg(
        *named_columns(n_rows="sum(copies)", n="sum(IF(value IS NULL, 0, copies))")
    )
    grouped = with_running_totals_by_window(
        histogram_df, group_keys, ["value"], ["n"]
    ).groupBy(*group_keys)
    return stamp_month(
        grouped.agg(
            *named_columns(
                n_rows="sum(n_rows)",
                n_without_payment="sum(n_rows - n)",
                mean_days="try_divide(sum(value * n), sum(n))",
                median_days=stepped_quantile(0.5),
                p90_days=stepped_quantile(0.9),
            )
        )
    )


def repayment_ratio(
    spark: SparkSession,
    data_dir: str,
    due_day: int = DUE_DAY,
    ledger: str | None = None,
) -> DataFrame:
    """Compare each billing cycle's payments with the previous month's spend, with a running balance per customer."""
    payments_df = read_table(spark, data_dir, "payments")
    billed_df = aggregate_monthly_spend(
        read_purchases(spark, data_dir, ledger)
    ).withColumn("month", F.col("month") + 1)
    paid_df = sum_payments_per_cycle(
        scan_billing_window(drop_missing(payments_df, "customer_id"), due_day=due_day)
    )
    cycles_df = (
        union_by_name([billed_df, paid_df])
        .repartition("customer_id")
        .groupBy(*CYCLE_KEY)
        .agg(
            *named_columns(
                billed_amount=sum_money("spend"), paid_amount=sum_money("paid_amount")
            )
        )
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("month")
    running_gap = (
        F.sum(F.col("billed_amount") - F.col("paid_amount"))
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
    )
    return stamp_month(
        cycles_df.withColumns(
            {
                "paid_ratio": safe_divide("paid_amount", "billed_amount"),
                "running_gap": running_gap,
            }
        )
    )
