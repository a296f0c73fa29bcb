"""Pre/post analysis of spend around a customer's first limit increase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.numbers import MONEY_TOTAL_TYPE, sum_money, safe_divide
from cardmill.functions.sql_text import named_columns
from cardmill.months import Months, MonthSpec
from cardmill.operators.columns import stamp_month
from cardmill.operators.filters import drop_missing
from cardmill.operators.limit_stats import filter_limit_increases
from cardmill.operators.quantiles import interpolated_quantile
from cardmill.operators.ranking import with_running_totals
from cardmill.operators.transactions import aggregate_monthly_spend
from cardmill.plans.ledger.cleaning import read_purchases
from cardmill.sources.tables import read_table

# Spend is compared over this many calendar months on either side of the month of an increase.
SPAN_MONTHS = 3


def limit_increase_effect(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = "202303-202409",
    ledger: str | None = None,
) -> DataFrame:
    """Compare spend before and after a first limit increase against customers with no increase.

    Each month covers the customers with a purchase in the preceding three months. They are 'increased' if their
    first increase falls in that month, and 'comparison' if they have none by the end of the next three months.
    """
    months = Months.of(months)
    purchases_df = read_purchases(
        spark, data_dir, ledger, months.widened(SPAN_MONTHS, SPAN_MONTHS)
    )
    limit_changes_df = read_table(spark, data_dir, "limit_changes")
    first_increase_df = (
        filter_limit_increases(limit_changes_df)
        .groupBy("customer_id")
        .agg(*named_columns(raised_in="min(month)"))
    )
    customer_group_sql = f"""
        CASE WHEN raised_in = month THEN 'increased'
             WHEN raised_in IS NULL OR raised_in > month + {SPAN_MONTHS} THEN 'comparison' END
    """
    customers_df = _compute_pre_post_spend(purchases_df, months).join(
        first_increase_df, "customer_id", "left"
    )
    group_keys = ["month", "customer_group"]
    spend_changes_df = (
        drop_missing(
            customers_df.withColumn("customer_group", F.expr(customer_group_sql)),
            "customer_group",
        )
        .groupBy(*group_keys, *named_columns(value="after - before"))
        .agg(*named_columns(n="count(*)", before="sum(before)", after="sum(after)"))
    )
    grouped = with_running_totals(
        spend_changes_df, group_keys, ["value"], ["n"]
    ).groupBy(*group_keys)
    return stamp_month(
        grouped.agg(
            *named_columns(
                n_customers="sum(n)",
                mean_before=safe_divide(F.sum("before"), F.sum("n")),
                mean_after=safe_divide(F.sum("after"), F.sum("n")),
                median_change=f"double({interpolated_quantile(0.5)})",
            )
        )
    )


def _compute_pre_post_spend(purchases_df: DataFrame, months: Months) -> DataFrame:
    """Sum each customer's spend `before` and `after` each `month`, dropping rows with no pre-period purchases."""
    monthly_spend_df = aggregate_monthly_spend(purchases_df).repartition("customer_id")
    offsets = [offset for offset in range(-SPAN_MONTHS, SPAN_MONTHS + 1) if offset]
    exploded_df = monthly_spend_df.withColumn(
        "distance", F.explode(F.lit(offsets))
    ).withColumn("month", F.expr("month - distance"))
    aggregations = named_columns(
        before=F.expr("sum(IF(distance < 0, spend, NULL))").cast(MONEY_TOTAL_TYPE),
        after=sum_money(F.expr("IF(distance > 0, spend, NULL)")),
    )
    pre_post_df = (
        exploded_df.filter(F.col("month").isin(*months.indices))
        .groupBy("customer_id", "month")
        .agg(*aggregations)
    )
    return drop_missing(pre_post_df, "before")
