"""Exact spend reports by month and merchant group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.codes import ALL_GROUP
from cardmill.functions.measures import outlier_bounds
from cardmill.functions.numbers import clip, sum_money, safe_divide
from cardmill.functions.sql_text import named_columns
from cardmill.operators.cards import join_card_type
from cardmill.operators.columns import stamp_month
from cardmill.operators.filters import drop_missing
from cardmill.operators.quantiles import exact_quantiles
from cardmill.operators.skew import repartition_by_row_count
from cardmill.operators.transactions import extract_purchases, settled_transactions
from cardmill.plans.ledger.cleaning import read_purchases
from cardmill.sources.tables import read_table
from cardmill.workspace import materialize

CUBE_DIMENSIONS = ("date_of_data", "merchant_group", "card_type")


def portfolio_spend_cube(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report spend, online share and active customers by month, merchant group and card type, with subtotals.

    Rolled-up dimensions have the value 'all'. The cube is first built per customer within a single partition,
    so the exact distinct customer count reduces to a row count.
    """
    cards_df = read_table(spark, data_dir, "cards")
    if ledger is None:
        source_df = read_table(spark, data_dir, "card_transactions")
        purchases_df = extract_purchases(settled_transactions(source_df), cards_df)
    else:
        source_df = read_purchases(spark, data_dir, ledger)
        purchases_df = join_card_type(source_df, cards_df)
    totals_df = purchases_df.groupBy(
        "customer_id", "month", "merchant_group", "card_type"
    ).agg(
        *named_columns(
            n="count(*)", amount="sum(amount)", online="sum(IF(is_online, amount, 0))"
        )
    )
    totals_df = stamp_month(
        repartition_by_row_count(totals_df, ["customer_id"], source_df.count())
    )
    for dimension in CUBE_DIMENSIONS:
        totals_df = totals_df.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(ALL_GROUP)))
        )
    customer_cube_df = totals_df.groupBy("customer_id", *CUBE_DIMENSIONS).agg(
        *named_columns(n="sum(n)", amount="sum(amount)", online="sum(online)")
    )
    return customer_cube_df.groupBy(*CUBE_DIMENSIONS).agg(
        *named_columns(
            n_purchases="sum(n)",
            n_customers="count(customer_id)",
            total_amount=sum_money("amount"),
            online_share=safe_divide(F.sum("online"), F.sum("amount")),
        )
    )


def top_spenders(
    spark: SparkSession, data_dir: str, top: int = 10, ledger: str | None = None
) -> DataFrame:
    """Return the top customers by spend per month and merchant group, with their share of the group's spend."""
    group_keys = ["month", "merchant_group"]
    purchases_df = drop_missing(read_purchases(spark, data_dir, ledger), "customer_id")
    # The row with a null customer_id is the group total. It ranks first, so the top-N filter retains it.
    totals_df = purchases_df.groupingSets(
        [[*group_keys, "customer_id"], group_keys], *group_keys, "customer_id"
    ).agg(*named_columns(n_purchases="count(*)", total_amount=sum_money("amount")))
    group_window = Window.partitionBy(*group_keys)
    rank_window = group_window.orderBy(
        F.isnotnull("customer_id"), F.desc("total_amount"), "customer_id"
    )
    top_df = totals_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top + 1
    )
    shares_df = top_df.withColumn(
        "spend_share",
        safe_divide("total_amount", F.max("total_amount").over(group_window)),
    )
    return stamp_month(
        shares_df.filter("place > 1").selectExpr(
            *group_keys,
            "place - 1 AS spend_rank",
            "customer_id",
            "n_purchases",
            "total_amount",
            "spend_share"
        )
    )


def outlier_purchases(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report spend outside each merchant group's outlier bounds, by merchant group and month.

    The bounds are derived from exact quartiles over all months. They are compared as decimals, so an amount
    exactly on a bound is never flagged as an outlier.
    """
    purchases_df = read_purchases(spark, data_dir, ledger)
    amount_counts_df = materialize(
        purchases_df.groupBy("merchant_group", "month", "amount").agg(
            *named_columns(copies="count(*)")
        )
    )
    quartiles_df = exact_quantiles(
        amount_counts_df,
        ["merchant_group"],
        "amount",
        {"q1": 0.25, "q3": 0.75},
        weight="copies",
    )
    lower, upper = outlier_bounds(F.col("q1"), F.col("q3"))
    # Safe to broadcast: one row per merchant group, and there are only a few groups.
    bounds_df = F.broadcast(
        quartiles_df.select("merchant_group", *named_columns(low=lower, high=upper))
    )
    capped_amount = clip("amount", F.col("low"), F.col("high"))
    grouped = amount_counts_df.join(bounds_df, "merchant_group").groupBy(
        "merchant_group", "month"
    )
    return stamp_month(
        grouped.agg(
            *named_columns(
                lower_bound="double(max(low))",
                upper_bound="double(max(high))",
                n_purchases="sum(copies)",
                n_outliers="sum(IF(amount < low OR amount > high, copies, 0))",
                total_amount=sum_money(F.expr("amount * copies")),
                capped_amount=F.sum(capped_amount * F.col("copies")).cast("double"),
            )
        )
    )
