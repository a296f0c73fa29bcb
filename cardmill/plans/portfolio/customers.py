"""Customer segmentation and cohort analysis based on purchase history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.codes import MERCHANT_GROUPS, OTHER_GROUP
from cardmill.functions.dates import format_month
from cardmill.functions.numbers import sum_money, safe_divide
from cardmill.functions.sql_text import named_columns
from cardmill.ml.clustering import assign_clusters
from cardmill.operators.filters import drop_missing
from cardmill.operators.quantiles import exact_quantiles
from cardmill.operators.transactions import aggregate_monthly_spend
from cardmill.plans.ledger.cleaning import read_purchases
from cardmill.workspace import materialize

# SQL expression behind each RFM score. Recency is negated so that higher is always better.
RFM_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "n_purchases",
    "m_score": "total_amount",
}
N_RFM_BINS = 5


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 12, 31),
    ledger: str | None = None,
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) scores from 1 to 5 and top merchant group.

    A score is the quintile given by the share of customers with a strictly worse value, so ties score equally.
    """
    purchases_df = drop_missing(
        read_purchases(spark, data_dir, ledger), "customer_id"
    ).filter(F.col("sales_date") <= as_of)
    group_sort_keys = [
        F.when(
            _sum_group_spend(group).isNotNull(),
            F.struct(*named_columns(order=-_sum_group_spend(group), name=F.lit(group))),
        )
        for group in MERCHANT_GROUPS
    ]
    agg_exprs = named_columns(
        recency_days=F.datediff(F.lit(as_of), F.max("sales_date")),
        n_purchases="count(*)",
        total_amount=sum_money("amount"),
        top_merchant_group=F.least(*group_sort_keys)["name"],
    )
    customers_df = materialize(purchases_df.groupBy("customer_id").agg(*agg_exprs))
    return customers_df.select(
        *customers_df.columns[:-1],
        *named_columns(**_build_rfm_scores(customers_df)),
        "top_merchant_group",
    )


def spend_retention(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report monthly retention and reactivation for customer cohorts defined by month of first purchase."""
    monthly_spend_df = aggregate_monthly_spend(read_purchases(spark, data_dir, ledger))
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    activity_df = monthly_spend_df.withColumns(
        {
            "cohort": F.min("month").over(customer_window),
            "pause": F.col("month") - F.lag("month").over(customer_window),
        }
    )
    cohort_stats_df = activity_df.groupBy(
        "cohort", *named_columns(months_since="month - cohort")
    ).agg(
        *named_columns(
            n_active="count(*)",
            n_returning="count_if(pause > 1)",
            total_amount=sum_money("spend"),
        )
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return cohort_stats_df.withColumn("cohort_size", cohort_size).select(
        format_month("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "n_active",
        "n_returning",
        safe_divide("n_active", "cohort_size").alias("retention"),
        "total_amount",
    )


def spend_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 5, ledger: str | None = None
) -> DataFrame:
    """Cluster customers with k-means on their share of spend in each merchant group."""
    purchases_df = drop_missing(
        read_purchases(spark, data_dir, ledger), "customer_id"
    ).filter("amount > 0")
    share_exprs = {
        f"share_{group}": F.coalesce(
            safe_divide(_sum_group_spend(group), F.sum("amount")), F.lit(0.0)
        )
        for group in (*MERCHANT_GROUPS, OTHER_GROUP)
    }
    customers_df = purchases_df.groupBy("customer_id").agg(
        *named_columns(**share_exprs)
    )
    return assign_clusters(customers_df, ["customer_id"], list(share_exprs), n_clusters)


def _sum_group_spend(group: str) -> Column:
    return F.sum(F.when(F.col("merchant_group") == group, F.col("amount")))


def _build_rfm_scores(customers_df: DataFrame) -> dict[str, Column]:
    """Build the RFM score expressions from collected quintile cutoffs, which avoids a join.

    A value exceeds the k-th cutoff if and only if at least k/5 of the customers have a lower value.
    """
    measures_df = customers_df.selectExpr(
        f"posexplode(array({', '.join(RFM_MEASURES.values())})) AS (place, x)"
    )
    probabilities = {f"cut_{k}": k / N_RFM_BINS for k in range(1, N_RFM_BINS)}
    quintiles = exact_quantiles(
        measures_df, ["place"], "x", probabilities, interpolate=False
    ).collect()
    cutoffs = {index: values for index, *values in quintiles}
    return {
        score_name: sum(
            (
                (F.expr(measure) > cutoff).cast("int")
                for cutoff in cutoffs.get(index, [])
            ),
            F.lit(1),
        )
        for index, (score_name, measure) in enumerate(RFM_MEASURES.items())
    }
