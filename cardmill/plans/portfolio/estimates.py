"""Approximate spend reports built on mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.codes import ALL_GROUP
from cardmill.functions.sql_text import named_columns
from cardmill.operators.columns import stamp_month
from cardmill.operators.filters import drop_missing
from cardmill.operators.trailing import trailing_window
from cardmill.plans.ledger.cleaning import read_purchases

AMOUNT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_amount_profile(
    spark: SparkSession, data_dir: str, accuracy: int = 1000, ledger: str | None = None
) -> DataFrame:
    """Profile purchase amounts by merchant group, per month and across all months (labelled 'all').

    Count, min, max and mean are exact. Quantiles have a relative rank error of at most about 1 / `accuracy`.
    """
    purchases_df = read_purchases(spark, data_dir, ledger)
    grouping_sets = [["merchant_group", "month"], ["merchant_group"]]
    amount = F.col("amount").cast("double")
    stats_df = purchases_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *named_columns(
            n_values="count(*)",
            min_value=F.min(amount),
            max_value=F.max(amount),
            mean_value="double(sum(amount)) / count(*)",
            quantiles=F.percentile_approx(
                amount, list(AMOUNT_QUANTILES.values()), accuracy
            ),
        )
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(AMOUNT_QUANTILES)
    }
    return stamp_month(stats_df.withColumns(quantile_cols).drop("quantiles")).fillna(
        {"date_of_data": ALL_GROUP}
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, sketch_bits: int = 15, ledger: str | None = None
) -> DataFrame:
    """Estimate distinct active customers per merchant group over trailing 1-, 3- and 6-month windows.

    Each group and month has one HyperLogLog sketch of 2 ** `sketch_bits` registers, with a standard error
    of 0.6% by default. The longer windows merge the monthly sketches instead of rescanning purchases.
    """
    purchases_df = drop_missing(read_purchases(spark, data_dir, ledger), "customer_id")
    monthly_df = purchases_df.groupBy("merchant_group", "month").agg(
        *named_columns(
            n_purchases="count(*)", buyers=F.hll_sketch_agg("customer_id", sketch_bits)
        )
    )
    estimate_cols = {}
    for window in ("m1", "m1_m3", "m1_m6"):
        merged_sketch = F.hll_union_agg("buyers").over(
            trailing_window("merchant_group", window)
        )
        estimate_cols[f"customers_{window}"] = F.hll_sketch_estimate(merged_sketch)
    return stamp_month(monthly_df.withColumns(estimate_cols).drop("buyers"))
