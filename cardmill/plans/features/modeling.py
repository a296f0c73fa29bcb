"""The model input table for training and scoring: customer attributes, label and trailing features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.concurrency import run_concurrently
from cardmill.functions.codes import STATUS_FLAGS
from cardmill.functions.dates import days_to_month_end, due_date, text_date
from cardmill.functions.measures import days_from_due_date
from cardmill.functions.sql_text import named_columns
from cardmill.months import Months, MonthSpec
from cardmill.operators.columns import cast_schema
from cardmill.operators.dedup import dedup_keep_max
from cardmill.operators.filters import drop_missing
from cardmill.operators.joins import union_by_name
from cardmill.operators.skew import repartition_by_row_count, apply_per_key
from cardmill.operators.spend_stats import compute_segment_stats
from cardmill.operators.trailing import (
    HISTORY_MONTHS,
    TrailingAggregate,
    add_trailing_features,
)
from cardmill.operators.transactions import online_transactions, extract_purchases
from cardmill.plans.features.account import ACCOUNT
from cardmill.plans.features.backfill import FEATURE_JOBS
from cardmill.plans.features.payment import PAYMENT, status_flags
from cardmill.plans.features.publishing import FEATURE_KEY
from cardmill.plans.features.spending import SPENDING
from cardmill.sources.scans import get_distinct_months, scan_billing_window, scan_period
from cardmill.sources.schemas import SCHEMAS
from cardmill.sources.sinks import write_monthly
from cardmill.sources.tables import read_table, read_tables
from cardmill.workspace import resolve_target_path

# The columns that the model inputs require from each monthly feature table.
MONTHLY_COLUMNS = {
    "spending": ("sum_amt", "count_spending", "min_amt_sub_prod_type_cd"),
    "payment": (
        "is_on_time",
        "is_revolver",
        "count_pmt",
        "max_pmt_amt",
        "sum_pmt_amt",
        "no_day_bf_due",
    ),
    "account": ("limit_cr", "days_from_increase"),
    "digital": ("sum_ol_amt_merchant_group_wellness",),
}

TRAILING_INPUTS = {
    "sum_amt_per_month": TrailingAggregate("sum", "sum_amt"),
    "sum_amt_per_month_m1_m3": TrailingAggregate("sum", "sum_amt", "m1_m3"),
    "sum_amt_per_month_m4_m6": TrailingAggregate("sum", "sum_amt", "m4_m6"),
    "max_amt_per_month_m4_m6": TrailingAggregate("max", "sum_amt", "m4_m6"),
    "count_spending_per_month_m1_m6": TrailingAggregate(
        "sum", "count_spending", "m1_m6"
    ),
    "min_amt_per_txn_sub_prod_type_cd": TrailingAggregate(
        "min", "min_amt_sub_prod_type_cd"
    ),
    "min_amt_per_txn_sub_prod_type_cd_m1_m3": TrailingAggregate(
        "min", "min_amt_sub_prod_type_cd", "m1_m3"
    ),
    "min_amt_per_txn_sub_prod_type_cd_m1_m6": TrailingAggregate(
        "min", "min_amt_sub_prod_type_cd", "m1_m6"
    ),
    "sum_ol_amt_per_month_merchant_group_wellness": TrailingAggregate(
        "sum", "sum_ol_amt_merchant_group_wellness"
    ),
    "count_on_time_pmt_m1_m6": TrailingAggregate("sum", "is_on_time", "m1_m6"),
    "count_revolver_pmt_m1_m6": TrailingAggregate("sum", "is_revolver", "m1_m6"),
    "count_pmt_m1_m3": TrailingAggregate("sum", "count_pmt", "m1_m3"),
    "max_pmt_amt_per_pmt_m1_m3": TrailingAggregate("max", "max_pmt_amt", "m1_m3"),
    "avg_pmt_amt_mthly_m1_m3": TrailingAggregate("avg", "sum_pmt_amt", "m1_m3"),
    "avg_no_day_bf_due": TrailingAggregate("avg", "no_day_bf_due"),
    "min_no_day_bf_due_m1_m3": TrailingAggregate("min", "no_day_bf_due", "m1_m3"),
    "limit_cr": TrailingAggregate("max", "limit_cr"),
    "avg_limit_cr_m1_m3": TrailingAggregate("avg", "limit_cr", "m1_m3"),
    "avg_limit_cr_m1_m6": TrailingAggregate("avg", "limit_cr", "m1_m6"),
    "min_limit_cr_m1_m3": TrailingAggregate("min", "limit_cr", "m1_m3"),
    "max_limit_cr_m4_m6": TrailingAggregate("max", "limit_cr", "m4_m6"),
    "days_from_last_sys_inc_limit_date": TrailingAggregate("min", "days_from_increase"),
    "days_from_last_sys_inc_limit_date_m4_m6": TrailingAggregate(
        "min", "days_from_increase", "m4_m6"
    ),
}


def modeling_table(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec | None = None,
    features: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the modelling table: each customer-month's attributes, consents, label and 25 numeric inputs.

    `months` defaults to every month in `customer_attributes`. Monthly values are read from the feature
    tables stored under `features` if it is given, and otherwise computed from the source tables.
    """
    attributes = read_table(spark, data_dir, "customer_attributes")
    months = get_attribute_months(attributes) if months is None else Months.of(months)
    months_with_lookback = months.widened(before=HISTORY_MONTHS)
    if features is None:
        feature_dfs = compute_feature_tables(spark, data_dir, months_with_lookback)
    else:
        feature_dfs = _read_stored_features(
            spark, data_dir, features, months_with_lookback
        )
    inputs_df = assemble_model_inputs(
        scan_period(attributes, "date_of_data", months), feature_dfs
    )
    return write_monthly(
        inputs_df, resolve_target_path(spark, target, "model_inputs"), months
    )


def get_attribute_months(attributes: DataFrame) -> Months:
    """Return the distinct valid months in `customer_attributes`."""
    return get_distinct_months(scan_period(attributes, "date_of_data"))


def assemble_model_inputs(
    attributes: DataFrame, features: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the trailing features to each attribute row.

    The job fails if a table has duplicate rows for a customer-month, which would double-count that month.
    """
    account_df = features["account"].withColumn(
        "days_from_increase", days_to_month_end("last_incre_limit_date")
    )
    tables = {
        name: df.select(
            *FEATURE_KEY,
            *(F.col(column).cast("double") for column in MONTHLY_COLUMNS[name]),
        )
        for name, df in {**features, "account": account_df}.items()
    }
    days_since_salary_update = days_to_month_end(text_date("last_salary_update"))
    tables["attributes"] = attributes.withColumn(
        "days_from_last_salary_update", days_since_salary_update
    )
    (n_keys,) = attributes.selectExpr(
        f"count(*) + {HISTORY_MONTHS} * approx_count_distinct(customer_id)"
    ).first()
    inputs_df = add_trailing_features(
        _full_join_monthly_tables(tables, n_keys), TRAILING_INPUTS
    )
    return cast_schema(drop_missing(inputs_df, "date_of_data"), SCHEMAS["model_inputs"])


def _full_join_monthly_tables(
    tables: Mapping[str, DataFrame], n_keys: int
) -> DataFrame:
    """Full outer join the monthly tables in one shuffle by customer. The trailing windows reuse this partitioning.

    `n_keys` is the estimated number of customer-months per table.
    """
    unioned_df = union_by_name(
        df.withColumn(f"in_{name}", F.lit(True)) for name, df in tables.items()
    )
    agg_exprs = {
        column: f"max({column})"
        for df in tables.values()
        for column in df.drop(*FEATURE_KEY).columns
    }
    max_rows_per_table = F.greatest(*(F.count(f"in_{name}") for name in tables))
    repartitioned_df = repartition_by_row_count(
        drop_missing(unioned_df, "customer_id"), ["customer_id"], n_keys * len(tables)
    )
    joined_df = repartitioned_df.groupBy(*FEATURE_KEY).agg(
        *named_columns(**agg_exprs, most_rows=max_rows_per_table)
    )
    error_message = F.concat(
        F.lit("A feature table repeats a month of customer "), F.col("customer_id")
    )
    return joined_df.filter(
        F.assert_true(F.col("most_rows") == 1, error_message).isNull()
    ).drop("most_rows")


def deduplicate_monthly_status(status: DataFrame) -> DataFrame:
    """Keep the status row with the greatest `pay_history_all` for each customer-month."""
    return dedup_keep_max(
        status, ["customer_id", "period_no"], "pay_history_all", nulls_win=False
    )


def compute_feature_tables(
    spark: SparkSession,
    data_dir: str,
    months: Months,
    tables: Sequence[str] = tuple(MONTHLY_COLUMNS),
) -> dict[str, DataFrame]:
    """Compute the monthly features that the model inputs require, directly from the source tables."""
    builders = {
        "spending": lambda: SPENDING.compute(spark, data_dir, months),
        "payment": lambda: _compute_payment_inputs(
            *read_tables(spark, data_dir, *PAYMENT.sources), months
        ),
        "account": lambda: ACCOUNT.compute(spark, data_dir, months),
        "digital": lambda: _compute_online_spend(
            read_table(spark, data_dir, "card_transactions"), months
        ),
    }
    return dict(
        zip(tables, run_concurrently(spark, map(builders.get, tables)), strict=True)
    )


def _compute_online_spend(transactions: DataFrame, months: Months) -> DataFrame:
    return compute_segment_stats(
        extract_purchases(online_transactions(transactions, months)),
        FEATURE_KEY,
        tag="_ol",
    )


def _compute_payment_inputs(
    status: DataFrame, payments: DataFrame, months: Months
) -> DataFrame:
    """Compute the payment inputs in a single aggregation, since none needs a median or the next billing cycle."""
    agg_exprs = named_columns(
        count_pmt="count(payment_amount)",
        max_pmt_amt="max(payment_amount)",
        sum_pmt_amt="coalesce(sum(payment_amount), 0)",
        last_paid="max(payment_date)",
    )
    cycle_payments_df = scan_billing_window(
        drop_missing(payments, "customer_id"), months
    )
    cycle_stats_df = apply_per_key(
        cycle_payments_df,
        FEATURE_KEY,
        lambda df: df.distinct().groupBy(*FEATURE_KEY).agg(*agg_exprs),
    )
    joined_df = status_flags(deduplicate_monthly_status(status), months).join(
        cycle_stats_df, list(FEATURE_KEY), "left"
    )
    return joined_df.withColumn(
        "no_day_bf_due", days_from_due_date("is_on_time", "last_paid", due_date())
    )


def _read_stored_features(
    spark: SparkSession, data_dir: str, features_dir: str, months: Months
) -> dict[str, DataFrame]:
    feature_dfs = {
        name: scan_period(job.read(spark, features_dir, months), "date_of_data")
        for name, job in FEATURE_JOBS.items()
    }
    # The payment table has one row per status row, so rows for the same customer-month can differ in their flags.
    join_keys = [*FEATURE_KEY, *STATUS_FLAGS]
    deduped_status_df = status_flags(
        deduplicate_monthly_status(read_table(spark, data_dir, "payment_status")),
        months,
    )
    distinct_payment_df = (
        feature_dfs["payment"]
        .select(*dict.fromkeys([*join_keys, *MONTHLY_COLUMNS["payment"]]))
        .distinct()
    )
    return feature_dfs | {
        "payment": distinct_payment_df.join(deduped_status_df, join_keys, "left_semi")
    }
