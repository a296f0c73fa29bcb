"""Payment features: how each customer paid their monthly bill."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.functions.codes import payment_status_flags
from cardmill.functions.dates import DUE_DAY, due_date
from cardmill.functions.measures import days_from_due_date
from cardmill.functions.sql_text import named_columns
from cardmill.months import Months, MonthSpec
from cardmill.operators.joins import assemble_features
from cardmill.operators.payment_stats import (
    compute_payment_boundary_dates,
    compute_payment_stats,
)
from cardmill.operators.skew import skew_aware_join
from cardmill.operators.validation import StageObserver, unwatched
from cardmill.plans.features.publishing import FEATURE_KEY, FeatureJob
from cardmill.sources.scans import scan_billing_window, scan_period


def status_flags(status: DataFrame, months: Months | None) -> DataFrame:
    """Derive the five payment flags for every status row, keeping duplicates."""
    return scan_period(status, "period_no", months).select(
        *FEATURE_KEY, *named_columns(**payment_status_flags())
    )


def add_days_from_due_date(df: DataFrame, due_day: int = DUE_DAY) -> DataFrame:
    """Add days past due for late payers and days before due for on-time payers, using flags and boundary dates."""
    due_date_expr = due_date("month", due_day)
    return df.withColumns(
        {
            "no_day_pass_due": days_from_due_date(
                "is_late", "next_first_pmt_date", due_date_expr
            ),
            "no_day_bf_due": days_from_due_date(
                "is_on_time", "current_last_pmt_date", due_date_expr
            ),
        }
    )


def payment_features(
    status: DataFrame,
    payments: DataFrame,
    months: Months,
    due_day: int = DUE_DAY,
    watch: StageObserver = unwatched,
) -> DataFrame:
    """Compute 27 features for each status row in the given months."""
    current_cycle_df = watch("payments", scan_billing_window(payments, months, due_day))
    current_and_next_cycle_df = scan_billing_window(
        payments, months.widened(after=1), due_day
    )
    stats_df = compute_payment_stats(current_cycle_df, watch=watch)
    dates_df = compute_payment_boundary_dates(current_and_next_cycle_df)
    cycle_features_df = assemble_features(dates_df, [stats_df], FEATURE_KEY).select(
        *stats_df.columns, *dates_df.drop(*FEATURE_KEY).columns
    )
    spine_df = watch("status rows", status_flags(status, months))
    return add_days_from_due_date(
        skew_aware_join(spine_df, cycle_features_df, FEATURE_KEY, "left"), due_day
    )


PAYMENT = FeatureJob(
    name="payment",
    sources=("payment_status", "payments"),
    build=payment_features,
    months="202301-202312",
    control_column="sum_pmt_amt",
    population=status_flags,
)


def payment_monthly(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = PAYMENT.months,
    due_day: int = DUE_DAY,
    target: str | None = None,
) -> DataFrame:
    """Build the monthly payment features: status flags, billing-cycle statistics and days early or late.

    `next_first_pmt_date` and `no_day_pass_due` use data from after month end, so exclude them from models to avoid leakage.
    """
    return PAYMENT.run(spark, data_dir, months, target, due_day=due_day)
