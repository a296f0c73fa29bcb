"""Intermediate steps that build the payment features from payments and status rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.dates import DUE_DAY, due_date, month_end, format_month
from cardmill.functions.sql_text import named_columns
from cardmill.months import Months, MonthSpec
from cardmill.operators.columns import conform_output, stamp_month
from cardmill.operators.payment_stats import (
    CYCLE_KEY,
    compute_payment_boundary_dates,
    compute_payment_stats,
)
from cardmill.operators.skew import skew_aware_join
from cardmill.operators.validation import check_row_preservation, count_stage_rows
from cardmill.plans.features.payment import (
    PAYMENT,
    status_flags,
    add_days_from_due_date,
)
from cardmill.sources.scans import scan_billing_window, scan_period
from cardmill.sources.tables import read_table
from cardmill.workspace import materialize

_STAT_COLUMNS = (
    "count_pmt",
    "sum_pmt_amt",
    "max_pmt_amt",
    "min_pmt_amt",
    "avg_pmt_amt",
    "md_pmt_amt",
)
_FIGURES_SQL = """
SELECT customer_id, strftime(cycle_start, '%Y%m') AS date_of_data, count(payment_amount) AS count_pmt{0},
       coalesce(sum(payment_amount), 0)::DOUBLE AS sum_pmt_amt{0}, max(payment_amount)::DOUBLE AS max_pmt_amt{0},
       min(payment_amount)::DOUBLE AS min_pmt_amt{0}, avg(payment_amount) AS avg_pmt_amt{0},
       median(payment_amount::DOUBLE) AS md_pmt_amt{0}
FROM {1} GROUP BY ALL
"""

PAYMENTS_ONCE_SQL = "SELECT DISTINCT * FROM payments"


def payments_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments, using all nine columns as the key."""
    return read_table(spark, data_dir, "payments").distinct()


PAYMENTS_IN_REACH_SQL = """
SELECT * EXCLUDE (paid_on, cycle_start) REPLACE (paid_on AS payment_date),
       strftime(cycle_start, '%Y%m') AS date_of_data
FROM ${distinct_payments} WHERE paid_on BETWEEN DATE '2022-12-11' AND DATE '2024-01-10'
"""


def payments_in_reach(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = PAYMENT.months,
    due_day: int = DUE_DAY,
) -> DataFrame:
    """Return the distinct payments needed for the given months' features: their billing cycles plus the next."""
    cycles = Months.of(months).widened(after=1)
    return stamp_month(
        scan_billing_window(payments_once(spark, data_dir), cycles, due_day)
    )


CYCLES_OF_DAYS_SQL = """
SELECT DISTINCT paid_on AS payment_date, strftime(cycle_start, '%Y%m') AS date_of_data FROM ${distinct_payments}
"""


def cycles_of_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct payment date to its billing cycle month."""
    return stamp_month(
        _read_dated_payments(spark, data_dir).select("payment_date", "month").distinct()
    )


BILLING_CALENDAR_SQL = """
SELECT DISTINCT date_of_data, strftime(month_start - 1, '%Y%m') AS previous_month,
       strftime(month_start + 31, '%Y%m') AS next_month, month_start + 9 AS due_date,
       last_day(month_start) AS month_end
FROM ${dated_status}
"""


def billing_calendar(
    spark: SparkSession, data_dir: str, due_day: int = DUE_DAY
) -> DataFrame:
    """Return each month in `payment_status` with its previous month, next month, due date and month end."""
    months_df = (
        scan_period(read_table(spark, data_dir, "payment_status"), "period_no")
        .select("month")
        .distinct()
    )
    return months_df.select(
        *named_columns(
            date_of_data=format_month(),
            previous_month=format_month(F.col("month") - 1),
            next_month=format_month(F.col("month") + 1),
            due_date=due_date(due_day=due_day),
            month_end=month_end(),
        )
    )


PAYMENT_STAGE_COUNTS_SQL = """
SELECT 'raw' AS stage, count(*) AS n_rows, 9 AS n_columns FROM payments
UNION ALL SELECT 'distinct', count(*), 9 FROM (SELECT DISTINCT * FROM payments)
UNION ALL SELECT 'validly dated', count(*), 10 FROM ${distinct_payments}
"""


def payment_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment rows and columns after each cleaning stage. The last stage adds the billing cycle column."""
    raw_df = read_table(spark, data_dir, "payments")
    return count_stage_rows(
        {
            "raw": raw_df,
            "distinct": raw_df.distinct(),
            "validly dated": scan_billing_window(raw_df.distinct()),
        }
    )


SINGLE_PAYMENT_FIGURES_SQL = _FIGURES_SQL.format("", "${distinct_payments}")


def single_payment_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, max, min, mean and median of payments per customer and billing cycle."""
    return _load_payment_stats(spark, data_dir, "")


TYPE_4_PAYMENT_FIGURES_SQL = _FIGURES_SQL.format(
    "_payment_type_4", "${distinct_payments} WHERE payment_type = '4'"
)


def type_4_payment_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of type 4 payments per customer and billing cycle."""
    return _load_payment_stats(spark, data_dir, "_payment_type_4")


DAILY_PAYMENT_FIGURES_SQL = _FIGURES_SQL.format(
    "_daily",
    """(SELECT customer_id, cycle_start, paid_on, coalesce(sum(payment_amount), 0) AS payment_amount
        FROM ${distinct_payments} GROUP BY ALL)""",
)


def daily_payment_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of daily payment totals per customer and billing cycle."""
    return _load_payment_stats(spark, data_dir, "_daily")


CYCLE_BOUNDARY_PAYMENTS_SQL = """
SELECT customer_id, strftime(cycle_start - to_months(back), '%Y%m') AS date_of_data,
       min(paid_on) FILTER (back = 1) AS next_first_pmt_date, max(paid_on) FILTER (back = 0) AS current_last_pmt_date
FROM ${distinct_payments}, unnest([0, 1]) steps(back) GROUP BY ALL
"""


def cycle_boundary_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last payment date in each billing cycle and first payment date in the next."""
    return stamp_month(
        compute_payment_boundary_dates(_read_dated_payments(spark, data_dir))
    )


FLAGGED_STATUS_SQL = (
    "SELECT customer_id, date_of_data, COLUMNS('^is_') FROM ${payment_features}"
)


def flagged_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five status flags for each payment status row."""
    return stamp_month(
        status_flags(read_table(spark, data_dir, "payment_status"), None)
    )


STATUS_WITH_DATES_SQL = "SELECT customer_id, date_of_data, COLUMNS('^is_|pmt_date$') FROM ${payment_features}"


def status_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join status rows to their boundary payment dates. Raise an error if the join adds or drops rows."""
    joined_df = materialize(_load_status_with_dates(spark, data_dir))
    check_row_preservation(
        flagged_status(spark, data_dir), joined_df, "status rows and payment dates"
    )
    return stamp_month(joined_df)


DAYS_EARLY_OR_LATE_SQL = "SELECT customer_id, date_of_data, no_day_pass_due, no_day_bf_due FROM ${payment_features}"


def days_early_or_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days paid before or after the due date for each status row, from the payment matching its status."""
    days_from_due_df = add_days_from_due_date(_load_status_with_dates(spark, data_dir))
    return stamp_month(
        days_from_due_df.select(*CYCLE_KEY, "no_day_pass_due", "no_day_bf_due")
    )


def _read_dated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_billing_window(read_table(spark, data_dir, "payments"))


def _load_payment_stats(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    stats_df = compute_payment_stats(_read_dated_payments(spark, data_dir)).select(
        *CYCLE_KEY, *(column + suffix for column in _STAT_COLUMNS)
    )
    return conform_output(stats_df.filter(F.isnotnull(f"count_pmt{suffix}")))


def _load_status_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    flags_df = status_flags(read_table(spark, data_dir, "payment_status"), None)
    return skew_aware_join(
        flags_df,
        compute_payment_boundary_dates(_read_dated_payments(spark, data_dir)),
        CYCLE_KEY,
        "left",
    )
