"""Intermediate steps that build the account features from cards, snapshots and the limit change log."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.functions.codes import is_limit_increase
from cardmill.functions.measures import available_credit_ratio
from cardmill.months import Months, MonthSpec
from cardmill.operators.cards import join_unexpired_cards
from cardmill.operators.columns import conform_output, sentinel_to_null, stamp_month
from cardmill.operators.dedup import dedup_keep_max, latest_per_key
from cardmill.operators.filters import drop_missing, filter_as_of
from cardmill.operators.joins import assemble_features
from cardmill.operators.limit_stats import (
    LIMIT_AMOUNT_COLUMNS,
    CHANGE_KEY,
    customer_limits,
    deduplicate_limit_changes,
    limit_change_stats,
)
from cardmill.operators.trailing import TrailingAggregate, add_trailing_features
from cardmill.plans.features.account import (
    ACCOUNT,
    LIMIT_DATES,
    order_by_latest_increase,
)
from cardmill.plans.features.publishing import FEATURE_KEY
from cardmill.sources.scans import scan_month, scan_period
from cardmill.sources.tables import read_table, read_tables

CARDS_WITHOUT_MARKERS_SQL = """
SELECT * REPLACE (nullif(last_incre_limit_date, '0') AS last_incre_limit_date,
                  nullif(last_reduce_limit_date, '0') AS last_reduce_limit_date)
FROM cards
"""


def cards_without_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the sentinel '0' (never changed) with null in the cards' limit change dates."""
    return sentinel_to_null(
        read_table(spark, data_dir, "cards"), dict.fromkeys(LIMIT_DATES, "0")
    )


CARDS_AT_MONTH_END_SQL = """
SELECT cards.*, strftime(month_start, '%Y%m') AS date_of_data
FROM cards, generate_series(DATE '2023-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) months(month_start)
WHERE last_incre_limit_date <= strftime(last_day(month_start), '%Y%m%d')
  AND last_reduce_limit_date <= strftime(last_day(month_start), '%Y%m%d')
"""


def cards_at_month_end(
    spark: SparkSession, data_dir: str, months: MonthSpec = ACCOUNT.months
) -> DataFrame:
    """For each month, return the cards whose limit change dates are on or before month end."""
    return stamp_month(
        filter_as_of(
            read_table(spark, data_dir, "cards"), LIMIT_DATES, Months.of(months)
        )
    )


LAST_RAISED_CARDS_SQL = """
SELECT * EXCLUDE (business_code, expire_date) FROM cards
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY last_incre_limit_date DESC NULLS LAST, card_no NULLS LAST, limit_cash DESC NULLS LAST,
             limit_shop DESC NULLS LAST, last_reduce_limit_date DESC NULLS LAST)
"""


def last_raised_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's card with the latest limit increase, along with its limits."""
    limits_df = read_table(spark, data_dir, "cards").drop(
        "business_code", "expire_date"
    )
    return latest_per_key(limits_df, ["customer_id"], order_by_latest_increase())


SNAPSHOTS_OF_MONTHS_SQL = "SELECT * FROM card_snapshots WHERE regexp_full_match(period_no, '2023(0[1-9]|1[0-2])')"


def snapshots_of_months(
    spark: SparkSession, data_dir: str, months: MonthSpec = ACCOUNT.months
) -> DataFrame:
    """Return the card snapshots for the given months."""
    return scan_period(
        read_table(spark, data_dir, "card_snapshots"), "period_no", Months.of(months)
    ).drop("month")


SNAPSHOTS_AS_FEATURES_SQL = """
SELECT customer_id, period_no AS date_of_data, card_no, available_cr_limit::DOUBLE AS available_cr_limit,
       limit_cr::DOUBLE AS limit_cr
FROM card_snapshots WHERE regexp_full_match(period_no, '[0-9]{4}(0[1-9]|1[0-2])')
"""


def snapshots_as_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform card-level snapshots to the feature table schema, for comparison with the account features."""
    return conform_output(
        scan_period(read_table(spark, data_dir, "card_snapshots"), "period_no").drop(
            "period_no"
        )
    )


UNEXPIRED_SNAPSHOTS_SQL = """
SELECT * FROM card_snapshots s
WHERE EXISTS (SELECT 1 FROM cards c
              WHERE c.customer_id = s.customer_id AND c.card_no = s.card_no AND left(expire_date, 6) >= period_no)
"""


def unexpired_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots whose card exists in `cards` and had not expired as of the snapshot month."""
    return join_unexpired_cards(
        *read_tables(spark, data_dir, "card_snapshots", "cards")
    )


SNAPSHOTS_WITH_LIMITS_SQL = (
    "SELECT * REPLACE (coalesce(limit_cr, 0) AS limit_cr) FROM card_snapshots"
)


def snapshots_with_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots with null credit limits filled with 0."""
    return read_table(spark, data_dir, "card_snapshots").fillna({"limit_cr": 0})


UNUSED_CREDIT_BY_CARD_SQL = f"""
SELECT *, CASE WHEN available_cr_limit IS NULL THEN NULL
               WHEN limit_cr = 0 THEN -1.1 * (available_cr_limit < 0)::INT
               ELSE least(greatest(available_cr_limit::DOUBLE / limit_cr, -1.1), 1) END AS pct_available_cr_limit
FROM ({SNAPSHOTS_WITH_LIMITS_SQL})
"""


def unused_credit_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the clipped ratio of available credit to credit limit to each snapshot."""
    available_ratio = available_credit_ratio("available_cr_limit", "limit_cr")
    return snapshots_with_limits(spark, data_dir).withColumn(
        "pct_available_cr_limit", available_ratio
    )


CREDIT_BY_CUSTOMER_SQL = "SELECT * FROM ${customer_limits}"


def credit_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum available credit and credit limit per customer and month, across unexpired cards."""
    return stamp_month(
        _load_customer_limits(spark, data_dir).drop("pct_available_cr_limit")
    )


TRAILING_LIMITS_SQL = """
WITH credit AS (SELECT *, try_strptime(date_of_data, '%Y%m') AS month_start FROM ${customer_limits})
SELECT customer_id, own.date_of_data,
       min(past.limit_cr) FILTER (datediff('month', past.month_start, own.month_start) BETWEEN 0 AND 2)
           AS min_limit_cr_m1_m3,
       max(past.limit_cr) FILTER (datediff('month', past.month_start, own.month_start) BETWEEN 3 AND 5)
           AS max_limit_cr_m4_m6
FROM credit own JOIN credit past USING (customer_id) GROUP BY ALL
"""


def trailing_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's minimum limit over the trailing three months and maximum over the prior three."""
    features = {
        "min_limit_cr_m1_m3": TrailingAggregate("min", "limit_cr", "m1_m3"),
        "max_limit_cr_m4_m6": TrailingAggregate("max", "limit_cr", "m4_m6"),
    }
    return stamp_month(
        add_trailing_features(_load_customer_limits(spark, data_dir), features).select(
            *FEATURE_KEY, *features
        )
    )


CHANGES_WITH_AMOUNTS_SQL = (
    "SELECT * FROM limit_changes WHERE limit_amount_from + limit_amount_to IS NOT NULL"
)


def changes_with_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the limit changes where both the old and new limits are non-null."""
    return drop_missing(
        read_table(spark, data_dir, "limit_changes"), *LIMIT_AMOUNT_COLUMNS
    )


INCREASE_ROWS_SQL = "SELECT * FROM limit_changes WHERE log_type ILIKE '%increase%'"


def increase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the limit changes whose `log_type` indicates an increase."""
    return read_table(spark, data_dir, "limit_changes").filter(is_limit_increase())


CHANGES_ONCE_SQL = """
SELECT * EXCLUDE remark1 FROM limit_changes
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, card_no, input_date, log_type
    ORDER BY limit_amount_to DESC NULLS FIRST, limit_amount_from DESC NULLS LAST)
"""


def changes_once(
    spark: SparkSession, data_dir: str, nulls_win: bool = True
) -> DataFrame:
    """Deduplicate limit changes, keeping the highest new limit per key. With `nulls_win`, nulls rank highest."""
    changes_df = read_table(spark, data_dir, "limit_changes").drop("remark1")
    return dedup_keep_max(
        changes_df, CHANGE_KEY, "limit_amount_to", ["limit_amount_from"], nulls_win
    )


CHANGE_DAY_COUNTS_SQL = "SELECT customer_id, date_of_data, count_inc, max_limit, count_chg FROM ${limit_change_stats}"


def change_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day counts for increases and other changes, and the highest increase, per customer and month."""
    return conform_output(
        _load_limit_change_stats(spark, data_dir).select(
            *FEATURE_KEY, "count_inc", "max_limit", "count_chg"
        )
    )


LAST_CHANGES_SQL = (
    "SELECT customer_id, date_of_data, COLUMNS('^last_') FROM ${limit_change_stats}"
)


def last_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest increase and the latest other limit change per customer and month."""
    return conform_output(
        _load_limit_change_stats(spark, data_dir).drop(
            "count_inc", "max_limit", "count_chg"
        )
    )


CREDIT_WITH_CHANGES_SQL = """
SELECT customer_id, date_of_data, available_cr_limit::DOUBLE AS available_cr_limit, limit_cr::DOUBLE AS limit_cr,
       changes.* EXCLUDE (customer_id, date_of_data)
FROM ${customer_limits} LEFT JOIN ${limit_change_stats} changes USING (customer_id, date_of_data)
"""


def credit_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each customer's monthly credit to their limit change statistics, which are null without changes."""
    credit_df = _load_customer_limits(spark, data_dir).drop("pct_available_cr_limit")
    return conform_output(
        assemble_features(
            credit_df, [_load_limit_change_stats(spark, data_dir)], FEATURE_KEY
        )
    )


def _load_customer_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots_df, cards_df = read_tables(spark, data_dir, "card_snapshots", "cards")
    return customer_limits(scan_period(snapshots_df, "period_no"), cards_df)


def _load_limit_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    changes_df = scan_month(read_table(spark, data_dir, "limit_changes"), "input_date")
    return limit_change_stats(deduplicate_limit_changes(changes_df))
