"""Intermediate steps of the pipeline from raw transactions to spending features."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.functions.codes import card_type, merchant_group
from cardmill.functions.dates import format_month, to_month_index, packed_date
from cardmill.functions.sql_text import named_columns
from cardmill.months import Months, MonthSpec
from cardmill.operators.cards import join_card_type
from cardmill.operators.columns import conform_output, select_by_name, stamp_month
from cardmill.operators.dedup import deduplicate_transactions
from cardmill.operators.filters import filter_codes, filter_non_negative
from cardmill.operators.reversals import (
    REVERSAL_KEY,
    drop_cancelled_transactions,
    find_reversal_candidates,
    find_zero_sum_groups,
)
from cardmill.operators.spend_stats import (
    CARD_TYPE_SEGMENTS,
    compute_segment_stats,
    compute_spend_stats,
)
from cardmill.operators.transactions import (
    DEDUP_KEY,
    purchases,
    extract_purchases,
    settled_transactions,
)
from cardmill.plans.features.publishing import FEATURE_KEY
from cardmill.plans.features.spending import SPENDING
from cardmill.sources.scans import scan_month
from cardmill.sources.tables import read_table

TRANSACTIONS_OF_MONTHS_SQL = """
SELECT * REPLACE (try_strptime(sales_date::VARCHAR, '%Y%m%d')::DATE AS sales_date),
       (sales_date // 100)::VARCHAR AS date_of_data
FROM card_transactions
WHERE sales_date // 100 BETWEEN 202301 AND 202409 AND try_strptime(sales_date::VARCHAR, '%Y%m%d') IS NOT NULL
"""


def transactions_of_months(
    spark: SparkSession, data_dir: str, months: MonthSpec = SPENDING.months
) -> DataFrame:
    """The validly dated transactions of the given sales months."""
    return stamp_month(
        scan_month(
            _read_raw_transactions(spark, data_dir), "sales_date", Months.of(months)
        )
    )


PARSED_SALES_DATES_SQL = """
SELECT sales_date, count(*) AS n_rows,
       CASE WHEN sales_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(sales_date::VARCHAR, '%Y%m%d')::DATE END AS sold_on,
       strftime(sold_on, '%Y%m') AS date_of_data
FROM card_transactions GROUP BY sales_date
"""


def parsed_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sales date with its row count and its parsed date and month (null if invalid)."""
    date_counts_df = (
        _read_raw_transactions(spark, data_dir)
        .groupBy("sales_date")
        .agg(*named_columns(n_rows="count(*)"))
    )
    parsed_df = date_counts_df.withColumn("sold_on", packed_date("sales_date"))
    return parsed_df.withColumn("date_of_data", format_month(to_month_index("sold_on")))


SETTLED_ONLINE_ROWS_SQL = (
    "SELECT * FROM card_transactions WHERE send_status = 1 AND online_flag = 'Y'"
)


def settled_online_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions that are settled and flagged as online."""
    return filter_codes(
        _read_raw_transactions(spark, data_dir), send_status=1, online_flag="Y"
    )


CHARGE_ROWS_SQL = "SELECT * FROM card_transactions WHERE amount >= 0"


def charge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions, excluding refunds and null amounts."""
    return filter_non_negative(_read_raw_transactions(spark, data_dir))


TRANSACTIONS_ONCE_SQL = """
SELECT * EXCLUDE (merchant_group, is_online, date_of_data, month_start) FROM ${distinct_transactions}
"""


def transactions_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated settled transactions."""
    return deduplicate_transactions(
        settled_transactions(_read_raw_transactions(spark, data_dir))
    ).select(*DEDUP_KEY)


TYPED_TRANSACTIONS_SQL = f"""
SELECT * REPLACE (coalesce(card_type, 'CR') AS card_type)
FROM ({TRANSACTIONS_ONCE_SQL}) LEFT JOIN ${{card_types}} USING (card_no)
"""


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct transaction and card type."""
    joined_df = join_card_type(
        settled_transactions(_read_raw_transactions(spark, data_dir)),
        read_table(spark, data_dir, "cards"),
    )
    return joined_df.select(*DEDUP_KEY, "card_type").distinct()


REVERSAL_GROUP_ROWS_SQL = f"""
SELECT * FROM ({TRANSACTIONS_ONCE_SQL})
QUALIFY bool_or(reverse_adj = '3') OVER (PARTITION BY customer_id, card_no, ref_no, sales_date, sale_time)
"""


def reversal_group_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transactions that share a key with a flagged reversal."""
    return (
        find_reversal_candidates(
            settled_transactions(_read_raw_transactions(spark, data_dir))
        )
        .select(*DEDUP_KEY)
        .distinct()
    )


CANCELLED_KEYS_SQL = f"""
SELECT ref_no, customer_id, card_no, sales_date, sale_time FROM ({REVERSAL_GROUP_ROWS_SQL})
GROUP BY ALL HAVING coalesce(sum(amount), 0) = 0
"""


def cancelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the reversal groups whose amounts sum to zero."""
    return find_zero_sum_groups(transactions_once(spark, data_dir)).select(
        *REVERSAL_KEY
    )


STANDING_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (merchant_group, is_online, date_of_data, month_start) FROM ${uncancelled_transactions}
"""


def standing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transactions that were not cancelled, including refunds."""
    return drop_cancelled_transactions(
        settled_transactions(_read_raw_transactions(spark, data_dir))
    ).select(*DEDUP_KEY)


TYPED_CARDS_SQL = "SELECT *, CASE WHEN business_code LIKE 'Z%' THEN 'YC' ELSE 'CR' END AS card_type FROM cards"


def typed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards table with `card_type` derived from the business code."""
    return read_table(spark, data_dir, "cards").withColumn("card_type", card_type())


MERCHANT_CODE_GROUPS_SQL = (
    "SELECT DISTINCT merchant_code, merchant_group FROM ${distinct_transactions}"
)


def merchant_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct merchant code in the settled transactions with its merchant group."""
    codes_df = (
        settled_transactions(_read_raw_transactions(spark, data_dir))
        .select("merchant_code")
        .distinct()
    )
    return codes_df.withColumn("merchant_group", merchant_group())


OVERALL_SPEND_SQL = """
SELECT customer_id, date_of_data, count_spending, sum_amt, max_amt, min_amt, avg_amt FROM ${spending_features}
"""


def overall_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, max, min and average of purchases per customer and month, across all segments."""
    return conform_output(
        compute_spend_stats(
            _load_purchases_with_card_type(spark, data_dir), FEATURE_KEY
        )
    )


SPEND_BY_CARD_TYPE_SQL = """
SELECT customer_id, date_of_data, COLUMNS('(spending|amt)_(cr|yc)$') FROM ${spending_features}
"""


def spend_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly spend statistics per customer for each card type."""
    return conform_output(
        compute_spend_stats(
            _load_purchases_with_card_type(spark, data_dir),
            FEATURE_KEY,
            CARD_TYPE_SEGMENTS,
        )
    )


SPEND_BY_SEGMENT_SQL = """
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_(cr|yc)$')) FROM ${spending_features}
"""


def spend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly spend statistics per customer, overall and for each merchant group and product."""
    return conform_output(
        compute_segment_stats(
            _load_purchases_with_card_type(spark, data_dir), FEATURE_KEY
        )
    )


LAST_PURCHASE_DATES_SQL = f"""
SELECT customer_id, max(COLUMNS('^last_date')) FROM ({SPEND_BY_SEGMENT_SQL}) GROUP BY customer_id
"""


def last_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest purchase date per merchant group and product, over the full history."""
    stats_df = compute_segment_stats(
        purchases(_read_raw_transactions(spark, data_dir)), ["customer_id"]
    )
    return stats_df.select(
        "customer_id", *select_by_name(stats_df.columns, contains="last_date")
    )


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def _load_purchases_with_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_purchases(
        settled_transactions(_read_raw_transactions(spark, data_dir)),
        read_table(spark, data_dir, "cards"),
    )
