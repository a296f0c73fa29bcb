"""Intermediate steps that build the digital features from promotion responses."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.functions.codes import channel_flags
from cardmill.functions.sql_text import named_columns
from cardmill.operators.columns import stamp_month
from cardmill.operators.joins import outer_join_populations
from cardmill.operators.transactions import online_transactions, extract_purchases
from cardmill.plans.features.digital import channel_counts
from cardmill.plans.features.publishing import FEATURE_KEY
from cardmill.sources.scans import scan_month
from cardmill.sources.sinks import write_monthly
from cardmill.sources.tables import read_table, query_source_tables
from cardmill.workspace import resolve_target_path

RESPONSES_BY_MONTH_SQL = """
SELECT * EXCLUDE (sent_on) REPLACE (sent_on AS sent_date), strftime(sent_on, '%Y%m') AS date_of_data
FROM ${dated_responses}
"""


def responses_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validly dated responses, each stamped with the feature month that it counts for."""
    return stamp_month(_read_dated_responses(spark, data_dir))


STORED_RESPONSES_SQL = RESPONSES_BY_MONTH_SQL


def stored_responses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the validly dated responses as a table by month, and return them as read back."""
    return write_monthly(
        responses_by_month(spark, data_dir),
        resolve_target_path(spark, target, "responses"),
    )


SHARED_KEYWORDS_SQL = """
SELECT keyword, count(DISTINCT customer_id) AS n_customers FROM promo_responses GROUP BY ALL HAVING n_customers > 1
"""


def shared_keywords(
    spark: SparkSession, data_dir: str, min_customers: int = 2
) -> DataFrame:
    """Return the promotion codes sent by at least `min_customers` distinct customers, to exclude typos."""
    query = """
        WITH senders AS (SELECT DISTINCT keyword, customer_id FROM promo_responses)
        SELECT keyword, count(customer_id) AS n_customers FROM senders
        GROUP BY keyword HAVING n_customers >= :min_customers
    """
    return query_source_tables(
        spark, data_dir, query, {"min_customers": min_customers}, ["promo_responses"]
    )


FLAGGED_RESPONSES_SQL = """
SELECT *, (upper(channel) IS NOT DISTINCT FROM 'W')::INT AS is_web,
       (upper(channel) IS NOT DISTINCT FROM 'M')::INT AS is_mobile,
       (upper(channel) IS NOT DISTINCT FROM 'C')::INT AS is_call
FROM promo_responses
"""


def flagged_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one indicator column per channel to the responses."""
    flags = {f"is_{channel}": flag for channel, flag in channel_flags().items()}
    return read_table(spark, data_dir, "promo_responses").withColumns(flags)


RESPONSES_BY_CHANNEL_SQL = "SELECT * EXCLUDE (pct_ol_promo) FROM ${channel_counts}"


def responses_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct responses per customer, month and channel."""
    return stamp_month(_load_channel_counts(spark, data_dir).drop("pct_ol_promo"))


ONLINE_RESPONSE_SHARES_SQL = (
    "SELECT customer_id, date_of_data, pct_ol_promo FROM ${channel_counts}"
)


def online_response_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of responses sent by web or mobile per customer and month."""
    return stamp_month(
        _load_channel_counts(spark, data_dir).select(*FEATURE_KEY, "pct_ol_promo")
    )


DIGITAL_POPULATION_SQL = "SELECT customer_id, date_of_data, count_ol_spending, pct_ol_promo FROM ${digital_features}"


def digital_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join online purchase counts and online response shares on customer and month."""
    online_purchases_df = extract_purchases(
        online_transactions(read_table(spark, data_dir, "card_transactions"))
    )
    buyers_df = online_purchases_df.groupBy(*FEATURE_KEY).agg(
        *named_columns(count_ol_spending="count(*)")
    )
    responders_df = _load_channel_counts(spark, data_dir).select(
        *FEATURE_KEY, "pct_ol_promo"
    )
    return stamp_month(outer_join_populations(buyers_df, responders_df, FEATURE_KEY))


def _read_dated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_month(read_table(spark, data_dir, "promo_responses"), "sent_date")


def _load_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_counts(_read_dated_responses(spark, data_dir).distinct())
