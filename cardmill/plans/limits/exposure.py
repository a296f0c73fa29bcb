"""Run ad hoc SQL against the source tables, with a credit exposure report as the default query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardmill.sources.tables import query_source_tables

EXPOSURE_BY_BAND = """
WITH card_month AS (
    SELECT customer_id, card_no, period_no, max(limit_cr) AS granted, max(available_cr_limit) AS unused
    FROM card_snapshots
    WHERE period_no >= :first_month AND period_no <= :last_month
      AND length(period_no) = 6 AND period_no RLIKE '^[0-9]{4}(0[1-9]|1[0-2])'
    GROUP BY customer_id, card_no, period_no
),
expiry AS (
    SELECT customer_id, card_no, max(substr(expire_date, 1, 6)) AS last_valid_month
    FROM cards
    GROUP BY customer_id, card_no
),
credit AS (
    SELECT period_no, coalesce(max(granted), 0) AS granted, max(unused) AS unused
    FROM card_month JOIN expiry USING (customer_id, card_no)
    WHERE period_no <= last_valid_month
    GROUP BY customer_id, period_no
)
SELECT period_no AS date_of_data,
       CASE WHEN unused IS NULL THEN 'unknown'
            WHEN granted <= 0 THEN 'no_limit'
            WHEN unused < 0 THEN 'over_limit'
            WHEN unused * 2 < granted THEN 'high_use'
            ELSE 'low_use' END AS band,
       count(*) AS n_customers,
       CAST(sum(granted) AS DECIMAL(28, 2)) AS total_limit,
       CAST(sum(unused) AS DECIMAL(28, 2)) AS total_available
FROM credit
GROUP BY ALL
"""


def sql_credit_exposure(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "202301",
    last_month: str = "202412",
    statement: str = EXPOSURE_BY_BAND,
    tables: Sequence[str] = ("card_snapshots", "cards"),
) -> DataFrame:
    """Run `statement` against `tables`; by default, total limit and available credit by month and utilisation band.

    The month range is bound to the named parameters `:first_month` and `:last_month`.
    """
    query_params = {"first_month": first_month, "last_month": last_month}
    return query_source_tables(spark, data_dir, statement, query_params, tables)
