"""Data quality metrics for the raw source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.dates import parse_month
from cardmill.functions.sql_text import named_columns
from cardmill.operators.joins import union_by_name
from cardmill.sources.scans import parse_date_column
from cardmill.sources.tables import read_table

# The date or month column that jobs use to filter each table.
PRIMARY_DATE_COLUMNS = {
    "card_transactions": "sales_date",
    "cards": "expire_date",
    "card_snapshots": "period_no",
    "payments": "payment_date",
    "payment_status": "period_no",
    "limit_changes": "input_date",
    "promo_responses": "sent_date",
}


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, invalid dates, null customer IDs and unknown customers and cards in each raw table.

    An ID is unknown if it is not in the `cards` table. A schema mismatch in any table fails the job.
    """
    tables = {name: read_table(spark, data_dir, name) for name in PRIMARY_DATE_COLUMNS}
    issue_counts_df = union_by_name(
        _count_row_issues(df, name) for name, df in tables.items()
    )
    referenced_ids_df = union_by_name(
        _extract_ids(df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    unknown_counts_df = (
        referenced_ids_df.groupBy("id", "is_card", "table_name")
        .count()
        .join(_extract_ids(tables["cards"]).distinct(), ["id", "is_card"], "left_anti")
        .groupBy("table_name")
        .agg(
            *named_columns(
                customers="sum(IF(is_card, 0, count))",
                cards="sum(IF(is_card, count, 0))",
            )
        )
    )
    has_card_column = F.col("table_name").isin(
        [name for name, df in tables.items() if "card_no" in df.columns]
    )
    return issue_counts_df.join(unknown_counts_df, "table_name", "left").select(
        *issue_counts_df.columns,
        *named_columns(
            n_unknown_customer="coalesce(customers, 0)",
            n_unknown_card=F.when(has_card_column, F.expr("coalesce(cards, 0)")),
        ),
    )


def _count_row_issues(df: DataFrame, table_name: str) -> DataFrame:
    date_col = PRIMARY_DATE_COLUMNS[table_name]
    parsed_date = (
        parse_month(date_col)
        if date_col == "period_no"
        else parse_date_column(df, date_col)
    )
    distinct_df = (
        df.groupBy(*df.columns)
        .agg(*named_columns(copies="count(*)"))
        .withColumn("parsed", parsed_date)
    )
    return distinct_df.agg(
        *named_columns(
            table_name=F.lit(table_name),
            n_rows="coalesce(sum(copies), 0)",
            n_repeats="coalesce(sum(copies - 1), 0)",
            n_bad_date="coalesce(sum(IF(parsed IS NULL, copies, 0)), 0)",
            n_no_customer="coalesce(sum(IF(customer_id IS NULL, copies, 0)), 0)",
        )
    )


def _extract_ids(df: DataFrame) -> DataFrame:
    """Unpivot customer IDs and card numbers into one row per non-null occurrence."""
    card_expr = "card_no" if "card_no" in df.columns else "NULL"
    ids_df = df.selectExpr(
        f"stack(2, false, customer_id, true, {card_expr}) AS (is_card, id)"
    )
    return ids_df.filter("id IS NOT NULL")
