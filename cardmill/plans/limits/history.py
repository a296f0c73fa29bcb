"""Build credit limit history from the change log and check purchases and snapshots against it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.dates import month_end, to_month_index
from cardmill.functions.numbers import safe_divide
from cardmill.functions.sql_text import named_columns
from cardmill.operators.columns import stamp_month
from cardmill.operators.filters import drop_missing
from cardmill.operators.limit_periods import build_limit_periods, with_limit_on_day
from cardmill.plans.ledger.cleaning import read_purchases
from cardmill.sources.scans import scan_period
from cardmill.sources.tables import read_table, read_tables
from cardmill.sources.versions import save_snapshot
from cardmill.workspace import resolve_target_path


def limit_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and save each card's limit validity periods (SCD Type 2) from the limit change log."""
    periods_df = build_limit_periods(read_table(spark, data_dir, "limit_changes"))
    return save_snapshot(
        periods_df, resolve_target_path(spark, target, "limit_history")
    )


def limit_at_purchase(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Compare purchases with the limit in effect on the purchase date, aggregated by card and month."""
    limit_changes_df = read_table(spark, data_dir, "limit_changes")
    purchases_df = drop_missing(read_purchases(spark, data_dir, ledger), "card_no")
    with_limit_df = with_limit_on_day(
        purchases_df.selectExpr("card_no", "sales_date AS day", "amount"),
        limit_changes_df,
    )
    return stamp_month(
        with_limit_df.groupBy("card_no", to_month_index("day").alias("month")).agg(
            *named_columns(
                n_purchases="count(*)",
                n_unknown_limit="count_if(limit_amount IS NULL)",
                n_over_limit="count_if(amount > limit_amount)",
                max_limit_share=F.max(
                    F.when(
                        F.col("limit_amount") > 0, safe_divide("amount", "limit_amount")
                    )
                ),
            )
        )
    )


def limit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card-months where the snapshot limit does not match the change log.

    The finding is 'differs' if the log has a different limit at month end, and 'unlogged_change' if the
    snapshots show a change but the log has no limit for the card yet.
    """
    snapshots_df, limit_changes_df = read_tables(
        spark, data_dir, "card_snapshots", "limit_changes"
    )
    month_end_df = (
        scan_period(drop_missing(snapshots_df, "card_no", "limit_cr"), "period_no")
        .groupBy("card_no", "month")
        .agg(*named_columns(snapshot_limit="max(limit_cr)", day=month_end()))
    )
    previous_limit = F.lag("snapshot_limit").over(
        Window.partitionBy("card_no").orderBy("day")
    )
    comparison_df = with_limit_on_day(month_end_df, limit_changes_df).withColumn(
        "previous_snapshot_limit", previous_limit
    )
    finding_sql = """
        CASE WHEN limit_amount != snapshot_limit THEN 'differs'
             WHEN limit_amount IS NULL AND previous_snapshot_limit != snapshot_limit THEN 'unlogged_change' END
    """
    findings_df = comparison_df.select(
        "card_no",
        "month",
        *named_columns(
            finding=finding_sql,
            snapshot_limit="snapshot_limit",
            logged_limit="limit_amount",
        ),
        "previous_snapshot_limit",
    )
    return stamp_month(drop_missing(findings_df, "finding"))
