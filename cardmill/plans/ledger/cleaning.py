"""Build the cleaned purchase ledger and report on the rows that cleaning drops or retains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from cardmill.functions.sql_text import named_columns
from cardmill.months import Months, MonthSpec
from cardmill.operators.cards import card_types
from cardmill.operators.columns import stamp_month
from cardmill.operators.dedup import deduplicate_transactions
from cardmill.operators.reversals import IS_REVERSAL, flag_cancelled
from cardmill.operators.skew import apply_per_key
from cardmill.operators.transactions import DEDUP_KEY, purchases, settled_transactions
from cardmill.sources.partitioned import PartitionedTable
from cardmill.sources.scans import scan_month, scan_period
from cardmill.sources.sinks import write_monthly
from cardmill.sources.tables import read_table, read_tables
from cardmill.workspace import resolve_target_path


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write settled purchases, partitioned by sales month, excluding duplicates, cancellations and refunds.

    A partially refunded purchase keeps its full amount. Pass `target` as a report's `ledger` argument to reuse
    this output instead of cleaning the raw transactions again.
    """
    months = None if months is None else Months.of(months)
    purchases_df = purchases(read_table(spark, data_dir, "card_transactions"), months)
    ledger_df = stamp_month(
        purchases_df.select(*DEDUP_KEY, "merchant_group", "is_online", "month")
    )
    return write_monthly(
        ledger_df, resolve_target_path(spark, target, "ledger"), months
    ).drop("date_of_data")


def read_purchases(
    spark: SparkSession, data_dir: str, ledger: str | None, months: Months | None = None
) -> DataFrame:
    """Read the `clean_transactions` output at `ledger`, or clean the raw transactions if `ledger` is None."""
    if ledger is None:
        return purchases(read_table(spark, data_dir, "card_transactions"), months)
    return scan_period(
        PartitionedTable(spark, ledger).read(), "date_of_data", months
    ).drop("date_of_data")


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions remaining after each cleaning stage of the spending job, by month."""
    transactions_df, cards_df = read_tables(
        spark, data_dir, "card_transactions", "cards"
    )
    raw_counts = scan_month(transactions_df, "sales_date").groupBy("month")
    raw_counts = raw_counts.agg(
        *named_columns(n_raw="count(*)", n_settled="count_if(send_status = 1)")
    )

    # The spending job counts a transaction once for each type of its card.
    type_counts_df = (
        card_types(cards_df)
        .groupBy("card_no")
        .agg(*named_columns(n_types="count(*)"))
        .filter("n_types > 1")
    )
    flagged_df = flag_cancelled(
        settled_transactions(transactions_df), type_counts_df
    ).fillna({"n_types": 1})
    stage_aggs = {
        "n_distinct": "count(*)",
        "n_typed": "sum(n_types)",
        "n_uncancelled": "sum(IF(is_cancelled, 0, n_types))",
        "n_clean": "sum(IF(NOT is_cancelled AND amount >= 0, n_types, 0))",
    }
    stage_counts_df = (
        flagged_df.groupBy("month", "customer_id")
        .agg(*named_columns(**stage_aggs))
        .groupBy("month")
        .agg(
            *named_columns(
                **{stage: f"sum({stage})" for stage in stage_aggs},
                n_customers="count_if(n_clean > 0)",
            )
        )
    )
    return stamp_month(raw_counts.join(stage_counts_df, "month", "left").fillna(0))


def reversal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each transaction group with a flagged reversal, and the amount the spending features still include.

    A group is 'cancelled' if it nets to zero, 'unmatched' if it contains no purchase, and otherwise 'partial'.
    """

    def aggregate_reversal_groups(df: DataFrame) -> DataFrame:
        grouped = deduplicate_transactions(df).groupBy(
            "customer_id", "card_no", "ref_no", "sales_date", "sale_time"
        )
        aggregations = named_columns(
            n_rows="count(*)",
            n_flagged=f"count_if({IS_REVERSAL})",
            net_amount=sum_money("amount"),
            bought=sum_money(F.expr("IF(amount > 0, amount, NULL)")),
        )
        return grouped.agg(*aggregations).filter("n_flagged > 0")

    settled_df = settled_transactions(read_table(spark, data_dir, "card_transactions"))
    outcome_columns = named_columns(
        outcome="CASE WHEN net_amount = 0 THEN 'cancelled' WHEN bought = 0 THEN 'unmatched' ELSE 'partial' END",
        kept_amount=F.expr("IF(net_amount = 0, 0, bought)").cast(MONEY_TOTAL_TYPE),
    )
    return (
        apply_per_key(settled_df, ["card_no"], aggregate_reversal_groups)
        .select("*", *outcome_columns)
        .drop("bought")
    )
