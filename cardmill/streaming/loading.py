"""Validate raw card transactions and ingest them into the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.concurrency import run_concurrently
from cardmill.functions.dates import packed_date, packed_time, parse_month, utc_month_of
from cardmill.functions.numbers import MONEY_TOTAL_TYPE
from cardmill.functions.sql_text import named_columns
from cardmill.operators.columns import stamp_month
from cardmill.operators.joins import union_by_name
from cardmill.sources.partitioned import BatchTable
from cardmill.sources.scans import scan_month
from cardmill.sources.streams import read_stream
from cardmill.streaming.ledger import process_available_batches
from cardmill.workspace import resolve_target_path

ACCEPTED = "accepted"


def classify_transaction() -> Column:
    """Return the first rejection reason that applies to a raw transaction, or 'accepted' if it is valid."""
    return (
        F.when(packed_date("sales_date").isNull(), "bad_date")
        .when(packed_time("sale_time").isNull(), "bad_time")
        .when(parse_month("period_no").isNull(), "bad_period")
        .when(F.isnull("customer_id"), "no_customer")
        .when(F.isnull("amount"), "no_amount")
        .otherwise(ACCEPTED)
    )


def load_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate new transaction files, write valid rows partitioned by sales month, and quarantine the rest.

    Each file is loaded once, so reruns are idempotent. Returns row counts and total amounts for
    `<target>/accepted` and `<target>/quarantine`, by load month and outcome.
    """
    target = resolve_target_path(spark, target, "transactions")
    accepted_table = BatchTable(spark, f"{target}/accepted")
    quarantine_table = BatchTable(spark, f"{target}/quarantine", "outcome")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        classified_df = batch.withColumn("outcome", classify_transaction())
        is_valid = F.col("outcome") == ACCEPTED
        valid_df = stamp_month(
            scan_month(classified_df.filter(is_valid).drop("outcome"), "sales_date")
        )
        # Skip repartitioning: rows are in arrival order, so most rows in a file share a sales month.
        writes = [
            lambda: accepted_table.add(valid_df, batch_id, regroup=False),
            lambda: quarantine_table.add(classified_df.filter(~is_valid), batch_id),
        ]
        run_concurrently(spark, writes)

    process_available_batches(
        read_stream(spark, data_dir, "card_transactions", target), target, process_batch
    )
    output_dfs = [
        accepted_table.read().withColumn("outcome", F.lit(ACCEPTED)),
        quarantine_table.read(),
    ]
    loaded_df = union_by_name(
        df.select(utc_month_of("loaded_at").alias("month"), "outcome", "amount")
        for df in output_dfs
    )
    agg_exprs = named_columns(
        n_rows="count(*)", total_amount=F.sum("amount").cast(MONEY_TOTAL_TYPE)
    )
    return stamp_month(
        loaded_df.groupBy("month", "outcome").agg(*agg_exprs), "load_month"
    )
