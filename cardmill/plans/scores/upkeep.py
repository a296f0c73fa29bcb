"""Score table maintenance: upsert new scores and purge customers who withdrew consent."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.concurrency import run_concurrently
from cardmill.functions.sql_text import finite, named_columns
from cardmill.ml.curves import filter_finite_scores
from cardmill.operators.skew import skew_aware_join
from cardmill.sources.partitioned import PartitionedTable
from cardmill.sources.progress import ProgressLog
from cardmill.sources.scans import scan_period
from cardmill.sources.tables import read_table, read_tables
from cardmill.workspace import materialize, resolve_target_path

SCORE_KEY = ("customer_id", "date_of_data", "model_name")
PURGE_GROUP_KEY = ("model_name", "date_of_data")
SECOND_DELIVERY_START = datetime(2024, 7, 1, tzinfo=timezone.utc)


def current_scores(runs: DataFrame) -> DataFrame:
    """Return the latest finite score per key (the highest on a tie) and the timestamp of the first run.

    The output is valid input, and row order and duplicates do not affect it, so merges are idempotent.
    """
    first_run_col = (
        "first_scored_at" if "first_scored_at" in runs.columns else "scored_at"
    )
    scores_by_key = filter_finite_scores(runs).groupBy(*SCORE_KEY)
    scores_by_key = scores_by_key.agg(
        *named_columns(
            latest="max(struct(scored_at, score))", first_scored_at=F.min(first_run_col)
        )
    )
    return scores_by_key.select(
        *SCORE_KEY, "latest.score", "latest.scored_at", "first_scored_at"
    )


def merge_scores(batch_df: DataFrame, batch_name: str, target: str) -> PartitionedTable:
    """Upsert a batch of scoring runs into `<target>/current` and quarantine rows without a finite score.

    Only the month partitions in the batch are rewritten. Rejected rows overwrite the `batch_name` partition
    of `<target>/rejected`, so replaying a batch changes neither table.
    """
    spark = batch_df.sparkSession
    table = PartitionedTable(spark, f"{target}/current")
    valid_df = filter_finite_scores(batch_df).selectExpr(
        *SCORE_KEY, "score", "scored_at", "scored_at AS first_scored_at"
    )
    rejected_df = batch_df.filter(f"{finite('score')} IS NULL").withColumn(
        "delivery", F.lit(batch_name)
    )
    rejected_table = PartitionedTable(spark, f"{target}/rejected", "delivery")
    run_concurrently(
        spark,
        [
            lambda: table.merge(valid_df, current_scores),
            lambda: rejected_table.replace(rejected_df, [batch_name]),
        ],
    )
    return table


def score_table_upsert(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = SECOND_DELIVERY_START,
    target: str | None = None,
) -> DataFrame:
    """Build the current scores table by upserting `score_history` in two batches.

    The batch before `split_at` is replayed at the end to simulate a retry, which leaves the table unchanged.
    """
    history_df = read_table(spark, data_dir, "score_history")
    target = resolve_target_path(spark, target, "scores")
    is_earlier = F.col("scored_at") < split_at
    merge_scores(history_df.filter(is_earlier), "earlier", target)
    merge_scores(history_df.filter(~is_earlier), "later", target)
    return merge_scores(history_df.filter(is_earlier), "earlier", target).read()


def get_consenting_customers(attributes_df: DataFrame) -> DataFrame:
    """Return the customers with both marketing consents in their latest month."""
    by_customer = scan_period(attributes_df, "date_of_data").groupBy("customer_id")
    return by_customer.agg(
        *named_columns(consents="max_by(consent_a <=> 1 AND consent_b <=> 1, month)")
    ).filter("consents")


def purge_non_consenting_scores(
    table: PartitionedTable, attributes_df: DataFrame
) -> DataFrame:
    """Delete the scores of non-consenting customers and return removed and kept counts by model and month.

    Month partitions with nothing to delete are not rewritten.
    """
    table.recover()
    group_cols = list(PURGE_GROUP_KEY)
    consenting_df = materialize(get_consenting_customers(attributes_df))
    non_consenting_groups = skew_aware_join(
        table.read(), consenting_df, ["customer_id"], "left_anti"
    ).groupBy(*group_cols)
    removed_counts_df = materialize(
        non_consenting_groups.agg(
            *named_columns(
                rows_removed="count(*)", customers_removed="count(DISTINCT customer_id)"
            )
        )
    )
    if months := table.partitions_of(removed_counts_df):
        table.replace(
            skew_aware_join(
                table.read(months), consenting_df, ["customer_id"], "left_semi"
            ),
            months,
        )
    kept_counts_df = (
        table.read().groupBy(*group_cols).agg(*named_columns(rows_kept="count(*)"))
    )
    return removed_counts_df.join(kept_counts_df, group_cols, "full").fillna(0)


def consent_purge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete the stored scores of customers who no longer give both consents, and return the purge counts.

    The source is never modified. The first run copies `score_history` to `target`, and every run purges that copy.
    Every model and month in the source is listed, with zero counts if an earlier purge removed all its rows.
    """
    history_df, attributes_df = read_tables(
        spark, data_dir, "score_history", "customer_attributes"
    )
    target = resolve_target_path(spark, target, "scores")
    table = PartitionedTable(spark, target)
    progress = ProgressLog(spark, f"{target}/_progress")
    if "copy" not in progress.finished():
        with progress.working_on(["copy"]):
            table.replace(history_df)
    all_groups_df = history_df.select(*PURGE_GROUP_KEY).distinct()
    return (
        purge_non_consenting_scores(table, attributes_df)
        .join(all_groups_df, list(PURGE_GROUP_KEY), "full")
        .fillna(0)
    )
