"""Restate stored monthly spending totals to include late-arriving transactions."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.numbers import sum_money
from cardmill.functions.sql_text import named_columns
from cardmill.operators.cards import card_types
from cardmill.operators.columns import stamp_month
from cardmill.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    outer_join_populations,
)
from cardmill.operators.transactions import extract_purchases, settled_transactions
from cardmill.sources.lookups import LookupSnapshot
from cardmill.sources.partitioned import PartitionedTable
from cardmill.sources.progress import ProgressLog
from cardmill.sources.scans import get_distinct_months
from cardmill.sources.tables import read_tables
from cardmill.workspace import materialize, resolve_target_path

CLOSED_AT = datetime(2024, 7, 1, tzinfo=timezone.utc)
TOTALS_KEY = ("customer_id", "date_of_data")


def spending_restatement(
    spark: SparkSession,
    data_dir: str,
    closed_at: datetime = CLOSED_AT,
    target: str | None = None,
) -> DataFrame:
    """Write the spending totals as of `closed_at`, merge late-arriving rows, and return the changes.

    Only months that had ended by `closed_at` are returned. The table itself ends up matching a full rebuild.
    The initial load runs once per target, so a rerun finds no changes and writes nothing.
    """
    transactions_df, cards_df = read_tables(
        spark, data_dir, "card_transactions", "cards"
    )
    table = PartitionedTable(
        spark, resolve_target_path(spark, target, "spending_totals")
    )
    progress = ProgressLog(spark, f"{table.folder.path}/_progress")
    initial_load_id = closed_at.isoformat()
    if initial_load_id not in progress.finished():
        with progress.working_on([initial_load_id]):
            initial_df = transactions_df.filter(F.col("loaded_at") < closed_at)
            table.replace(spending_totals(settled_transactions(initial_df), cards_df))
            _get_applied_cards_snapshot(table).remember(_get_dual_type_cards(cards_df))
    changes_df = merge_late_transactions(table, transactions_df, cards_df, closed_at)
    return changes_df.filter(F.col("date_of_data") < f"{closed_at:%Y%m}")


def spending_totals(settled_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Compute the purchase count and exact sum per customer and month, using the spending job's rules."""
    aggregations = named_columns(count_spending="count(*)", sum_amt=sum_money("amount"))
    return stamp_month(
        extract_purchases(settled_df, cards_df)
        .groupBy("customer_id", "month")
        .agg(*aggregations)
    )


def merge_late_transactions(
    table: PartitionedTable,
    transactions_df: DataFrame,
    cards_df: DataFrame,
    since: datetime,
) -> DataFrame:
    """Update the totals for transactions loaded at or after `since`, and return the changes.

    A late row may be a duplicate, or complete or invalidate a cancellation, so affected customer-months are
    recomputed from all their rows. The same applies to cards that gained or lost a second type in `cards_df`.
    If the table has no cards snapshot, all totals are recomputed. Only changed month partitions are rewritten.
    """
    table.recover()
    snapshot = _get_applied_cards_snapshot(table)
    dual_type_cards_df = _get_dual_type_cards(cards_df)
    if not snapshot.exists():
        changes_df = _recompute_totals(
            table, transactions_df, cards_df, transactions_df
        )
        snapshot.remember(dual_type_cards_df)
        return changes_df
    with snapshot.changing_to(dual_type_cards_df) as changed_cards_df:
        delta_df = transactions_df.filter(F.col("loaded_at") >= since)
        if not changed_cards_df.isEmpty():
            delta_df = delta_df.unionByName(
                transactions_df.join(
                    broadcast_if_small(changed_cards_df), "card_no", "left_semi"
                )
            )
        return _recompute_totals(table, transactions_df, cards_df, delta_df)


def _get_applied_cards_snapshot(table: PartitionedTable) -> LookupSnapshot:
    return LookupSnapshot(table.spark, f"{table.folder.path}/_lookups/cards", "card_no")


def _get_dual_type_cards(cards_df: DataFrame) -> DataFrame:
    """Return the cards whose purchases count twice. The totals depend on nothing else in the cards table."""
    return (
        card_types(cards_df)
        .groupBy("card_no")
        .count()
        .filter("count > 1")
        .select("card_no")
    )


def _recompute_totals(
    table: PartitionedTable,
    transactions_df: DataFrame,
    cards_df: DataFrame,
    delta_df: DataFrame,
) -> DataFrame:
    """Recompute and merge the totals of the customer-months affected by `delta_df`, and return the changes."""
    affected_keys_df = broadcast_if_small(
        settled_transactions(delta_df).select("customer_id", "month").distinct()
    )
    months = get_distinct_months(affected_keys_df)
    settled_df = join_null_safe(
        settled_transactions(transactions_df, months),
        affected_keys_df,
        affected_keys_df.columns,
        "left_semi",
    )
    existing_df = join_null_safe(
        table.read(months.labels),
        stamp_month(affected_keys_df),
        TOTALS_KEY,
        "left_semi",
    )
    changes_df = materialize(
        _diff_totals(existing_df, spending_totals(settled_df, cards_df))
    )
    upserts_df = changes_df.filter("change_type != 'delete'").select(
        *TOTALS_KEY, "new_count", "new_sum"
    )
    table.replace_keys(
        changes_df.select(*TOTALS_KEY), upserts_df.toDF(*existing_df.columns)
    )
    return changes_df


def _diff_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    joined_df = outer_join_populations(
        old_df.toDF(*TOTALS_KEY, "old_count", "old_sum"),
        new_df.toDF(*TOTALS_KEY, "new_count", "new_sum"),
        TOTALS_KEY,
    )
    change_type = (
        F.when(F.isnull("old_count"), "insert")
        .when(F.isnull("new_count"), "delete")
        .otherwise("update")
    )
    return joined_df.filter(
        "NOT (old_count <=> new_count AND old_sum <=> new_sum)"
    ).select(
        *TOTALS_KEY,
        change_type.alias("change_type"),
        "old_count",
        "old_sum",
        "new_count",
        "new_sum",
    )
