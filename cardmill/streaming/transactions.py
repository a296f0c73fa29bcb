"""Streaming jobs over card transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.concurrency import run_concurrently
from cardmill.functions.dates import format_month, packed_date, utc_month_of
from cardmill.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from cardmill.functions.sql_text import named_columns
from cardmill.operators.filters import drop_missing
from cardmill.operators.reversals import IS_REVERSAL, REVERSAL_KEY, is_cancelled
from cardmill.operators.transactions import settled_transactions
from cardmill.sources.lookups import LookupSnapshot
from cardmill.sources.partitioned import BatchTable
from cardmill.sources.streams import read_stream
from cardmill.sources.tables import read_table
from cardmill.streaming.ledger import (
    Rollup,
    append_new_rows,
    process_available_batches,
    maintain_rollup,
    rebuild_owner_rollups,
    add_month_label,
)
from cardmill.workspace import materialize, resolve_target_path


def stream_transaction_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate settled transactions into the ledger, however late they arrive, and return its daily totals.

    Rows without a valid sales date are quarantined in `<target>/undated`.
    """
    target = resolve_target_path(spark, target, "transaction_ledger")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        dated_df = add_month_label(_select_settled_transactions(batch))
        undated_df = batch.filter(packed_date("sales_date").isNull())
        undated_df = undated_df.withColumn(
            "load_month", format_month(utc_month_of("loaded_at"))
        )
        writes = [
            lambda: append_new_rows(
                BatchTable(session, f"{target}/ledger"),
                dated_df,
                batch_id,
                "sales_date",
            ),
            lambda: BatchTable(session, f"{target}/undated", "load_month").add(
                undated_df, batch_id
            ),
        ]
        run_concurrently(session, writes)

    process_available_batches(
        read_stream(spark, data_dir, "card_transactions", target), target, process_batch
    )
    grouped_by_day = BatchTable(spark, f"{target}/ledger").read().groupBy("sales_date")
    return grouped_by_day.agg(
        *named_columns(
            n_transactions="count(*)",
            n_reversals=f"count_if({IS_REVERSAL})",
            net_amount=sum_money("amount"),
        )
    )


def stream_spending_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each customer's monthly spend, retracting a purchase when its reversal arrives."""
    target = resolve_target_path(spark, target, "spending_totals")
    stream_df = _select_settled_transactions(
        read_stream(spark, data_dir, "card_transactions", target)
    )
    return maintain_rollup(
        stream_df,
        target,
        Rollup(
            "customer_id",
            "sales_date",
            _aggregate_daily_spend,
            _aggregate_monthly_spend,
        ),
    )


def stream_limit_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flag the first day in each month on which a card's running total, net of refunds, exceeds its limit.

    The limit is the card's highest shopping limit in the `cards` table at call time. A late refund or a
    limit change can add, move or retract an alert, so the table always matches a full recomputation.
    """
    target = resolve_target_path(spark, target, "limit_alerts")
    stream_df = read_stream(spark, data_dir, "card_transactions", target)
    cards_df = read_table(spark, data_dir, "cards").filter("limit_shop > 0")
    limits_df = materialize(
        cards_df.groupBy("card_no").agg(*named_columns(limit_shop="max(limit_shop)"))
    )
    rollup = Rollup(
        "card_no",
        "sales_date",
        _aggregate_daily_net_spend,
        lambda days: _find_first_over_limit_days(days, limits_df),
    )
    with LookupSnapshot(spark, f"{target}/limits", "card_no").changing_to(
        limits_df
    ) as changed_cards_df:
        rebuild_owner_rollups(changed_cards_df, target, rollup)
    return maintain_rollup(
        _select_settled_transactions(drop_missing(stream_df, "card_no", "amount")),
        target,
        rollup,
    )


def _aggregate_daily_spend(transactions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Total daily spend. Reversal groups are aggregated before the cancellation check, so no task holds a whole group."""
    spend_df = transactions.withColumn("spent", F.expr("IF(amount >= 0, amount, NULL)"))
    reversal_groups = spend_df.groupBy(*dict.fromkeys([*REVERSAL_KEY, *key]))
    agg_exprs = {
        "n": "count(spent)",
        "total": "sum(spent)",
        "top": "max(spent)",
        "low": "min(spent)",
    }
    uncancelled_totals_df = reversal_groups.agg(
        *named_columns(
            **{
                name: f"IF({is_cancelled()}, NULL, {expr})"
                for name, expr in agg_exprs.items()
            }
        )
    )
    grouped_by_day = uncancelled_totals_df.groupBy(*key)
    return grouped_by_day.agg(
        *named_columns(n="sum(n)", total="sum(total)", top="max(top)", low="min(low)")
    )


def _aggregate_monthly_spend(days: DataFrame) -> DataFrame:
    grouped_by_month = days.filter("n > 0").groupBy("customer_id", "month")
    return grouped_by_month.agg(
        *named_columns(
            count_spending="sum(n)",
            sum_amt="double(sum(total))",
            max_amt="double(max(top))",
            min_amt="double(min(low))",
            avg_amt="double(sum(total)) / sum(n)",
        )
    )


def _aggregate_daily_net_spend(
    transactions: DataFrame, key: Sequence[str]
) -> DataFrame:
    return transactions.groupBy(*key).agg(*named_columns(spent="sum(amount)"))


def _find_first_over_limit_days(days: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Return the first day per card and `month` whose end-of-day running total exceeds the shopping limit."""
    month_to_date_window = Window.partitionBy("card_no", "month").orderBy("sales_date")
    running_totals_df = days.withColumn(
        "total", F.sum("spent").over(month_to_date_window).cast(MONEY_TOTAL_TYPE)
    ).join(limits_df, "card_no")
    return (
        running_totals_df.filter("total > limit_shop")
        .groupBy("card_no", "month")
        .agg(
            *named_columns(
                alert_date="min(sales_date)",
                running_amount="min_by(total, sales_date)",
                limit_shop="max(limit_shop)",
            )
        )
    )


def _select_settled_transactions(transactions: DataFrame) -> DataFrame:
    """Return settled transactions with only the columns that are identical across duplicates."""
    return settled_transactions(transactions).drop("is_online")
