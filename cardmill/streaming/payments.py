"""Streaming jobs over payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardmill.functions.dates import DUE_DAY
from cardmill.functions.sql_text import named_columns
from cardmill.operators.payment_stats import CYCLE_KEY
from cardmill.sources.scans import scan_billing_window
from cardmill.sources.streams import read_stream
from cardmill.streaming.ledger import Rollup, maintain_rollup
from cardmill.workspace import resolve_target_path


def stream_payment_cycles(
    spark: SparkSession,
    data_dir: str,
    due_day: int = DUE_DAY,
    target: str | None = None,
) -> DataFrame:
    """Maintain payment totals per customer and billing cycle. Duplicate payments are counted once."""
    target = resolve_target_path(spark, target, "payment_cycles")
    stream_df = scan_billing_window(
        read_stream(spark, data_dir, "payments", target), due_day=due_day
    )
    return maintain_rollup(
        stream_df,
        target,
        Rollup(
            "customer_id",
            "payment_date",
            _aggregate_daily_payments,
            _aggregate_cycle_payments,
        ),
    )


def _aggregate_daily_payments(payments: DataFrame, key: Sequence[str]) -> DataFrame:
    agg_exprs = named_columns(
        n="count(payment_amount)",
        total="sum(payment_amount)",
        top="max(payment_amount)",
    )
    return payments.groupBy(*key).agg(*agg_exprs)


def _aggregate_cycle_payments(days: DataFrame) -> DataFrame:
    return days.groupBy(*CYCLE_KEY).agg(
        *named_columns(
            count_pmt="sum(n)",
            sum_pmt_amt="double(coalesce(sum(total), 0))",
            max_pmt_amt="double(max(top))",
            count_pmt_daily="count(*)",
            current_last_pmt_date="max(payment_date)",
        )
    )
