"""Streaming jobs over credit limit changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.codes import is_limit_increase
from cardmill.functions.sql_text import named_columns
from cardmill.operators.filters import drop_missing
from cardmill.operators.limit_stats import filter_complete_changes
from cardmill.sources.partitioned import PartitionedTable
from cardmill.sources.streams import read_stream
from cardmill.streaming.ledger import process_available_batches
from cardmill.workspace import resolve_target_path

_STATE_MERGE_EXPRS = {
    "changed_on": "max(changed_on)",
    "current_limit": "max(struct(changed_on, current_limit)).current_limit",
    "max_limit": "max(max_limit)",
    "last_increase_date": "max(last_increase_date)",
}
_LAYER = "layer"
_COMPACTED = "compacted"
_RECENT = "recent"


def stream_latest_limits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each card's current and highest limit from changes that arrive out of order.

    Every column is a maximum, so the merge is idempotent and order-independent and needs no ledger. Each batch appends
    one row per card, and a card's rows are merged on read. The table is compacted only when recent rows
    outnumber compacted ones, so the amortized cost of a batch is proportional to its size.
    """
    target = resolve_target_path(spark, target, "latest_limits")
    changes_df = read_stream(spark, data_dir, "limit_changes", target)
    states_df = filter_complete_changes(drop_missing(changes_df, "card_no")).select(
        "card_no",
        *named_columns(
            changed_on="input_date",
            current_limit="limit_amount_to",
            max_limit="limit_amount_to",
            last_increase_date=F.when(is_limit_increase(), F.col("input_date")),
        ),
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table = _table(batch.sparkSession, target)
        table.append(_merge_card_states(batch).withColumn(_LAYER, F.lit(_RECENT)))
        if table.read([_RECENT]).count() > table.read([_COMPACTED]).count():
            table.replace(
                _merge_card_states(table.read()).withColumn(_LAYER, F.lit(_COMPACTED))
            )

    process_available_batches(states_df, target, merge_batch)
    return read_latest_limits(spark, target)


def read_latest_limits(spark: SparkSession, target: str) -> DataFrame:
    """Read the table that `stream_latest_limits` maintains under `target`, merged to one row per card."""
    return _merge_card_states(_table(spark, target).read())


def _table(spark: SparkSession, target: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{target}/current", _LAYER)


def _merge_card_states(states_df: DataFrame) -> DataFrame:
    return states_df.groupBy("card_no").agg(*named_columns(**_STATE_MERGE_EXPRS))
