"""Deduplicate streamed rows into a ledger and incrementally maintain a monthly rollup of them.

A job keeps three tables under its target: `ledger` holds the distinct rows in files sorted by day, `days` holds daily
totals per owner (such as a customer or card), and `current` holds the results. Each batch reads only its own days from
the ledger, appends new totals for the affected owners and days, and recomputes those owners' months from the totals.

Small batches select the affected rows with broadcast joins. Large batches shuffle once per table instead, and use
per-day row counts to balance partitions and to find the days that may contain hot keys.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.dates import format_month
from cardmill.operators.columns import stamp_month
from cardmill.operators.dedup import latest_per_key
from cardmill.operators.joins import broadcast_if_small, join_null_safe, union_by_name
from cardmill.operators.skew import (
    HotKeys,
    Transform,
    get_hot_key_threshold,
    repartition_by_row_count,
    repartition_for_parallelism,
    estimate_num_partitions,
)
from cardmill.settings import BROADCAST_ROWS
from cardmill.sources.partitioned import BatchTable, PartitionedTable
from cardmill.sources.tables import create_local_df

_TASK = "_task"


class BatchExtent(NamedTuple):
    """The months and days a batch covers, and whether its row count is small enough to broadcast.

    `day_sizes` holds row counts per day. For a large batch, these include rows that earlier batches stored for those days.
    """

    months: list[str]
    day_column: str
    day_sizes: Counter[date]
    is_small: bool

    def rows_in(self, ledger: BatchTable, batches: range) -> DataFrame:
        """Read the rows that the given batches stored for these days. Parquet predicate pushdown skips other days."""
        return self._on_days(ledger.read(self.months, batches), self.day_sizes)

    def find_hot(self, df: DataFrame, keys: Sequence[str]) -> Column | None:
        """Return `HotKeys.is_hot` for keys that include the day. Only days above the threshold can have one, so only they are scanned."""
        threshold = get_hot_key_threshold(df.sparkSession, self.day_sizes.total())
        candidate_days = [
            day for day, size in self.day_sizes.items() if size > threshold
        ]
        return HotKeys.find(self._on_days(df, candidate_days), keys).is_hot

    def in_day_order(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition into contiguous day ranges that are ready to write, co-locating equal `keys` within each day.

        Cumulative day counts define evenly sized partitions, and a hash of `keys` gives a row's offset within its day.
        Unlike range partitioning, this needs no sampling pass. Include `_task` in grouping keys to avoid another shuffle.
        """
        spark = df.sparkSession
        n_rows = self.day_sizes.total()
        n_partitions = estimate_num_partitions(spark, n_rows)
        days = sorted(self.day_sizes)
        sizes = [self.day_sizes[day] for day in days]
        day_ranges_df = create_local_df(
            spark,
            zip(days, sizes, accumulate(sizes), strict=True),
            "_day date, _size long, _end long",
        )
        joined_df = df.join(
            F.broadcast(day_ranges_df),
            F.unix_date(self.day_column) == F.unix_date("_day"),
            "left",
        )
        row_offset = (
            F.col("_end") - F.col("_size") + F.pmod(F.xxhash64(*keys), F.col("_size"))
        )
        partition_id = F.coalesce(row_offset * n_partitions / n_rows, F.lit(0)).cast(
            "int"
        )
        return joined_df.select(*df.columns, partition_id.alias(_TASK)).repartitionById(
            n_partitions, _TASK
        )

    def store(self, table: BatchTable, df: DataFrame, batch_id: int) -> None:
        """Append rows sorted by day. Small batches are repartitioned, or Spark would write all months in one task.

        Rows of a large batch should already be partitioned by `in_day_order`.
        """
        partitioned_df = (
            repartition_for_parallelism(df, table.column) if self.is_small else df
        )
        table.add(partitioned_df, batch_id, regroup=False, order_by=[self.day_column])

    def _on_days(self, df: DataFrame, days: Iterable[date]) -> DataFrame:
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days)) or "NULL"
        return df.filter(f"{self.day_column} IN ({date_literals})")


class Rollup(NamedTuple):
    """A two-level aggregation over distinct rows that have `owner`, `day` and `month` columns.

    `per_day` takes the rows and the grouping columns that identify each owner, month and day. It must return
    exactly one row per group, even if none of the group's rows contribute to the totals.
    `per_month` computes the results from those daily totals, independently for each owner and month.
    """

    owner: str
    day: str
    per_day: Callable[[DataFrame, Sequence[str]], DataFrame]
    per_month: Transform


def process_available_batches(
    stream_df: DataFrame, target: str, process_batch: Callable[[DataFrame, int], object]
) -> None:
    """Run `process_batch` on every pending micro-batch. After an interruption, the last batch may be replayed."""
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{target}/checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def add_month_label(df: DataFrame) -> DataFrame:
    """Add `date_of_data`, the ledger's partition column. Duplicates of a row must have the same `month`."""
    return df.withColumn("date_of_data", format_month())


def append_new_rows(
    ledger: BatchTable, batch: DataFrame, batch_id: int, day: str
) -> BatchExtent:
    """Deduplicate the batch and append the rows that no earlier batch stored. `day` names the date column."""
    ledger.declare(batch.schema)
    extent = _compute_batch_extent(batch, ledger, batch_id, day)
    stored_df = extent.rows_in(ledger, range(batch_id))
    if extent.is_small:
        fingerprint = F.xxhash64(*batch.columns)
        batch_fingerprints_df = F.broadcast(
            batch.select(fingerprint.alias("_fingerprint"))
        )
        stored_df = stored_df.join(
            batch_fingerprints_df, fingerprint == F.col("_fingerprint"), "left_semi"
        )
    elif (is_hot := extent.find_hot(batch, batch.columns)) is not None:
        batch = union_by_name([batch.filter(~is_hot), batch.filter(is_hot).distinct()])
    combined_df = union_by_name(
        [
            batch.withColumn("_is_stored", F.lit(False)),
            stored_df.withColumn("_is_stored", F.lit(True)),
        ]
    )
    if not extent.is_small:
        combined_df = extent.in_day_order(combined_df, batch.columns)
    deduped_df = combined_df.groupBy(*combined_df.drop("_is_stored").columns).agg(
        F.bool_or("_is_stored").alias("_is_stored")
    )
    extent.store(
        ledger, deduped_df.filter("NOT _is_stored").select(*batch.columns), batch_id
    )
    return extent


def maintain_rollup(stream_df: DataFrame, target: str, rollup: Rollup) -> DataFrame:
    """Incrementally maintain `<target>/current` as the rollup of all distinct rows streamed so far, and return it.

    Each batch may insert, update or delete results for the owners and months that received new rows.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ledger = BatchTable(batch.sparkSession, f"{target}/ledger")
        totals_table, current_table = _open_rollup_tables(batch.sparkSession, target)
        extent = append_new_rows(ledger, batch, batch_id, rollup.day)
        daily_totals_df = add_month_label(
            _aggregate_changed_days(ledger, extent, batch_id, rollup)
        )
        extent.store(
            totals_table,
            daily_totals_df.withColumn("version", F.lit(batch_id)),
            batch_id,
        )
        if extent.is_small:
            changed_keys_df = extent.rows_in(
                ledger, range(batch_id, batch_id + 1)
            ).select(rollup.owner, "month")
            _rebuild_rollup(
                target, rollup, F.broadcast(stamp_month(changed_keys_df)), extent.months
            )
        else:
            # The month partitions are rewritten anyway, and filtering to many owners costs more than recomputing them all.
            affected_totals_df = totals_table.read(extent.months)
            current_table.replace(
                _roll_up_daily_totals(
                    affected_totals_df, rollup, affected_totals_df.count()
                ),
                extent.months,
            )

    process_available_batches(add_month_label(stream_df), target, process_batch)
    return _open_rollup_tables(stream_df.sparkSession, target)[1].read()


def rebuild_owner_rollups(owners_df: DataFrame, target: str, rollup: Rollup) -> None:
    """Recompute all results for the given owners after another input of `per_month`, such as a lookup table, changes."""
    totals_table, _ = _open_rollup_tables(owners_df.sparkSession, target)
    if totals_table.exists() and not owners_df.isEmpty():
        owner_totals_df = totals_table.read().join(
            broadcast_if_small(owners_df), rollup.owner, "left_semi"
        )
        keys_df = broadcast_if_small(
            owner_totals_df.select(rollup.owner, totals_table.column).distinct()
        )
        _rebuild_rollup(target, rollup, keys_df, totals_table.partitions_of(keys_df))


def _compute_batch_extent(
    batch: DataFrame, ledger: BatchTable, batch_id: int, day: str
) -> BatchExtent:
    counts = batch.groupBy(ledger.column, day).count().collect()
    months = sorted({row[ledger.column] for row in counts} - {None})
    is_small = sum(row["count"] for row in counts) <= BROADCAST_ROWS.of(
        batch.sparkSession
    )
    extent = BatchExtent(months, day, _sum_counts_by_day(counts, day), is_small)
    if is_small:
        return extent
    stored_counts = (
        extent.rows_in(ledger, range(batch_id)).groupBy(day).count().collect()
    )
    return extent._replace(day_sizes=_sum_counts_by_day([*counts, *stored_counts], day))


def _sum_counts_by_day(counts: Iterable[Row], day: str) -> Counter[date]:
    day_sizes: Counter[date] = Counter()
    for row in counts:
        if row[day] is not None:
            day_sizes[row[day]] += row["count"]
    return day_sizes


def _aggregate_changed_days(
    ledger: BatchTable, extent: BatchExtent, batch_id: int, rollup: Rollup
) -> DataFrame:
    """Recompute the daily totals for the owners and days that received new rows in this batch."""
    group_keys = [rollup.owner, "month", rollup.day]
    new_rows_df = extent.rows_in(ledger, range(batch_id, batch_id + 1))
    if extent.is_small:
        all_rows_df = extent.rows_in(ledger, range(batch_id + 1))
        return rollup.per_day(
            join_null_safe(
                all_rows_df,
                F.broadcast(new_rows_df.select(*group_keys)),
                group_keys,
                "left_semi",
            ),
            group_keys,
        )

    all_rows_df = union_by_name(
        [
            new_rows_df.withColumn("_is_new", F.lit(True)),
            extent.rows_in(ledger, range(batch_id)),
        ]
    )
    is_hot = extent.find_hot(all_rows_df, group_keys)
    partitioned_df = extent.in_day_order(
        all_rows_df if is_hot is None else all_rows_df.filter(~is_hot),
        [rollup.owner, rollup.day],
    )
    task_group_keys = [*group_keys, _TASK]
    changed_df = partitioned_df.withColumn(
        "_is_new", F.bool_or("_is_new").over(Window.partitionBy(*task_group_keys))
    ).filter("_is_new")
    daily_totals_df = rollup.per_day(changed_df.drop("_is_new"), task_group_keys).drop(
        _TASK
    )
    # The few hot keys skip the repartition and use map-side aggregation. They are recomputed even if unchanged.
    return (
        daily_totals_df
        if is_hot is None
        else daily_totals_df.unionByName(
            rollup.per_day(all_rows_df.filter(is_hot).drop("_is_new"), group_keys)
        )
    )


def _rebuild_rollup(
    target: str, rollup: Rollup, keys_df: DataFrame, months: list[str]
) -> None:
    totals_table, current_table = _open_rollup_tables(keys_df.sparkSession, target)
    affected_totals_df = join_null_safe(
        totals_table.read(months), keys_df, keys_df.columns, "left_semi"
    )
    current_table.replace_keys(
        keys_df, _roll_up_daily_totals(affected_totals_df, rollup), months
    )


def _roll_up_daily_totals(
    daily_totals_df: DataFrame, rollup: Rollup, n_rows: int = 0
) -> DataFrame:
    """Compute the monthly results from the latest version of each day's totals."""
    partitioned_df = repartition_by_row_count(
        daily_totals_df, [rollup.owner, "month"], n_rows
    )
    latest_df = latest_per_key(
        partitioned_df, [rollup.owner, "month", rollup.day], [F.desc("version")]
    )
    return stamp_month(rollup.per_month(latest_df.drop("version", "date_of_data")))


def _open_rollup_tables(
    spark: SparkSession, target: str
) -> tuple[BatchTable, PartitionedTable]:
    return BatchTable(spark, f"{target}/days"), PartitionedTable(
        spark, f"{target}/current"
    )
