"""Data skew handling for operations that shuffle all rows of a key to one task.

Hot keys are processed on a separate path that produces the same result. Neither path drops any rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators.joins import broadcast_if_small, join_null_safe
from cardmill.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS, TASK_ROWS
from cardmill.workspace import materialize

_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 65_536
# A hot bucket must exceed this multiple of the mean size, so fewer than 1 / _HOT_KEY_FACTOR of the buckets can be hot.
_HOT_KEY_FACTOR = 8

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The result of hot key detection on a set of key columns.

    `is_hot` is a predicate that matches every hot key, or None if there are no hot keys.
    `n_parts` is the number of salt values needed to split a key's rows into normal-sized groups.
    `n_rows` is the total row count across all keys, hot or not.
    """

    columns: Sequence[str]
    is_hot: Column | None
    n_parts: Column
    n_rows: int

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Find the keys large enough to fill half of a shuffle partition on their own.

        Rows are counted by hash bucket rather than by key, which reads only the key columns and shuffles
        very little data. Keys that share a bucket with a hot key are also treated as hot.
        """
        return cls.find_among(df, columns, ["true"])[0]

    @classmethod
    def find_among(
        cls, df: DataFrame, columns: Sequence[str], conditions: Sequence[str]
    ) -> list[HotKeys]:
        """Run `find` on the rows matching each SQL condition, in a single pass."""
        spark = df.sparkSession
        # Hashes are type-dependent, so cast to keep the predicate valid on lookup tables with different key types.
        typed_keys = [
            F.col(column).try_cast(df.schema[column].dataType) for column in columns
        ]
        bucket = F.pmod(F.xxhash64(*typed_keys), _get_num_buckets(spark))
        bucket_counts = (
            df.groupBy(bucket)
            .agg(*(F.expr(f"count_if({condition})") for condition in conditions))
            .collect()
        )
        return [
            cls._from_sizes(
                spark,
                columns,
                bucket,
                {bucket_id: sizes[index] for bucket_id, *sizes in bucket_counts},
            )
            for index in range(len(conditions))
        ]

    @classmethod
    def _from_sizes(
        cls,
        spark: SparkSession,
        columns: Sequence[str],
        bucket: Column,
        bucket_sizes: dict[int, int],
    ) -> HotKeys:
        n_rows = sum(bucket_sizes.values())
        threshold = get_hot_key_threshold(spark, n_rows)
        salt_counts = {
            bucket_id: math.ceil(_HOT_KEY_FACTOR * size / threshold)
            for bucket_id, size in bucket_sizes.items()
            if size > threshold
        }
        if not salt_counts:
            return cls(columns, None, F.lit(1), n_rows)
        is_hot = bucket.isin(list(salt_counts))
        salt_count_map = F.map_from_arrays(
            F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
        )
        return cls(
            columns,
            is_hot,
            F.when(is_hot, salt_count_map[bucket.cast("int")]).otherwise(1),
            n_rows,
        )

    def route(
        self, df: DataFrame, regular_fn: Transform, hot_fn: Transform, weight: int = 1
    ) -> DataFrame:
        """Apply a per-key computation, processing regular and hot keys separately.

        Regular keys are repartitioned once, so `regular_fn` can group, join and window by key without another
        shuffle. Hot keys are passed to `hot_fn` without repartitioning, and it must pre-aggregate before it
        shuffles. `weight` is the memory cost of each row in `regular_fn`, as a multiple of one narrow row.
        """
        if self.is_hot is None:
            return regular_fn(
                repartition_by_row_count(df, self.columns, self.n_rows * weight)
            )
        regular_df = regular_fn(
            repartition_by_row_count(
                df.filter(~self.is_hot), self.columns, self.n_rows * weight
            )
        )
        return regular_df.unionByName(hot_fn(df.filter(self.is_hot)))

    def part_of(self, lookup: DataFrame) -> DataFrame:
        """Filter a lookup table to the hot keys, and broadcast it if its row count is small enough."""
        return broadcast_if_small(lookup.filter(self.is_hot))


def get_hot_key_threshold(spark: SparkSession, n_rows: int) -> float:
    """Return the row count above which a key is considered hot in a table of `n_rows` rows."""
    return max(
        HOT_KEY_ROWS.of(spark), _HOT_KEY_FACTOR * n_rows / _get_num_buckets(spark)
    )


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    regular_fn: Transform,
    hot_fn: Transform | None = None,
    weight: int = 1,
) -> DataFrame:
    """Detect hot keys and call `HotKeys.route`. `hot_fn` defaults to `regular_fn`, which suits plain aggregations."""
    return HotKeys.find(df, keys).route(df, regular_fn, hot_fn or regular_fn, weight)


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a lookup table with few rows per key, broadcasting its hot keys to avoid shuffling the skewed rows.

    The join is null-safe. `how` must be an inner or left join type. `df` is read more than once.
    """
    hot_keys = HotKeys.find(df, keys)
    if hot_keys.is_hot is None:
        return join_null_safe(df, lookup, keys, how)
    lookup = materialize(lookup)
    regular_df = join_null_safe(df.filter(~hot_keys.is_hot), lookup, keys, how)
    return regular_df.unionByName(
        join_null_safe(df.filter(hot_keys.is_hot), hot_keys.part_of(lookup), keys, how)
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, by `keys` if given, before a step that costs far more than a shuffle.

    By default Spark sizes partitions by bytes, which would give a compute-heavy step too few tasks.
    """
    return df.repartition(SHUFFLE_PARTITIONS.of(df.sparkSession), *keys)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count for a step that holds about `n_rows` narrow rows in total.

    Spark sizes partitions by compressed bytes, but a sort or aggregation can need a hundred times as much memory.
    """
    if n_rows <= TASK_ROWS.of(df.sparkSession):
        return df.repartition(*keys)
    return df.repartition(estimate_num_partitions(df.sparkSession, n_rows), *keys)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for `n_rows` narrow rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(n_rows / (cores * TASK_ROWS.of(spark))), 1)


def _get_num_buckets(spark: SparkSession) -> int:
    return min(SHUFFLE_PARTITIONS.of(spark) * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
