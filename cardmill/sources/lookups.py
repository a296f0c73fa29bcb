"""Snapshots that track which version of a lookup table the stored results were computed with."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators.joins import union_by_name
from cardmill.sources.partitioned import PartitionedTable
from cardmill.workspace import materialize

_STATE = "state"
_APPLIED = "applied"
_IN_PROGRESS = "in_progress"


class LookupSnapshot:
    """A persisted snapshot of a lookup with one row per key and no history, such as a subset of the cards table."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self._table = PartitionedTable(spark, path, _STATE)
        self._key = key

    def exists(self) -> bool:
        return self._table.exists()

    def remember(self, lookup_df: DataFrame) -> None:
        """Save `lookup_df` as the version that all results now reflect."""
        self._table.replace(lookup_df.withColumn(_STATE, F.lit(_APPLIED)))

    @contextmanager
    def changing_to(self, lookup_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the keys with stale results, then save `lookup_df` as the snapshot if the block succeeds.

        The keys are persisted first, so they are yielded again after a failure even if their values have reverted.
        """
        current_df = lookup_df.withColumn(_STATE, F.lit(_APPLIED))
        self._table.declare(current_df.schema)
        diff_df = (
            union_by_name([self._table.read(), current_df])
            .groupBy(*current_df.columns)
            .count()
            .filter("count = 1")
        )
        changed_df = materialize(
            diff_df.drop("count")
            .withColumn(_STATE, F.lit(_IN_PROGRESS))
            .dropDuplicates([self._key])
        )
        if has_changes := not changed_df.isEmpty():
            self._table.replace(changed_df, [_IN_PROGRESS])
        yield changed_df.select(self._key)
        if has_changes:
            self.remember(lookup_df)
