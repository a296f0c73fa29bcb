"""Output tables stored as plain partitioned Parquet directories, with support for idempotent reruns.

Data is written with Spark's dynamic partition overwrite. Each table supports only one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.errors import SchemaMismatchError
from cardmill.operators.joins import join_null_safe
from cardmill.sources.files import HadoopDirectory

log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.json"
_JOURNAL, _STAGED_ROWS = "_journal", "rows"
_PLAN, _RECOVERED = ".plan", ".recovered"
# Spark writes an empty partition value under this directory name and reads it back as null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class _ParquetTable:
    """A Parquet table partitioned by a non-null string column, usually the month.

    The schema is stored alongside the data, so empty tables are readable and yyyyMM values remain strings.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_column: str = "date_of_data"
    ) -> None:
        self.spark = spark
        self.column = partition_column
        self.folder = HadoopDirectory(spark, path)

    def exists(self) -> bool:
        return self.folder.has(_SCHEMA_FILE)

    def declare(self, schema: StructType) -> None:
        """Create an empty table with this schema, or validate the schema if the table already exists."""
        if self.exists():
            if (
                stored_schema := self._schema().simpleString()
            ) != schema.simpleString():
                raise SchemaMismatchError(
                    f"{self.folder.path} holds {stored_schema}, not {schema.simpleString()}"
                )
        elif self.folder.data_names():
            raise FileExistsError(
                f"{self.folder.path} already holds files that are not one of our tables"
            )
        else:
            self.folder.write_json(_SCHEMA_FILE, schema.jsonValue())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`, sorted."""
        return sorted(value for (value,) in df.select(self.column).distinct().collect())

    def _schema(self) -> StructType:
        return StructType.fromJson(self.folder.read_json(_SCHEMA_FILE))

    def _stored(self, partitions: Collection[str] | None) -> dict[str, str]:
        """Map each existing partition value to its directory name, restricted to `partitions` if given."""
        prefix = f"{self.column}="
        partition_dirs = {
            unquote(name.removeprefix(prefix).replace(_NULL_PARTITION_VALUE, "")): name
            for name in self.folder.data_names()
        }
        return {
            value: name
            for value, name in partition_dirs.items()
            if partitions is None or value in partitions
        }

    def _scan(
        self, schema: StructType, partitions: Collection[str] | None
    ) -> DataFrame:
        paths = [
            f"{self.folder.path}/{name}" for name in self._stored(partitions).values()
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        df = (
            reader.parquet(*paths)
            if paths
            else reader.parquet(self.folder.path).filter("false")
        )
        return df.fillna({self.column: ""}).selectExpr(*schema.names)

    def _writer(
        self,
        df: DataFrame,
        *subpartition_columns: str,
        regroup: bool = True,
        order_by: Sequence[str] = (),
    ) -> DataFrameWriter:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        output_df = df.hint("rebalance", self.column) if regroup else df
        if order_by:
            output_df = output_df.sortWithinPartitions(
                self.column, *subpartition_columns, *order_by
            )
        writer = output_df.write.partitionBy(self.column, *subpartition_columns)
        return writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")


class BatchTable(_ParquetTable):
    """An append-only table of streaming micro-batches, subpartitioned by batch ID."""

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        regroup: bool = True,
        order_by: Sequence[str] = (),
    ) -> None:
        """Write one micro-batch idempotently: a replayed batch overwrites its previous attempt.

        Disable `regroup` to avoid the shuffle when each task's rows already span only a few partitions.
        Files are sorted by `order_by`, which enables data skipping for filters on those columns.
        """
        self.declare(df.schema)
        batch_df = df.withColumn("batch_id", F.lit(batch_id))
        self._writer(batch_df, "batch_id", regroup=regroup, order_by=order_by).parquet(
            self.folder.path
        )

    def read(
        self, partitions: Collection[str] | None = None, batches: range | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to the given partitions and batch IDs."""
        df = self._scan(self._schema().add("batch_id", "long"), partitions)
        if batches is not None:
            df = df.filter(F.col("batch_id").between(batches.start, batches.stop - 1))
        return df.drop("batch_id")


class PartitionedTable(_ParquetTable):
    """A table that is updated by overwriting whole partitions.

    Spark replaces partitions one at a time, so a failure mid-commit could lose some. New data for existing
    partitions is therefore staged in `_journal` first. Readers use the staged data until the commit completes, and
    the next writer finishes any interrupted commit. All writes share one staging directory, so leftover staged
    rows never survive the next write.
    """

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table without modifying any files. The result is valid until the next write."""
        schema = self._schema()
        plan_file = self._unfinished_plan()
        if plan_file is None:
            return self._scan(schema, partitions)
        staged_df = self._staged_rows()
        pending_partitions = {
            *self._journal.read_json(plan_file),
            *self.partitions_of(staged_df),
        }
        requested_df = (
            staged_df
            if partitions is None
            else staged_df.filter(F.col(self.column).isin(list(partitions)))
        )
        return self._scan(
            schema, set(self._stored(partitions)) - pending_partitions
        ).unionByName(requested_df)

    def recover(self) -> None:
        """Complete an interrupted write. Writers must call this before reading the rows they will modify."""
        if plan_file := self._unfinished_plan():
            self._apply(plan_file)
            self._journal.write_json(plan_file + _RECOVERED, True)
            log.warning("Finished an interrupted write to %s", self.folder.path)

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: repeating the call writes duplicates."""
        self.recover()
        self.declare(df.schema)
        self._writer(df).mode("append").parquet(self.folder.path)

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite the given partitions (by default the whole table) with `df`, leaving the others unchanged.

        All rows of `df` must belong to those partitions. After `recover`, `df` may be derived from the table itself.
        """
        self.recover()
        self.declare(df.schema)
        if not (replaced_partitions := list(self._stored(partitions))):
            self._writer(df).parquet(self.folder.path)
            return
        journal = self._journal
        plan_file = uuid.uuid4().hex + _PLAN
        with (
            journal.holding(
                _STAGED_ROWS,
                lambda: df.write.parquet(f"{journal.path}/{_STAGED_ROWS}", "overwrite"),
            ),
            journal.holding(
                plan_file, lambda: journal.write_json(plan_file, replaced_partitions)
            ),
        ):
            self._apply(plan_file)

    def replace_keys(
        self,
        keys_df: DataFrame,
        updates_df: DataFrame,
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Upsert `updates_df` for the keys in `keys_df`, deleting any of those keys that have no new rows.

        Only the partitions in `keys_df` are rewritten. Pass `partitions` if they are already known.
        """
        self.recover()
        self.declare(updates_df.schema)
        if affected_partitions := (
            self.partitions_of(keys_df) if partitions is None else partitions
        ):
            unchanged_df = join_null_safe(
                self.read(affected_partitions), keys_df, keys_df.columns, "left_anti"
            )
            self.replace(unchanged_df.unionByName(updates_df), affected_partitions)

    def merge(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the partitions in `df` by applying `merge_fn` to the union of their existing and new rows."""
        self.recover()
        self.declare(df.schema)
        if affected_partitions := self.partitions_of(df):
            self.replace(
                merge_fn(self.read(affected_partitions).unionByName(df)),
                affected_partitions,
            )

    @property
    def _journal(self) -> HadoopDirectory:
        return self.folder / _JOURNAL

    def _unfinished_plan(self) -> str | None:
        """Return the name of the journal file listing the partitions to replace, or None if no commit is pending."""
        names = self._journal.names()
        return next(
            (
                name
                for name in names
                if name.endswith(_PLAN) and name + _RECOVERED not in names
            ),
            None,
        )

    def _staged_rows(self) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(
            f"{self._journal.path}/{_STAGED_ROWS}"
        )

    def _apply(self, plan_file: str) -> None:
        staged_df = self._staged_rows()
        self._writer(staged_df).parquet(self.folder.path)
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
        partitions_to_truncate = set(self._journal.read_json(plan_file)) - set(
            self.partitions_of(staged_df)
        )
        empty_df = staged_df.drop(self.column).filter("false")
        for name in self._stored(partitions_to_truncate).values():
            empty_df.write.mode("overwrite").parquet(f"{self.folder.path}/{name}")
