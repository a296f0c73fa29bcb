"""Shared pipeline for the four feature jobs: read, build, validate, write and profile."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.months import Months, MonthSpec
from cardmill.operators.columns import conform_output
from cardmill.operators.profiling import profile_columns
from cardmill.operators.validation import StageRowCounter, check_row_preservation
from cardmill.session import create_wide_row_session
from cardmill.sources.partitioned import PartitionedTable
from cardmill.sources.sinks import write_monthly, write_profile_csv
from cardmill.sources.tables import read_tables
from cardmill.workspace import materialize, resolve_target_path

log = logging.getLogger(__name__)

FEATURE_KEY = ("customer_id", "month")


@dataclass(frozen=True)
class FeatureJob:
    """Definition of a feature table and the job that builds it.

    Attributes:
        name: Job name. The table is stored at `<target>/<name>_monthly`.
        sources: Names of the source tables passed to `build`, in order.
        build: Takes the source tables and months, and returns features by `customer_id` and `month`.
        months: Default months to process.
        control_column: Column summed as a control total to reconcile runs.
        population: Optional. Takes the first source table and months, and returns the expected base population.
    """

    name: str
    sources: tuple[str, ...]
    build: Callable[..., DataFrame]
    months: str
    control_column: str
    population: Callable[[DataFrame, Months], DataFrame] | None = None

    def compute(self, spark: SparkSession, data_dir: str, months: Months) -> DataFrame:
        """Compute the features for the given months without writing them."""
        return self.build(*read_tables(spark, data_dir, *self.sources), months)

    def store(
        self, spark: SparkSession, data_dir: str, months: Months, target: str, **options
    ) -> DataFrame:
        """Overwrite the given month partitions and return the stored rows. `options` are passed to `build`."""
        tables = read_tables(create_wide_row_session(spark), data_dir, *self.sources)
        row_counter = StageRowCounter()
        output_df = row_counter.watch(
            "output",
            conform_output(
                self.build(*tables, months, watch=row_counter.watch, **options)
            ),
        )
        if self.population:
            output_df = materialize(output_df)
            check_row_preservation(
                self.population(tables[0], months),
                output_df,
                f"the {self.name} features",
            )
        write_monthly(output_df, self._path(target), months)
        log.info("Stored %d months of %s features", len(months), self.name)
        log.info("Rows: %s. Columns: %s", row_counter.result(), row_counter.n_columns)
        return self.read(spark, target, months)

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        months: MonthSpec,
        target: str | None,
        **options,
    ) -> DataFrame:
        """Write the given months with `store`, then save each month's profile under `<target>/profiles`."""
        target = resolve_target_path(spark, target, "features")
        stored_df = self.store(spark, data_dir, Months.of(months), target, **options)
        save_profiles(self.describe(stored_df), target)
        return stored_df

    def read(
        self, spark: SparkSession, target: str, months: Months | None = None
    ) -> DataFrame:
        """Read the stored table, optionally limited to the given months."""
        return PartitionedTable(spark, self._path(target)).read(
            None if months is None else months.labels
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Profile the table's numeric columns by month."""
        return profile_columns(df).select(F.lit(self.name).alias("feature_table"), "*")

    def _path(self, target: str) -> str:
        return f"{target}/{self.name}_monthly"


def save_profiles(profiles: DataFrame, target: str) -> None:
    """Write one CSV file per feature table and month."""
    write_profile_csv(profiles, f"{target}/profiles", ["feature_table", "date_of_data"])
