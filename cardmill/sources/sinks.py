"""Writers for monthly tables and their data profiles."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from cardmill.months import Months
from cardmill.sources.partitioned import PartitionedTable


def write_monthly(
    df: DataFrame,
    path: str,
    months: Months | None = None,
    mode: Literal["replace", "append"] = "replace",
) -> DataFrame:
    """Write `df` partitioned by `date_of_data` and read the given months back from the table.

    'replace' is idempotent: it overwrites the given months, or the whole table if none are given, with exactly
    these rows. 'append' adds to the existing rows.
    """
    table = PartitionedTable(df.sparkSession, path)
    partitions = None if months is None else months.labels
    if mode == "replace":
        table.replace(df, partitions)
    elif mode == "append":
        table.append(df)
    else:
        raise ValueError(f"The mode must be 'replace' or 'append', not {mode!r}")
    return table.read(partitions)


def write_profile_csv(
    profile_df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Write a profile as one CSV file with a header per partition, overwriting that partition's previous file."""
    # Each partition has one row per profiled column. An explicit partition count keeps the many small writes parallel.
    repartitioned_df = profile_df.repartition(
        profile_df.sparkSession.sparkContext.defaultParallelism, *partition_by
    )
    writer = repartitioned_df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").csv(path, header=True)
