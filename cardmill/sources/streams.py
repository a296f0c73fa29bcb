"""Read source tables as Structured Streaming file sources."""

import math

from pyspark.sql import DataFrame, SparkSession

from cardmill.errors import DataCheckError
from cardmill.sources.files import HadoopDirectory
from cardmill.sources.schemas import get_schema_ddl
from cardmill.sources.tables import read_table, get_table_path

# Split a backlog into at least this many micro-batches, so that a failure loses only part of the work.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# By default Spark ignores new files last modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "365000d"


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, target: str
) -> DataFrame:
    """Open a source table as a stream for the job that writes to `target`, validating every file's schema first.

    For a directory, new files are picked up regardless of modification time. A stream reads each file only
    once, so a single-file table is rejected if it has changed since the job first saw it.
    """
    n_files = len(read_table(spark, data_dir, table_name).inputFiles())
    path = get_table_path(data_dir, table_name)
    parent, _, name = path.rpartition("/")
    if (source_dir := HadoopDirectory(spark, parent)).has_file(name):
        _check_file_unchanged(
            source_dir, name, HadoopDirectory(spark, f"{target}/sources")
        )
        # The file source accepts a directory or a glob pattern, but not a file path.
        path = f"{parent}/{{{name}}}"
    # Round up if that leaves enough batches, since a small final batch can cost as much as a full one.
    even_batch_size = min(
        math.ceil(n_files / MIN_BATCHES), (n_files - 1) // (MIN_BATCHES - 1)
    )
    files_per_batch = min(max(even_batch_size, 1), MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(get_schema_ddl(table_name)).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(path)


def _check_file_unchanged(
    source_dir: HadoopDirectory, name: str, metadata_dir: HadoopDirectory
) -> None:
    fingerprint = source_dir.stamp(name)
    metadata_file = f"{name}.json"
    if not metadata_dir.has(metadata_file):
        metadata_dir.write_json(metadata_file, fingerprint)
    elif metadata_dir.read_json(metadata_file) != fingerprint:
        raise DataCheckError(
            f"{source_dir.path}/{name} has changed since it was streamed. "
            "Deliver new rows as new files of a folder, or start again with a new target."
        )
