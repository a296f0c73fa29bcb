"""Versioned storage for models and full-table snapshots.

Versions are immutable, and a version is committed only once its marker file exists. If a job
fails while saving, readers keep using the previous version.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardmill.sources.files import HadoopDirectory

_VERSION_PATTERN = re.compile(
    r"(?P<name>v(?P<number>[0-9]{6})-[0-9a-f]+)(?P<marker>\.json)?"
)


def get_latest_version(spark: SparkSession, base_dir: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    committed_versions = [
        match["name"]
        for match in _list_versions(HadoopDirectory(spark, base_dir))
        if match["marker"]
    ]
    return f"{base_dir}/{max(committed_versions)}" if committed_versions else None


def save_version(
    spark: SparkSession,
    base_dir: str,
    write_fn: Callable[[str], None],
    metadata: Mapping | None = None,
) -> str:
    """Call `write_fn` with the next version's path, then commit the version and return its path."""
    directory = HadoopDirectory(spark, base_dir)
    version_number = (
        max((int(match["number"]) for match in _list_versions(directory)), default=0)
        + 1
    )
    # Concurrent writers can get the same version number, so a random suffix prevents path collisions.
    version_name = f"v{version_number:06d}-{uuid.uuid4().hex[:8]}"
    write_fn(f"{base_dir}/{version_name}")
    directory.write_json(f"{version_name}.json", dict(metadata or {}))
    return f"{base_dir}/{version_name}"


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    base_dir: str,
    metadata: Mapping | None = None,
) -> str:
    """Save a fitted pipeline as a new version, with optional metadata such as its metrics."""
    return save_version(spark, base_dir, model.save, metadata)


def load_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """Load the latest pipeline saved in `base_dir`."""
    return PipelineModel.load(_require_latest_version(spark, base_dir))


def load_metadata(spark: SparkSession, base_dir: str) -> dict:
    """Load the metadata saved with the latest version."""
    return _read_version_metadata(spark, _require_latest_version(spark, base_dir))


def save_snapshot(
    df: DataFrame,
    base_dir: str,
    partition_by: Sequence[str] = (),
    metadata: Mapping | None = None,
) -> DataFrame:
    """Save a full table as a new version and return it read back from storage.

    The columns in `partition_by` must be non-null strings.
    """
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    snapshot_metadata = {
        **(metadata or {}),
        "schema": df.schema.jsonValue(),
        "partition_by": list(partition_by),
    }
    save_version(df.sparkSession, base_dir, writer.parquet, snapshot_metadata)
    return load_snapshot(df.sparkSession, base_dir)


def load_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the latest table snapshot saved in `base_dir`."""
    version_path = _require_latest_version(spark, base_dir)
    metadata = _read_version_metadata(spark, version_path)
    schema = StructType.fromJson(metadata["schema"])
    df = spark.read.schema(schema).parquet(version_path)
    # Spark reads an empty partition value back as null.
    return df.fillna("", subset=metadata["partition_by"]).select(*schema.names)


def _read_version_metadata(spark: SparkSession, version_path: str) -> dict:
    base_dir, _, version_name = version_path.rpartition("/")
    return HadoopDirectory(spark, base_dir).read_json(f"{version_name}.json")


def _list_versions(directory: HadoopDirectory) -> list[re.Match]:
    return [
        match
        for name in directory.names()
        if (match := _VERSION_PATTERN.fullmatch(name))
    ]


def _require_latest_version(spark: SparkSession, base_dir: str) -> str:
    if path := get_latest_version(spark, base_dir):
        return path
    raise FileNotFoundError(f"Nothing has been saved in {base_dir}")
