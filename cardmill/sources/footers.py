"""Detect Parquet files with missing columns on the executors, using footer statistics to skip the other files."""

from collections.abc import Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from cardmill.sources.schemas import MONEY_TYPE

# Sentinel SQL literal for each column type, outside the range of normal values.
_SENTINEL_DEFAULTS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1.7E308",
    "string": "'\U0010ffff'",
    "timestamp": "TIMESTAMP '9999-12-30 00:00:00Z'",
    MONEY_TYPE: "-9999999999999999.99BD",
}


def find_files_to_inspect(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> Iterator[str]:
    """Return the files that may be missing a column in `column_types`. All other files have every column.

    Reads the table with a sentinel as each column's default value and filters on the sentinels. For files that
    have the columns, the footer statistics rule out the sentinels, so predicate pushdown skips their rows.
    """
    fields = [
        StructField(
            name,
            DataType.fromDDL(dtype),
            metadata={"EXISTS_DEFAULT": _SENTINEL_DEFAULTS[dtype]},
        )
        for name, dtype in column_types.items()
    ]
    has_sentinel = " OR ".join(
        f"{name} = {_SENTINEL_DEFAULTS[dtype]}" for name, dtype in column_types.items()
    )
    sentinel_df = (
        spark.read.schema(StructType(fields)).parquet(path).filter(has_sentinel)
    )
    return (
        unquote(file_path)
        for (file_path,) in sentinel_df.select("_metadata.file_path")
        .distinct()
        .toLocalIterator()
    )
