"""Read source tables, each stored as a Parquet file or directory `<name>.parquet` under a data directory.

Batch jobs also accept `catalog:<database>` instead of a directory to read the tables from the Spark catalog.
"""

import threading
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmill.errors import SchemaMismatchError
from cardmill.sources.files import HadoopDirectory
from cardmill.sources.footers import find_files_to_inspect
from cardmill.sources.schemas import SCHEMAS, get_schema_ddl

CATALOG_PREFIX = "catalog:"

_views_lock = threading.Lock()


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read only the declared columns of a source table. Raise if one is missing or has the wrong type in any file."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        df = spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table_name}")
        check_schema(table_name, df)
    else:
        df = _read_parquet(spark, get_table_path(data_dir, table_name), table_name)
    return df.selectExpr(*SCHEMAS[table_name])


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several source tables with `read_table`, in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def check_schema(
    table_name: str,
    df: DataFrame,
    ignored_columns: Sequence[str] = (),
    where: str | None = None,
) -> None:
    """Raise unless `df` has each declared column of the table with its declared type, skipping `ignored_columns`."""
    actual_types = dict(df.dtypes) | {
        column: SCHEMAS[table_name].get(column) for column in ignored_columns
    }
    if mismatches := _find_schema_mismatches(table_name, actual_types):
        raise SchemaMismatchError(f"{where or table_name}: {'; '.join(mismatches)}")


def query_source_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    table_names: Sequence[str] = (),
) -> DataFrame:
    """Run Spark SQL against the source tables as temp views. `:name` parameters are bound, never interpolated.

    Only `table_names` are loaded, defaulting to the tables whose names appear in the statement.
    """
    # Temp views are session-scoped, so prevent other threads from replacing them before the statement is analyzed.
    with _views_lock:
        for table_name in table_names or [
            name for name in SCHEMAS if name in statement.lower()
        ]:
            read_table(spark, data_dir, table_name).createOrReplaceTempView(table_name)
        return spark.sql(statement, args=dict(parameters or {}))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted values, that can be read without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatchError(
            f"{table_name}: its files store a column with different types"
        ) from error
    has_multiple_files = len(df.inputFiles()) > 1
    if not has_multiple_files and not _find_schema_mismatches(
        table_name, dict(df.dtypes)
    ):
        return df
    # Spark infers partition column types from directory names, so it reads a yyyyMM string as an integer.
    partition_columns = HadoopDirectory(spark, path).partition_columns()
    check_schema(table_name, df, partition_columns)
    # Schema merging hides a column missing from only some files by reading it as null, so check those files too.
    data_column_types = {
        column: dtype
        for column, dtype in SCHEMAS[table_name].items()
        if column not in partition_columns
    }
    for file_path in find_files_to_inspect(spark, path, data_column_types):
        check_schema(
            table_name,
            spark.read.parquet(file_path),
            partition_columns,
            where=file_path,
        )
    return spark.read.schema(get_schema_ddl(table_name)).parquet(path)


def _find_schema_mismatches(
    table_name: str, actual_types: Mapping[str, str]
) -> list[str]:
    return [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in SCHEMAS[table_name].items()
        if actual_types.get(column) != expected_type
    ]
