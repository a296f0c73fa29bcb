"""Helpers for comparing a job's output with its SQL spec."""

import uuid
from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from cardmill.sources.schemas import SCHEMAS
from cardmill.sources.tables import get_table_path
from cardmill.specs import expand_includes


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the source tables in `data_dir`, expanding any `${name}` includes."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.execute("SET memory_limit = '6GB'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{get_table_path(data_dir, table)}'"
            )
        return connection.sql(expand_includes(query)).to_arrow_table()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples sorted ascending, nulls first. Decimals become floats."""
    selected_df = df.select(*(columns or df.columns))
    rows = selected_df.orderBy(*selected_df.columns).collect()
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]


def pairwise_auc(
    labels: ArrayLike, scores: ArrayLike, weights: ArrayLike | None = None
) -> float:
    """Compute the AUC by brute force over all positive-negative pairs, counting ties as 0.5."""
    is_positive = np.asarray(labels) == 1
    scores = np.asarray(scores)
    weights = np.ones(len(scores)) if weights is None else np.asarray(weights)
    concordance = (np.sign(scores[is_positive, None] - scores[~is_positive]) + 1) / 2
    return (
        weights[is_positive]
        @ concordance
        @ weights[~is_positive]
        / weights[is_positive].sum()
        / weights[~is_positive].sum()
    )


def list_data_files(table_dir: Path) -> set[Path]:
    """Return a table's Parquet files. Spark generates new file names on every write."""
    return set(table_dir.rglob("*.parquet"))


def count_rows_scanned(df: DataFrame) -> int:
    """Execute a shuffle-free plan and return the number of rows its single Parquet scan outputs after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of rows its Spark jobs read from files."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = sc._jsc.sc().statusStore()
    as_java = sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    jobs = [
        job
        for job in as_java(status_store.jobsList(None))
        if job.jobTags().contains(job_tag)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in as_java(job.stageIds())}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floating-point values are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(expected_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[us")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    float32_cols = {
        name: pc.cast(table[name], pa.float32())
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | float32_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
