"""Summary statistics for a table's numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cardmill.functions.sql_text import quote_identifier, to_sql_array
from cardmill.operators.columns import melt, name_at_index, select_by_name
from cardmill.operators.joins import union_by_name
from cardmill.operators.quantiles import describe_values

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Spark codegen is only efficient up to about this many columns. Parquet still reads each column only once.
_COLUMNS_PER_SCAN = 30


def profile_columns(
    df: DataFrame,
    period_col: str = "date_of_data",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per column and period.

    `columns` defaults to all numeric columns except `customer_id`. Non-finite values are ignored, and a column
    with no finite values still gets a row. `df` is scanned several times, so it should be a stored table.
    `period_col` must be a low-cardinality string column with no nulls.
    """
    if columns is None:
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        columns = select_by_name(numeric_cols, exclude=["customer_id", period_col])
    period_counts = dict(df.groupBy(period_col).count().collect())
    periods = list(period_counts)
    n_columns = len(columns)

    # Encode each (period, column) pair as an integer, which is much cheaper as a grouping and join key.
    period_offset = F.expr(
        f"int(array_position({to_sql_array(periods)}, {quote_identifier(period_col)}) - 1) * {n_columns}"
    )
    indexed_df = df.withColumn("first_place", period_offset)
    long_dfs = [
        df.sparkSession.range(len(periods) * n_columns, numPartitions=1).selectExpr(
            "int(id) AS place"
        )
    ]
    for start in range(0, n_columns, _COLUMNS_PER_SCAN):
        batch_df = melt(
            indexed_df, ["first_place"], columns[start : start + _COLUMNS_PER_SCAN]
        )
        long_dfs.append(
            batch_df.filter("value IS NOT NULL").selectExpr(
                f"first_place + {start} + place AS place", "value"
            )
        )

    # Summing doubles accumulates rounding error, so detect constant columns by comparing min and max.
    stats_df = describe_values(
        union_by_name(long_dfs),
        QUARTILES,
        max(period_counts.values(), default=0),
        n_values="count(value)",
        mean_value="IF(min(value) = max(value), min(value), avg(value))",
        std_value="stddev_samp(value) * int(min(value) < max(value))",
        min_value="min(value)",
        max_value="max(value)",
    )
    return stats_df.select(
        name_at_index(periods, f"int(place div {n_columns})").alias(period_col),
        name_at_index(columns, f"place % {n_columns}").alias("column_name"),
        *("n_values", "mean_value", "std_value", "min_value", *QUARTILES, "max_value"),
    )
