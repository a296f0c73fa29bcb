"""Running totals and ranks for groups of any size.

An ordered window processes each group in a single task. To avoid that, rows are range-partitioned into evenly
sized slices regardless of group size, and each slice is offset by the sums of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions.sql_text import named_columns
from cardmill.operators.joins import join_null_safe
from cardmill.workspace import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add the range partition id as `_slice`. Materialized because Spark picks range boundaries by random sampling."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `<column>_through` (inclusive running total) and `<column>_total` (group total) for each of `sum_cols`.

    Pre-aggregate rows that tie on `order_by`, since range partitioning cannot split them. `sum_cols` must not
    contain nulls.
    """
    if not group_cols:
        return with_running_totals(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, sum_cols
        ).drop("_all")
    sliced_df = assign_range_slices(df, [*group_cols, *order_by])
    # Hash partitioning on the slice id would give some tasks several slices and others none.
    partitioned_df = sliced_df.repartitionById(
        max(sliced_df.rdd.getNumPartitions(), 1), SLICE_COLUMN
    )
    local_totals = with_running_totals_by_window(
        partitioned_df, [SLICE_COLUMN, *group_cols], order_by, sum_cols
    )
    # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most two rows per slice.
    offsets = F.broadcast(_compute_slice_offsets(sliced_df, group_cols, sum_cols))
    return join_null_safe(
        local_totals, offsets, [SLICE_COLUMN, *group_cols], "left"
    ).selectExpr(
        *df.columns,
        *(
            f"{column}_through + coalesce(_{column}_before, 0) AS {column}_through"
            for column in sum_cols
        ),
        *(
            f"coalesce(_{column}_total, {column}_total) AS {column}_total"
            for column in sum_cols
        ),
    )


def with_running_totals_by_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Like `with_running_totals`, but using a plain window, for groups that are known to be small."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(column).over(running_window).alias(f"{column}_through")
            for column in sum_cols
        ),
        *(
            F.sum(column).over(group_window).alias(f"{column}_total")
            for column in sum_cols
        ),
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must not have ties."""
    ranked_df = with_running_totals(
        df.selectExpr("*", "1L AS _row"), group_cols, order_by, ["_row"]
    )
    return ranked_df.select(*df.columns, F.col("_row_through").alias(output_col))


def _compute_slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    preceding_window = f"{group_window} ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_totals = sliced_df.groupBy(SLICE_COLUMN, *group_cols).agg(
        *named_columns(**{column: f"sum({column})" for column in sum_cols})
    )
    offsets = slice_totals.selectExpr(
        SLICE_COLUMN,
        *group_cols,
        f"count(*) OVER ({group_window}) AS _slices",
        *(
            f"sum({column}) OVER ({preceding_window}) AS _{column}_before"
            for column in sum_cols
        ),
        *(
            f"sum({column}) OVER ({group_window}) AS _{column}_total"
            for column in sum_cols
        ),
    )
    return offsets.filter("_slices > 1").drop("_slices")
