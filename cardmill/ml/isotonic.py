"""Exact isotonic regression of the label on the score, for many groups at once.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each slice of the sorted
scores is therefore pooled independently, and the few remaining blocks are then pooled across neighbouring slices.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions.numbers import clip
from cardmill.functions.sql_text import named_columns
from cardmill.ml.curves import count_classes_by_score
from cardmill.operators.joins import broadcast_if_small, join_as_of
from cardmill.operators.ranking import SLICE_COLUMN, assign_range_slices
from cardmill.settings import SHUFFLE_PARTITIONS

_SLICES_PER_MERGE = 256
_LOOKUP_BUCKETS = 4096


def fit_isotonic_calibration(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's distinct scores with `n_rows`, `n_positive` and a non-decreasing `calibrated_score`."""
    counts_df = count_classes_by_score(df, group_cols).selectExpr(
        *group_cols,
        "score",
        "positives + negatives AS n_rows",
        "positives AS n_positive",
    )
    points_df = assign_range_slices(counts_df, [*group_cols, "score"])
    blocks_df = _pool_adjacent_violators(
        _merge_non_increasing_runs(points_df, group_cols).withColumn(
            "last_slice", F.col(SLICE_COLUMN)
        ),
        group_cols,
        1,
    )
    span = 1
    while span < SHUFFLE_PARTITIONS.of(df.sparkSession):
        span *= _SLICES_PER_MERGE
        blocks_df = _pool_adjacent_violators(blocks_df, group_cols, span)
    steps_df = blocks_df.selectExpr(
        *group_cols,
        "score",
        "n_positive / n_rows AS calibrated_score",
        f"explode(sequence({SLICE_COLUMN}, last_slice)) AS {SLICE_COLUMN}",
    )
    return join_as_of(points_df, steps_df, [SLICE_COLUMN, *group_cols], "score").drop(
        SLICE_COLUMN
    )


def apply_calibration(
    scores_df: DataFrame, mapping_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the `calibrated_score` of the nearest mapped score at or below each finite `score`, or else of the lowest.

    The result is null for groups without a mapping. The mapping is reduced to its few steps, which are exploded
    into the score buckets they cover, so the range join only compares a row with the steps in its own bucket.
    """
    step_window = Window.partitionBy(*group_cols).orderBy("calibrated_score")
    step_starts_df = mapping_df.groupBy(*group_cols, "calibrated_score").agg(
        F.min("score").alias("start")
    )
    steps_df = step_starts_df.select(
        *(F.col(column).alias(f"step_{column}") for column in group_cols),
        "calibrated_score",
        F.when(F.row_number().over(step_window) == 1, -math.inf)
        .otherwise(F.col("start"))
        .alias("low"),
        F.lead("start", default=math.inf).over(step_window).alias("high"),
    )
    lookup_df = broadcast_if_small(
        steps_df.withColumn(
            "cell", F.explode(F.sequence(_score_bucket("low"), _score_bucket("high")))
        )
    )
    group_conditions = [
        F.col(column) == F.col(f"step_{column}") for column in group_cols
    ]
    range_conditions = [
        _score_bucket("score") == F.col("cell"),
        F.expr("score >= low AND score < high"),
    ]
    return scores_df.join(
        lookup_df, group_conditions + range_conditions, "left"
    ).select(*scores_df.columns, "calibrated_score")


def _score_bucket(score_col: str) -> Column:
    return F.floor(clip(score_col, 0.0, 1.0) * _LOOKUP_BUCKETS)


def _merge_non_increasing_runs(
    points_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent points in a slice whose positive rates do not increase. PAVA always pools them into one block."""
    slice_window = Window.partitionBy(SLICE_COLUMN, *group_cols).orderBy("score")
    positive_rate = F.col("n_positive") / F.col("n_rows")
    flagged_df = points_df.withColumn(
        "rises", positive_rate > F.lag(positive_rate).over(slice_window)
    )
    grouped_runs = flagged_df.withColumn(
        "run", F.count_if("rises").over(slice_window)
    ).groupBy(SLICE_COLUMN, *group_cols, "run")
    return grouped_runs.agg(
        *named_columns(
            score="min(score)", n_rows="sum(n_rows)", n_positive="sum(n_positive)"
        )
    ).drop("run")


def _pool_adjacent_violators(
    blocks_df: DataFrame, group_cols: Sequence[str], span: int
) -> DataFrame:
    """Merge blocks within each run of `span` slices until positive rates increase. A block keeps its lowest score."""

    # Nested so that it is pickled by value and executors do not need this library installed.
    def pool_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by("score")
        starts, row_counts, positive_counts = [], [], []
        input_counts = (
            table[column].to_numpy().tolist() for column in ("n_rows", "n_positive")
        )
        for start, (n_rows, n_positive) in enumerate(zip(*input_counts, strict=True)):
            while (
                starts and positive_counts[-1] * n_rows >= n_positive * row_counts[-1]
            ):
                start, n_rows, n_positive = (
                    starts.pop(),
                    n_rows + row_counts.pop(),
                    n_positive + positive_counts.pop(),
                )
            starts.append(start)
            row_counts.append(n_rows)
            positive_counts.append(n_positive)
        ends = [start - 1 for start in [*starts[1:], len(table)]]
        merged_columns = {
            "n_rows": row_counts,
            "n_positive": positive_counts,
            "last_slice": table["last_slice"].take(ends),
        }
        return pa.table(table.take(starts).to_pydict() | merged_columns, table.schema)

    runs_df = blocks_df.withColumn("run", F.expr(f"{SLICE_COLUMN} div {span}"))
    return runs_df.groupBy(*group_cols, "run").applyInArrow(
        pool_blocks, runs_df.schema.toNullable()
    )
