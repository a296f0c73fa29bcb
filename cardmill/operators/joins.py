"""Null-safe joins and as-of joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.settings import BROADCAST_ROWS
from cardmill.workspace import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Each join key appears once in the result.

    Spark reshuffles both sides of a null-safe join, even a side that was just aggregated by the same keys.
    Adaptive query execution needs that shuffle to split a skewed partition.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def assemble_features(
    spine: DataFrame, feature_dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join feature tables onto a base population. Unmatched keys get null features."""
    return reduce(
        lambda acc, feature_df: join_null_safe(acc, feature_df, keys, "left"),
        feature_dfs,
        spine,
    )


def outer_join_populations(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two populations, keeping every key from either side."""
    return join_null_safe(left, right, keys, "full")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(lookup: DataFrame, threshold_multiplier: int = 1) -> DataFrame:
    """Materialize and count a narrow table. Add a broadcast hint if it is small; otherwise leave it to a shuffle join.

    `threshold_multiplier` scales the row limit, for very narrow rows joined to a table that is expensive to shuffle.
    """
    materialized_df = materialize(lookup)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count()
        <= threshold_multiplier * BROADCAST_ROWS.of(lookup.sparkSession)
        else materialized_df
    )


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within: int | None = None,
) -> DataFrame:
    """Join each event to the latest state for its key at or before `time_col`. Unmatched events get nulls.

    The two sides are unioned and sorted rather than joined. Reduce each to one row per key and time first, so
    the number of distinct times bounds the rows a key sends to one task. If that is still too many, as with
    seconds, pass `within` (in units of an integer `time_col`): older states are ignored, and each key is
    partitioned into time buckets of that length.
    """
    value_cols = [
        column for column in states.columns if column not in (*keys, time_col)
    ]
    states = states.select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_state")
    )
    timeline = events.withColumn("_is_event", F.lit(True))
    partition_cols = list(keys)
    if within is not None:
        time_bucket = F.floor(F.col(time_col) / within)
        timeline = timeline.withColumn("_span", time_bucket)
        partition_cols = [*keys, "_span"]
        states = states.withColumn(
            "_span", F.explode(F.array(time_bucket, time_bucket + 1))
        )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(time_col, F.asc_nulls_first("_is_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = union_by_name([timeline, states]).withColumn(
        "_state", F.last("_state", ignorenulls=True).over(running_window)
    )
    state = F.col("_state")
    if within is not None:
        state = F.when(F.col(time_col) - state[time_col] <= within, state)
    state_cols = [state[column].alias(column) for column in value_cols]
    return timeline.filter("_is_event").select(*events.columns, *state_cols)
