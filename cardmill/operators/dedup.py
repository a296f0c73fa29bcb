"""Deduplication of repeated rows and selection of one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Remove duplicate rows. Duplicates may differ in `is_online`, which is true if it is true for any of them."""
    if "is_online" not in transactions.columns:
        return transactions.distinct()
    dedup_cols = transactions.drop("is_online").columns
    return transactions.groupBy(*dedup_cols).agg(
        F.bool_or("is_online").alias("is_online")
    )


def deduplicate_transactions_by_sort(
    transactions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sort-based `deduplicate_transactions` for small `keys` groups. A later window on `keys` reuses the sort."""
    sort_cols = transactions.drop("is_online", *keys).columns
    window = Window.partitionBy(*keys).orderBy(*sort_cols)
    new_cols = {"_is_first": F.row_number().over(window) == F.rank().over(window)}
    if "is_online" in transactions.columns:
        duplicates_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        new_cols["is_online"] = F.bool_or("is_online").over(duplicates_window)
    return transactions.withColumns(new_cols).filter("_is_first").drop("_is_first")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key when sorted by `order_by`.

    Spark also applies the one-row limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def dedup_keep_max(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    tiebreakers: Sequence[str] = (),
    nulls_win: bool = True,
) -> DataFrame:
    """Keep the row with the highest `column` per key, breaking ties by the highest non-null `tiebreakers`."""
    primary_order = (
        F.desc_nulls_first(column) if nulls_win else F.desc_nulls_last(column)
    )
    return latest_per_key(
        df, keys, [primary_order, *map(F.desc_nulls_last, tiebreakers)]
    )
