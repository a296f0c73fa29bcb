"""Skew handling for heavily duplicated rows, which hash partitioning would send to a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.operators.skew import HotKeys, Transform, repartition_for_parallelism
from cardmill.workspace import materialize_as_table

# Deduplicated results are re-expanded in chunks of at most this many copies, spread across tasks.
MAX_COPIES_PER_ROW = 10_000


def apply_deduplicated(
    docs: DataFrame, transform: Transform, bundle_rows: int = MAX_COPIES_PER_ROW
) -> DataFrame:
    """Collapse duplicate rows into an `n_copies` count, apply `transform`, and replicate each result that many times.

    `transform` must return one row per input row and preserve `n_copies`. Only rows with hot ids (including null)
    are deduplicated, map-side before the shuffle. If there are no hot ids, the only overhead is one scan of the ids.
    """
    one = F.lit(1).cast("long")
    is_hot = HotKeys.find(docs, ["doc_id"]).is_hot
    if is_hot is None:
        return transform(docs.withColumn("n_copies", one)).drop("n_copies")
    deduplicated_df = materialize_as_table(
        docs.filter(is_hot).groupBy(*docs.columns).agg(F.count("*").alias("n_copies"))
    )
    result_df = materialize_as_table(
        transform(
            docs.filter(~is_hot)
            .withColumn("n_copies", one)
            .unionByName(deduplicated_df)
        )
    )
    chunk_starts = F.expr(f"explode(sequence(1, n_copies, {bundle_rows}))")
    chunks_df = repartition_for_parallelism(
        result_df.filter("n_copies > 1").withColumn("first_copy", chunk_starts),
        "doc_id",
        "first_copy",
    )
    copy_numbers = F.expr(
        f"explode(sequence(first_copy, least(first_copy + {bundle_rows - 1}, n_copies)))"
    )
    replicated_df = chunks_df.withColumn("copy", copy_numbers).drop(
        "first_copy", "copy"
    )
    return result_df.filter("n_copies = 1").unionByName(replicated_df).drop("n_copies")
