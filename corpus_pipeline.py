"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and sample.

Each stage takes a session, the previous stage's output and the data directory. Its result is materialized
as Parquet before the next stage reads it, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from cardmill.llm.decontamination import drop_contaminated, find_benchmark_items
from cardmill.llm.jobs import build_quality_rules, read_corpus_table, rebalance
from cardmill.llm.quality import drop_low_quality
from cardmill.llm.secret_scan import redact_secrets
from cardmill.llm.simhash import drop_near_duplicates
from cardmill.workspace import materialize_as_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs, build_quality_rules(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(
        docs, find_benchmark_items(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. Other rows, including those with null text, are unchanged."""
    return redact_secrets(docs, length="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target proportions, returning one row per draw with `n_tokens`, `topic`, `rate` and `copy`."""
    return rebalance(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`. Their tables are written under `spark.checkpoint.dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
