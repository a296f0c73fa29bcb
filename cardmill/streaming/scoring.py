"""Streaming model inference on customer-month rows."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.ml.cohort import ROW_KEY, filter_cohort
from cardmill.ml.training import predict_score
from cardmill.plans.models.propensity import SCORE, saved_model
from cardmill.sources.partitioned import BatchTable
from cardmill.sources.streams import read_stream
from cardmill.streaming.ledger import process_available_batches
from cardmill.workspace import resolve_target_path


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Score new eligible rows with the saved model and append each to the score table exactly once."""
    model = saved_model(spark, data_dir, model_dir)
    target = resolve_target_path(spark, target, "scores")
    scores_table = BatchTable(spark, f"{target}/scores")
    eligible_df = filter_cohort(read_stream(spark, data_dir, "model_inputs", target))
    process_available_batches(
        predict_score(model, eligible_df, ROW_KEY, SCORE), target, scores_table.add
    )
    return scores_table.read()
