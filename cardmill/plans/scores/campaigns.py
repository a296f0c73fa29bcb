"""Campaign target lists built from model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.ml.cohort import ROW_KEY, filter_cohort
from cardmill.ml.curves import labelled_scores, compute_roc_points, compute_ks_auc
from cardmill.operators.joins import broadcast_if_small
from cardmill.operators.ranking import with_rank
from cardmill.plans.scores.upkeep import current_scores
from cardmill.sources.tables import read_tables
from cardmill.sources.versions import save_snapshot
from cardmill.workspace import resolve_target_path

CAMPAIGN_KEY = ("model_name", "date_of_data")


def campaign_list(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write ranked lists of eligible customers to target with a limit-increase offer, by model and month.

    A customer is included if their current score is at or above the model's KS cutoff. A model that performs
    no better than random has no cutoff and produces no rows.
    """
    history_df, attributes_df = read_tables(
        spark, data_dir, "score_history", "customer_attributes"
    )
    metrics_df = compute_ks_auc(
        compute_roc_points(labelled_scores(history_df), ["model_name"]), ["model_name"]
    )
    selected_df = (
        current_scores(history_df)
        .join(
            broadcast_if_small(metrics_df.select("model_name", "cutoff")), "model_name"
        )
        .filter("score >= cutoff")
        .join(filter_cohort(attributes_df).select(*ROW_KEY), list(ROW_KEY))
        .select(*CAMPAIGN_KEY, "customer_id", "score")
    )
    ranked_df = with_rank(
        selected_df, CAMPAIGN_KEY, [F.desc("score"), "customer_id"], "list_rank"
    )
    return save_snapshot(
        ranked_df,
        resolve_target_path(spark, target, "campaigns"),
        partition_by=CAMPAIGN_KEY,
    )
