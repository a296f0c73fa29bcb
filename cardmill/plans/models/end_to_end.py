"""End-to-end pipeline from card events to propensity scores."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.ml.cohort import (
    LABEL,
    ROW_KEY,
    TRAINING_MONTHS,
    filter_cohort,
    has_label,
    in_months,
)
from cardmill.ml.preprocessing import get_fitted_params
from cardmill.ml.training import BOOSTED_TREES, Hyperparameters, predict_score
from cardmill.months import Months, MonthSpec
from cardmill.operators.trailing import HISTORY_MONTHS
from cardmill.plans.features.backfill import backfill
from cardmill.plans.features.modeling import get_attribute_months, modeling_table
from cardmill.plans.models.propensity import PROPENSITY_TREES, SCORE
from cardmill.session import create_wide_row_session
from cardmill.sources.partitioned import PartitionedTable
from cardmill.sources.progress import ProgressLog
from cardmill.sources.tables import read_table
from cardmill.sources.versions import load_model, save_model
from cardmill.workspace import resolve_target_path

log = logging.getLogger(__name__)


def events_to_scores(
    spark: SparkSession,
    data_dir: str,
    training_months: MonthSpec = TRAINING_MONTHS,
    target: str | None = None,
    trees: Hyperparameters = PROPENSITY_TREES,
) -> DataFrame:
    """Build the feature and modelling tables, train the model and score all eligible rows.

    The stages write to `features`, `model_inputs`, `model` and `scores` under `target`. A rerun with the
    same target resumes after the last completed stage, so new data requires a new target.
    """
    caller_session, spark = spark, create_wide_row_session(spark)
    training_months = Months.of(training_months)
    target = resolve_target_path(spark, target, "propensity")
    features_dir = f"{target}/features"
    model_dir = f"{target}/model"
    inputs_table, scores_table = (
        PartitionedTable(spark, f"{target}/{name}")
        for name in ("model_inputs", "scores")
    )
    months = get_attribute_months(read_table(spark, data_dir, "customer_attributes"))

    def build_features() -> None:
        backfill(
            spark,
            data_dir,
            months=months.widened(before=HISTORY_MONTHS),
            target=features_dir,
        )

    def build_inputs() -> None:
        modeling_table(spark, data_dir, months, features_dir, inputs_table.folder.path)

    def train() -> None:
        model = BOOSTED_TREES.fit(
            filter_cohort(inputs_table.read(), training_months, labelled=True), trees
        )
        save_model(spark, model, model_dir, {"learned": get_fitted_params(model)})

    def score() -> None:
        in_training = F.coalesce(in_months(training_months) & has_label(), F.lit(False))
        eligible_df = filter_cohort(inputs_table.read()).withColumn(
            "in_training", in_training
        )
        model = load_model(spark, model_dir)
        scores_table.replace(
            predict_score(model, eligible_df, [*ROW_KEY, LABEL, "in_training"], SCORE)
        )

    progress = ProgressLog(spark, f"{target}/_progress")
    completed_stages = progress.finished()
    stages = {
        "features": build_features,
        "model_inputs": build_inputs,
        "model": train,
        "scores": score,
    }
    for name, run_stage in stages.items():
        if name not in completed_stages:
            log.info("Starting the stage %s", name)
            with progress.working_on([name]):
                run_stage()
    return PartitionedTable(caller_session, scores_table.folder.path).read()
