"""Champion/challenger model evaluation and promotion."""

import hashlib
import json
import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.concurrency import run_concurrently
from cardmill.errors import DataCheckError
from cardmill.ml.cohort import LABEL, ROW_KEY, read_training_cohort
from cardmill.ml.curves import compute_roc_points, compute_ks_auc
from cardmill.ml.training import BOOSTED_TREES, Hyperparameters, predict_score
from cardmill.months import Months, MonthSpec
from cardmill.operators.joins import union_by_name
from cardmill.plans.models.propensity import PROPENSITY_TREES
from cardmill.sources.versions import (
    get_latest_version,
    load_model,
    load_metadata,
    save_model,
)
from cardmill.workspace import resolve_target_path

log = logging.getLogger(__name__)


def model_promotion(
    spark: SparkSession,
    data_dir: str,
    champion_months: MonthSpec = "202401-202404",
    challenger_months: MonthSpec = "202401-202408",
    test_months: MonthSpec = "202409-202410",
    model_dir: str | None = None,
    trees: Hyperparameters = PROPENSITY_TREES,
) -> DataFrame:
    """Train a challenger on newer months and promote it only if it outperforms the champion on held-out months.

    The champion is the latest version in `model_dir`; if there is none, one is trained on `champion_months`. A
    challenger with a strictly higher AUC is saved as the next version, so the champion remains loadable.
    Each comparison is stored under `<model_dir>/contests` with its challenger, both AUCs and the decision, which
    reruns reuse. Returns each test row with the champion, challenger and live model scores.
    """
    model_dir = resolve_target_path(spark, model_dir, "promoted")
    champion_periods, challenger_periods, test_periods = (
        Months.of(months).labels
        for months in (champion_months, challenger_months, test_months)
    )
    params = {
        "months": challenger_periods,
        "test_months": test_periods,
        "trees": dict(trees),
    }
    comparison_dir = f"{model_dir}/contests/{hashlib.sha256(json.dumps(params, sort_keys=True).encode()).hexdigest()[:16]}"
    test_df = read_training_cohort(spark, data_dir, test_periods)

    def fit(months: list[str]) -> PipelineModel:
        return BOOSTED_TREES.fit(read_training_cohort(spark, data_dir, months), trees)

    def get_or_train_champion() -> str:
        return get_latest_version(spark, model_dir) or save_model(
            spark, fit(champion_periods), model_dir, {"months": champion_periods}
        )

    if get_latest_version(spark, comparison_dir) is None:
        trained_periods = (
            load_metadata(spark, model_dir).get("months", [])
            if get_latest_version(spark, model_dir)
            else champion_periods
        )
        if overlap := set(test_periods) & {*trained_periods, *challenger_periods}:
            raise DataCheckError(
                f"A model has learned from the test months {sorted(overlap)}"
            )
        champion_path, challenger = run_concurrently(
            spark, [get_or_train_champion, lambda: fit(challenger_periods)]
        )
        decision = _compare_models(
            {"champion": PipelineModel.load(champion_path), "challenger": challenger},
            test_df,
        )
        save_model(
            spark,
            challenger,
            comparison_dir,
            params | decision | {"champion": champion_path.rpartition("/")[2]},
        )

    metadata = load_metadata(spark, comparison_dir)
    challenger = load_model(spark, comparison_dir)
    champion_path = f"{model_dir}/{metadata['champion']}"
    # Promote only while the champion is still the latest version, so a rerun never supersedes a newer model.
    if metadata["promoted"] and get_latest_version(spark, model_dir) == champion_path:
        save_model(spark, challenger, model_dir, metadata)
    log.info("The contest ended as %s", metadata)

    champion = PipelineModel.load(champion_path)
    live_model = load_model(spark, model_dir)
    models = {"champion": champion, "challenger": challenger, "live": live_model}
    champion_score, challenger_score, live_score = (
        F.max(F.when(F.col("model") == name, F.col("score"))).alias(f"{name}_score")
        for name in models
    )
    grouped_scores = _score_with_models(models, test_df).groupBy(*ROW_KEY, LABEL)
    return grouped_scores.agg(
        champion_score,
        challenger_score,
        F.lit(metadata["promoted"]).alias("promoted"),
        live_score,
    )


def _compare_models(models: Mapping[str, PipelineModel], test_df: DataFrame) -> dict:
    """Return both AUCs and the promotion decision, based on exact pair counts. Promotion requires both classes."""
    metrics = {
        row.model: row
        for row in compute_ks_auc(
            compute_roc_points(_score_with_models(models, test_df), ["model"]),
            ["model"],
        ).collect()
    }
    aucs = {f"{name}_auc": metrics[name].auc if metrics else None for name in models}
    return aucs | {
        "promoted": bool(metrics)
        and metrics["challenger"].lead > metrics["champion"].lead
    }


def _score_with_models(models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    return union_by_name(
        predict_score(model, df, [*ROW_KEY, LABEL]).withColumn("model", F.lit(name))
        for name, model in models.items()
    )
