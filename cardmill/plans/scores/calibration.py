"""Calibration of model scores to take-up rates that are comparable across models."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.ml.curves import labelled_scores
from cardmill.ml.isotonic import apply_calibration, fit_isotonic_calibration
from cardmill.plans.scores.evaluation import MODEL_KEY
from cardmill.plans.scores.upkeep import SCORE_KEY, current_scores
from cardmill.sources.tables import read_table
from cardmill.sources.versions import load_snapshot, save_snapshot
from cardmill.workspace import resolve_target_path


def calibrate_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit and save each model's isotonic (non-decreasing) mapping from score to observed take-up rate."""
    mapping_df = fit_isotonic_calibration(
        labelled_scores(read_table(spark, data_dir, "score_history")), MODEL_KEY
    )
    return save_snapshot(mapping_df, resolve_target_path(spark, target, "calibration"))


def expected_take_up(
    spark: SparkSession, data_dir: str, calibration: str | None = None
) -> DataFrame:
    """Add the calibrated take-up rate to every current score, labelled or not.

    `calibration` is the target path of a previous `calibrate_scores` run. If omitted, the mapping is fitted first.
    """
    mapping_df = (
        load_snapshot(spark, calibration)
        if calibration
        else calibrate_scores(spark, data_dir)
    )
    scores_df = current_scores(read_table(spark, data_dir, "score_history")).select(
        *SCORE_KEY, "score"
    )
    return apply_calibration(scores_df, mapping_df, MODEL_KEY)
