"""Tests for the fitted preprocessing stages and cross-validation folds."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from cardmill.errors import DataCheckError
from cardmill.ml.preprocessing import (
    MAX_LEVELS,
    MissingValueImputer,
    IndicatorEncoder,
    OutlierCapper,
    Standardizer,
)
from cardmill.ml.training import BOOSTED_TREES, MODEL_INPUTS, build_category_steps
from cardmill.plans.inputs.cohort import stratified_folds
from cardmill.plans.steps.inputs import (
    education_indicators,
    input_vectors,
    prepared_inputs,
    training_rows,
)
from cardmill.sources.tables import create_local_df
from cardmill.sources.versions import load_model, save_model
from tests.compare import assert_same_rows, to_sorted_tuples, run_sql


@pytest.mark.parametrize(
    ("step", "training", "given", "expected"),
    [
        (
            MissingValueImputer({"x": "max"}),
            [3, None, 9, math.inf],
            [None, math.nan, -math.inf, 20],
            [9, 9, 9, 20],
        ),
        (MissingValueImputer({"x": "mean"}), [3, math.nan, 9], [None, 1], [6, 1]),
        (MissingValueImputer({"x": 0}), [3], [None], [0]),
        (MissingValueImputer({"x": "max"}), [None], [None, 2], [None, 2]),
        (MissingValueImputer({"x": "max"}, fallback=0.0), [None], [None], [0]),
        (
            OutlierCapper(["x"]),
            [1, 2, 3, 10],
            [-5, 2, 10, None],
            [-2.75, 2, 9.25, None],
        ),
        (OutlierCapper(["x"]), [0, 0, 0, 0, 100], [100, -1], [0, 0]),
        (OutlierCapper(["x"], percentile=0), [0, 10], [99], [25]),
        (Standardizer(["x"]), [1, 3], [1, 3], [-1, 1]),
        (Standardizer(["x"]), [0.1] * 7, [0.1], [0]),
    ],
)
def test_stage_transforms_with_fitted_statistics(
    spark, step, training, given, expected
):
    training, given = (
        create_local_df(spark, [(x,) for x in values], "x double")
        for values in (training, given)
    )
    assert [row.x for row in step.fit(training).transform(given).collect()] == expected


def test_encodes_unknown_education_as_category_and_unseen_value_as_zeros(spark):
    train_df, test_df = (
        create_local_df(spark, [(x,) for x in xs], "education int")
        for xs in ([4, 99], [None, 4, 7])
    )
    encoded_df = (
        Pipeline(stages=build_category_steps()).fit(train_df).transform(test_df)
    )
    assert encoded_df.columns == ["education", "education_4", "education_9999"]
    assert to_sorted_tuples(encoded_df) == [("4", 1, 0), ("7", 0, 0), ("9999", 0, 1)]


def test_encoder_rejects_high_cardinality_column(spark):
    with pytest.raises(DataCheckError, match="too many"):
        IndicatorEncoder("id").fit(spark.range(MAX_LEVELS + 1))


def test_saved_pipeline_uses_builtin_stages_and_preserves_output(
    spark, messy_dir, tmp_path
):
    cohort = training_rows(spark, messy_dir)
    fitted_model = BOOSTED_TREES.fit_preparation(cohort)
    save_model(spark, fitted_model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert {type(stage) for stage in loaded_model.stages} == {
        SQLTransformer,
        VectorAssembler,
    }
    before, after = (
        model.transform(cohort).select("features").collect()
        for model in (fitted_model, loaded_model)
    )
    assert before == after
    assert np.isfinite([row.features.toArray() for row in after]).all()


def test_feature_vectors_contain_preprocessed_inputs_in_order(spark, tiny_dir):
    expected = run_sql("FROM ${apply_preprocessing}", tiny_dir)
    scoring_filter = "date_of_data BETWEEN '202401' AND '202407'"
    assert_same_rows(prepared_inputs(spark, tiny_dir).filter(scoring_filter), expected)
    expected_by_key = {
        (row["customer_id"], row["date_of_data"]): row for row in expected.to_pylist()
    }
    entries = input_vectors(spark, tiny_dir).filter(scoring_filter).collect()
    assert len(entries) == len(expected_by_key) * len(MODEL_INPUTS)
    assert [row.value for row in entries] == pytest.approx(
        [expected_by_key[row[:2]][row.feature] for row in entries]
    )


def test_education_is_one_hot_encoded_in_every_training_row(spark, messy_dir):
    for row in education_indicators(spark, messy_dir).collect():
        assert sum(row[3:]) == row[f"education_{row.education}"] == 1
