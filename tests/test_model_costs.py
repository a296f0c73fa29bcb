"""Check that model training and scoring avoid unnecessary compute and memory use."""

import re
import threading

import pytest
from pyspark.ml.classification import GBTClassifier

from cardmill.ml.cohort import ROW_KEY, TRAINING_MONTHS, read_training_cohort
from cardmill.ml.training import BOOSTED_TREES, predict_score
from cardmill.sources.versions import load_model, save_model

# The JVM interprets methods with more bytes of bytecode than this instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def cohort(spark, small_dir):
    return read_training_cohort(spark, small_dir, TRAINING_MONTHS)


@pytest.fixture(scope="module")
def model_dir(spark, cohort, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    save_model(spark, BOOSTED_TREES.fit(cohort, {"n_trees": 2, "max_depth": 2}), path)
    return path


@pytest.fixture
def fits(monkeypatch):
    """Record the thread ID and number of trees for each `GBTClassifier.fit` call."""
    calls, original_fit = [], GBTClassifier.fit

    def spy_fit(classifier, df):
        calls.append((threading.get_ident(), classifier.getMaxIter()))
        return original_fit(classifier, df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    return calls


def test_saved_model_codegen_stays_within_jit_limit_in_untuned_session(
    spark, small_dir, model_dir, capsys
):
    untuned_spark = spark.newSession()
    untuned_spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    cohort_df = read_training_cohort(untuned_spark, small_dir, TRAINING_MONTHS)
    predict_score(load_model(untuned_spark, model_dir), cohort_df, ROW_KEY).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT
