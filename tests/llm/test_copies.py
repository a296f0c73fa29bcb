"""Tests for heavily duplicated rows (same id and text), using synthetic documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmill.llm.copies import apply_deduplicated
from cardmill.llm.likelihood import score_documents
from cardmill.llm.substrings import remove_repeated_passages
from tests.compare import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_likelihood import reference_scores
from tests.llm.test_substrings import reference_removed_positions

DUPLICATED_TEXT = generate_text(1, 60)
MASS_DUPLICATE_ROWS = [
    (50, DUPLICATED_TEXT),
    (51, "too short to lose a word"),
    (None, generate_text(2, 35)),
] * 150
ROWS = [
    *EDGE_CASE_TEXTS,
    *MASS_DUPLICATE_ROWS,
    (50, generate_text(3, 40)),
    (None, None),
    (60, f"{generate_text(4, 20)} {DUPLICATED_TEXT} {generate_text(5, 20)}"),
]


@pytest.fixture
def docs(strained_spark):
    return documents(strained_spark, ROWS)


def test_duplicates_are_computed_once_and_restored_across_partitions(docs):
    def check_copy_counts(deduplicated_df):
        assert to_sorted_tuples(
            deduplicated_df.filter("n_copies > 1"), "doc_id", "n_copies"
        ) == [(None, 150), (50, 150), (51, 150)]
        return deduplicated_df

    restored_df = apply_deduplicated(docs, check_copy_counts, bundle_rows=7)
    assert to_sorted_tuples(restored_df, "doc_id", "text") == to_sorted_tuples(
        docs, "doc_id", "text"
    )
    rows_with_partition_id = restored_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert (
        len({row.task for row in rows_with_partition_id if row.text == DUPLICATED_TEXT})
        > 3
    )


def test_deduplication_preserves_removed_word_counts(docs):
    removed_positions = reference_removed_positions(
        [row.text for row in docs.collect()], 35
    )
    assert sorted(
        row.n_removed for row in remove_repeated_passages(docs).collect()
    ) == sorted(map(len, removed_positions))


def test_deduplication_preserves_training_counts(docs):
    is_training = ~F.col("doc_id").eqNullSafe(51)
    expected = reference_scores(
        docs.select("doc_id", "text", is_training).collect(), 3, 2.5
    )
    scored_df = score_documents(docs, is_training, order=3, prior=2.5).fillna(
        {"doc_id": -1}
    )
    actual = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
    ).collect()
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-10)
