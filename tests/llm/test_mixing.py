"""Tests for mixing to target shares against a NumPy implementation of raking (iterative proportional fitting)."""

import logging
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmill.llm import jobs
from cardmill.llm.mixing import (
    TemperedTarget,
    fit_sampling_rates,
    mix_to_targets,
    sample_at_rates,
)
from cardmill.llm.topics import classify_topic
from cardmill.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns

CORPUS_SCHEMA = (
    "doc_id long, text string, source int, lang int, topic int, n_tokens long"
)
TARGETS = {
    "source": {0: 5, 1: 3, 2: 2},
    "lang": TemperedTarget(0),
    "topic": TemperedTarget(0.5),
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)

    def make_row(doc_id, source):
        lang = int(rng.random() < 0.15 + 0.2 * source)
        topic = rng.choice([0, 0, 0, 1])
        return doc_id, "", source, lang, topic, rng.randrange(50 + 50 * source)

    return [
        make_row(*id_and_source)
        for id_and_source in enumerate(rng.choices(range(3), [8, 3, 1], k=30_000))
    ]


def sum_tokens_by_cell(rows):
    token_counts = np.zeros((3, 2, 2))
    for _, _, *cell, n_tokens in rows:
        token_counts[tuple(cell)] += n_tokens
    return token_counts


def reference_raked_shares(token_counts):
    margins = [np.array([5.0, 3, 2]), np.ones(2), np.sqrt(token_counts.sum((0, 1)))]
    shares = token_counts.copy()
    for axis in [2, 1, 0] * 100:
        other_axes = tuple({0, 1, 2} - {axis})
        shares *= np.expand_dims(
            margins[axis] / margins[axis].sum(), other_axes
        ) / shares.sum(other_axes, keepdims=True)
    return shares


def test_rates_and_sample_match_raking_reference(spark, rows):
    docs = create_local_df(spark, rows, CORPUS_SCHEMA)
    token_counts = sum_tokens_by_cell(rows)
    rates_df = fit_sampling_rates(docs, TARGETS, token_share=0.6)
    expected = dict(
        np.ndenumerate(
            reference_raked_shares(token_counts)
            * 0.6
            * token_counts.sum()
            / token_counts
        )
    )
    assert {tuple(row.levels): row.rate for row in rates_df.collect()} == pytest.approx(
        expected, 1e-5
    )

    sample, repartitioned_sample = (
        sample_at_rates(df, rates_df).collect() for df in (docs, docs.repartition(5))
    )
    sampled_counts = sum_tokens_by_cell(row[:6] for row in sample)
    assert sampled_counts.sum() == pytest.approx(0.6 * token_counts.sum(), rel=0.02)
    np.testing.assert_allclose(
        sampled_counts / sampled_counts.sum(),
        reference_raked_shares(token_counts),
        atol=0.006,
    )
    assert max(row.copy for row in sample) > 1 and sorted(sample) == sorted(
        repartitioned_sample
    )


def test_join_based_raking_matches_default_rates(spark, strained_spark, rows):
    targets = {"source": TARGETS["source"], "lang": TemperedTarget(0.5)}
    default_rates, join_based_rates = (
        dict(
            fit_sampling_rates(
                create_local_df(session, rows, CORPUS_SCHEMA), targets, max_sweeps=2
            )
            .select("levels", "rate")
            .collect()
        )
        for session in (spark, strained_spark)
    )
    assert join_based_rates == pytest.approx(default_rates, 1e-9)


def test_conflicting_targets_log_warning_and_prioritize_first_target(spark, caplog):
    docs = create_local_df(
        spark, [(1, "", 0, 0, 0, 100), (2, "", 1, 1, 0, 100)], CORPUS_SCHEMA
    )
    with caplog.at_level(logging.WARNING):
        rates_df = fit_sampling_rates(
            docs,
            {"source": {0: 3, 1: 1}, "lang": TemperedTarget(0)},
            token_share=1,
            max_sweeps=5,
        )
    assert sorted(row.rate for row in rates_df.collect()) == [0.5, 1.5]
    assert "cannot meet all targets" in caplog.text


def test_handles_edge_case_rows(spark):
    rows = [(None, None, None, None, 0, 10)] * 2 + [
        (1, "x" * 10**6, 0, 0, 0, 20),
        (2, "", 0, 0, 0, None),
    ]
    rows += [(3, "unlisted", 1, 0, 0, 40), (4, "no tokens", 2, 0, 0, -5)]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, CORPUS_SCHEMA),
        "rate",
        "levels",
        "share",
        "uniform",
    )
    mixed_df = mix_to_targets(
        docs,
        {"source": {None: 1, 0: 3, 2: 9, 7: 9}, "topic": TemperedTarget(1)},
        token_share=1,
    )
    assert mixed_df.columns == [*docs.columns, "copy"]
    assert Counter((row.doc_id, row.rate) for row in mixed_df.collect()) == {
        (None, 1.0): 2,
        (1, 3.0): 3,
        (2, 3.0): 3,
    }
    assert mix_to_targets(create_local_df(spark, [], CORPUS_SCHEMA), TARGETS).isEmpty()


def test_selects_topic_with_most_keyword_matches(spark):
    texts = [
        "",
        "the court fined the bank for its loan",
        "law law law api server",
        "doctor law",
    ]
    words_df = create_local_df(
        spark, [(text.split(),) for text in texts], "words array<string>"
    )
    topics = [
        topic for (topic,) in words_df.select(classify_topic(F.col("words"))).collect()
    ]
    assert topics == ["general", "finance", "software", "health"]


def test_rebalances_sample_corpus_without_python_udfs(spark, small_dir):
    sample_df = jobs.draw_balanced_sample(spark, small_dir)
    tokens_by_lang = dict(sample_df.groupBy("lang").sum("n_tokens").collect())
    assert 0.4 < tokens_by_lang["en"] / sum(tokens_by_lang.values()) < 0.56
    assert "Python" not in sample_df._jdf.queryExecution().executedPlan().toString()
