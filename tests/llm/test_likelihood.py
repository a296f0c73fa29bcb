"""Tests for language-model scoring against a pure-Python implementation of the formulas."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmill.llm import jobs
from cardmill.llm.arrays import TokenizedTexts, sizes_to_offsets
from cardmill.llm.automaton import BackoffAutomaton, TokenStream
from cardmill.llm.likelihood import score_documents
from cardmill.llm.packing import encode_delta_varints, decode_delta_varints
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_scores(rows, order, prior):
    tokenized_texts = [
        [" start", *words(lower_ascii(text)), " end"] for _, text, _ in rows
    ]
    counts = Counter(
        tuple(tokens[start : start + length])
        for tokens, (*_, is_training) in zip(tokenized_texts, rows, strict=True)
        if is_training
        for length in range(1, order + 1)
        for start in range(len(tokens) - length + 1)
    )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (" start",)
    ]
    unigram_mass = sum(unigram_counts) + len(unigram_counts) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_mass
        weight = prior * max(counts[ngram[:-1]], 1) ** 0.75
        return (counts[ngram] + weight * probability(ngram[1:])) / (
            counts[ngram[:-1]] + weight
        )

    for tokens, (doc_id, *_) in zip(tokenized_texts, rows, strict=True):
        ngrams = [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]
        yield (
            -1 if doc_id is None else doc_id,
            len(ngrams),
            sum(counts[ngram[-1:]] > 0 for ngram in ngrams),
            sum(unigram_counts),
            sum(math.log10(probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(probability(ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_scores_match_smoothed_reference(spark, order):
    texts = [
        *(generate_text(seed, 10 * seed, 12) for seed in range(30)),
        generate_text(0, 20_000, 40),
        "x" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *texts,
        (98, "A b a B"),
        (98, "A b a B"),
        (99, "never seen a b"),
        (None, "a b c"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "batch", "is_training", "score"
    )
    is_training = F.col("doc_id") % 3 != 0
    expected = reference_scores(
        docs.select("doc_id", "text", is_training).collect(), order, 2.5
    )
    scored_df = score_documents(
        docs, is_training, order, prior=2.5, batch_ngrams=4000
    ).fillna({"doc_id": -1})
    actual = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
    ).collect()
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-10)


@pytest.mark.parametrize("history", ["", "a", "a b", "b b", "a new", "c a a"])
def test_next_token_probabilities_sum_to_one(history):
    training_texts = ["a b a c", "a a b", "c b"]
    next_words = ["a", "b", "c", "unknown", ""]
    stream = TokenStream.of(
        pa.array([*training_texts, *(f"{history} {word}" for word in next_words)])
    )
    positions, ngrams = map(np.concatenate, zip(*stream.ngrams(3), strict=True))
    counts = np.bincount(
        np.unique(ngrams, return_inverse=True)[1],
        positions < stream.bounds[len(training_texts)],
    )
    log_probs = BackoffAutomaton(
        stream, counts, unigram_mass=12 + 4 + 1, order=3, prior=2
    ).traverse()
    next_token_positions = (
        stream.bounds[len(training_texts) : -1] + 1 + len(history.split())
    )
    assert (10 ** log_probs[next_token_positions]).sum() == pytest.approx(1)


def test_ngram_model_outperforms_baseline_on_held_out_documents(spark, small_dir):
    held_out_df = jobs.document_likelihoods(spark, small_dir).filter("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_documents(documents(spark, ["a b", None]), F.lit(False))
    assert to_sorted_tuples(
        scored_df, "n_tokens", "n_known", "train_tokens", "score"
    ) == [(1, 0, 0, 0), (3, 0, 0, 0)]


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), F.lit(True)).isEmpty()


@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted), min_size=1)
)
def test_delta_varint_encoding_round_trip(sorted_lists):
    values = np.array(sum(sorted_lists, []), np.uint64)
    offsets = sizes_to_offsets([len(sublist) for sublist in sorted_lists])
    decoded_values, decoded_offsets = decode_delta_varints(
        pa.chunked_array([encode_delta_varints(values, offsets)])
    )
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@given(st.lists(st.text("ab\x00é \n", max_size=40), min_size=2))
def test_word_hashes_are_consistent_and_collision_free(texts):
    tokenized = TokenizedTexts.of(pa.array(texts).slice(1))
    assert tokenized.values.to_pylist() == [
        word for text in texts[1:] for word in words(text)
    ]
    pairs = set(zip(tokenized.values.to_pylist(), tokenized.hashes(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
