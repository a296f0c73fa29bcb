"""Tests for repeated passage removal against a brute-force reference that counts every window."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmill.llm import arrays, substrings
from cardmill.llm.arrays import TokenizedTexts
from cardmill.llm.rlz import ReferenceBlock
from cardmill.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_removed_positions(texts, window_size):
    tokenized_texts = [words(text) for text in texts]
    windows_by_text = [
        [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]
        for tokens in tokenized_texts
    ]
    counts = Counter(window for windows in windows_by_text for window in windows)
    return [
        {
            position
            for start, window in enumerate(windows)
            if counts[window] > 1
            for position in range(start, start + window_size)
        }
        for windows in windows_by_text
    ]


def assert_matches_reference(docs, window_size, **options):
    rows = docs.select("doc_id", "text").collect()
    expected = Counter(
        (
            doc_id,
            len(words(text)),
            len(removed),
            " ".join(
                word
                for position, word in enumerate(words(text))
                if position not in removed
            ),
        )
        for (doc_id, text), removed in zip(
            rows,
            reference_removed_positions([row.text for row in rows], window_size),
            strict=True,
        )
    )
    actual = remove_repeated_passages(docs, window_size, **options).collect()
    assert (
        Counter((row.doc_id, row.n_words, row.n_removed, row.text) for row in actual)
        == expected
    )
    assert all(
        sum(end - start for start, end in row.spans) == row.n_removed for row in actual
    )
    return actual


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from("abc"), min_size=1, max_size=40),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 7),
)
def test_rlz_spans_cover_exactly_the_repeated_windows(passages, window_size):
    texts = [" ".join(passage) for passage in passages]
    covered_positions = [set() for _ in texts]
    for passage_index, start, end in zip(
        *ReferenceBlock(TokenizedTexts.of(pa.array(texts))).repeated_spans(window_size),
        strict=True,
    ):
        covered_positions[passage_index] |= set(range(start, end))
    assert covered_positions == reference_removed_positions(texts, window_size)


def test_finds_match_spanning_greedy_parse_boundary():
    passage_indices, starts, ends = ReferenceBlock(
        TokenizedTexts.of(pa.array(["a b c d e", "a b c", "b c d e"]))
    ).repeated_spans(4)
    assert sorted(zip(passage_indices, starts, ends, strict=True)) == [
        (0, 1, 5),
        (2, 0, 4),
    ]


def test_removes_injected_passages_and_handles_edge_case_rows(spark):
    passage = generate_text(1, 60)
    min_length_text = generate_text(2, 35)
    too_short_text = generate_text(3, 34)
    long_text = generate_text(4, 30_000)
    texts = [
        f"{generate_text(5, 20)} {passage} {generate_text(6, 20)}",
        f"{generate_text(7, 3)}\n{passage.replace(' ', chr(9))}",
        f"{min_length_text} {generate_text(8, 10)} {min_length_text}",
        f"{too_short_text} one",
        f"two {too_short_text}",
        passage.upper(),
        "la " * 36,
        long_text,
        replace_words(long_text, 10, 20_000, 20_020),
        *EDGE_CASE_TEXTS,
    ]
    duplicate_and_null_id_rows = [
        (50, generate_text(9, 40)),
        (50, generate_text(9, 40)),
        (50, generate_text(10, 40)),
        (None, min_length_text),
        (None, too_short_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts + duplicate_and_null_id_rows),
        "spans",
        "block",
        "n_words",
    )
    results_by_id = {row.doc_id: row for row in assert_matches_reference(docs, 35)}
    assert [tuple(span) for span in results_by_id[0].spans] == [(20, 80)]
    assert [results_by_id[doc_id].n_removed for doc_id in range(1, 7)] == [
        60,
        70,
        0,
        0,
        0,
        36,
    ]


def test_high_frequency_passage_fallback_matches_reference(strained_spark):
    rng = random.Random(0)
    common_passage = generate_text(1, 30)
    texts_with_passage = [
        f"{generate_text(seed, 6, 3)} {common_passage} {generate_text(-seed, 6, 3)}"
        for seed in range(300)
    ]
    low_entropy_texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)
    ]
    docs = documents(
        strained_spark, [*texts_with_passage, *low_entropy_texts, "z " * 3000]
    )
    assert_matches_reference(docs, 12, anchor_words=3, max_occurrences=20)


def test_rebatching_never_splits_a_block(monkeypatch):
    monkeypatch.setattr(arrays, "TEXT_BYTES_AT_ONCE", 60)
    block_ids = np.sort(np.random.default_rng(0).zipf(1.3, 400))
    input_batches = pa.table(
        {"block": block_ids, "text": ["some words"] * len(block_ids)}
    ).to_batches(max_chunksize=17)
    block_ids_by_batch = [
        batch["block"].to_pylist()
        for batch in substrings._rebatch_by_block(iter(input_batches))
    ]
    assert sum(block_ids_by_batch, []) == block_ids.tolist()
    assert len(block_ids_by_batch) > 10 and sum(
        len(set(ids)) for ids in block_ids_by_batch
    ) == len(set(block_ids))


def test_texts_are_shuffled_once(spark, tiny_dir):
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )
    cleaned_df.collect()
    plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert plan.count("FileScan parquet [doc_id") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_zero_min_words_raises_value_error(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), min_words=0)
