"""Tests for benchmark decontamination against a brute-force reference that fingerprints and compares every window."""

import math
import re
from collections import Counter

import pytest

from cardmill.llm import jobs
from cardmill.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from cardmill.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_simhash import distance, reference_simhash


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def shingles_of(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return [" ".join(tokens[start : start + 5]) for start in range(len(tokens) - 4)]


def brute_force_matches(texts, items, min_similarity, radius):
    items = [shingles_of(item) for item in items]
    item_frequency = Counter(shingle for item in items for shingle in set(item))

    def total_weight(shingle_counts):
        return sum(
            count * round(1000 / (1 + math.log(item_frequency[shingle] or 1)))
            for shingle, count in shingle_counts.items()
        )

    for doc_id, shingles in enumerate(map(shingles_of, texts)):
        for item_id, item in enumerate(items):
            matches = []
            for start in range(max(len(shingles) - len(item), 0) + 1):
                window = shingles[start : start + len(item)]
                similarity = total_weight(
                    Counter(window) & Counter(item)
                ) / total_weight(Counter(window) | Counter(item))
                if (
                    similarity >= min_similarity
                    and distance(reference_simhash(window), reference_simhash(item))
                    <= radius
                ):
                    matches.append((similarity, -start))
            if matches:
                yield doc_id, item_id, max(matches)[0], -max(matches)[1]


@pytest.mark.parametrize(
    "session, min_similarity, radius", [("spark", 0.8, 15), ("strained_spark", 0.5, 9)]
)
def test_pruning_and_blocking_match_brute_force(
    request, session, min_similarity, radius
):
    spark = request.getfixturevalue(session)
    template = generate_text(0, 9)
    items = [*(generate_text(size, size) for size in (5, 14, 30, 59, 120)), "ha " * 20]
    items += [f"{template} {generate_text(seed, 21)}" for seed in (1, 2)]
    variants = [
        replace_words(item, *positions)
        for item in items
        for positions in ((), (0,), (0, 1, 2), (12,), (7, 25))
    ]
    texts = [
        f"{generate_text(200 + n, n % 4 * 9)} {text} {generate_text(300 + n, n % 3 * 9)}"
        for n, text in enumerate(variants)
    ]
    texts += [" ".join(items), " ".join(items[3].split()[:55]), "ha " * 50, template]
    matches_df = find_benchmark_items(
        documents(spark, texts),
        benchmark(spark, enumerate(items)),
        5,
        min_similarity,
        radius,
    )
    expected = sorted(brute_force_matches(texts, items, min_similarity, radius))
    assert (
        sorted(
            map(
                tuple,
                matches_df.select("doc_id", "item_id", "similarity", "start").collect(),
            )
        )
        == expected
    )
    assert {similarity == 1 for _, _, similarity, _ in expected} == {True, False}


def test_flags_all_exact_matches_and_only_overlapping_documents_in_sample_corpus(
    spark, small_dir
):
    docs, items = (
        spark.read.parquet(f"{small_dir}/{table}.parquet").collect()
        for table in ("documents", "benchmark")
    )
    exact_match_ids = {
        row.doc_id for row in docs if any(item.text in row.text for item in items)
    }
    benchmark_shingles = {
        shingle for item in items for shingle in shingles_of(item.text)
    }
    overlapping_ids = {
        row.doc_id
        for row in docs
        if len(benchmark_shingles.intersection(shingles_of(row.text))) >= 8
    }
    report = jobs.detect_benchmark_contamination(spark, small_dir).collect()
    assert len(report) == len(docs)
    assert (
        exact_match_ids
        and exact_match_ids
        <= {row.doc_id for row in report if row.contaminated}
        <= overlapping_ids
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 20)
    null_id_item = generate_text(2, 20)
    too_short_items = [(5, None), (6, ""), (7, "One")]
    items_df = benchmark(
        spark,
        [
            (4, item),
            (3, item.upper()),
            (3, item),
            (None, null_id_item),
            *too_short_items,
        ],
    )
    rows = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 50_000)} {item.upper().replace(' ', ' | ')}",
    ]
    rows += [(9, item), (9, item), (9, "clean"), (None, null_id_item), (None, "clean")]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "item_id", "shingles"
    )
    matches_df = find_benchmark_items(
        docs, with_conflicting_columns(items_df, "size", "item")
    ).cache()
    actual = {
        (row.doc_id, row.item_id, row.start, row.end) for row in matches_df.collect()
    }
    assert matches_df.count() == 3 and actual == {
        (6, 3, 50_000, 50_020),
        (9, 3, 0, 20),
        (None, None, 0, 20),
    }
    assert Counter(
        row.contaminated
        for row in build_contamination_report(docs, matches_df).collect()
    ) == {True: 4, False: 8}
    clean_df = drop_contaminated(docs, matches_df)
    assert clean_df.columns == docs.columns
    assert Counter(row.text for row in clean_df.collect()) == Counter(
        [*EDGE_CASE_TEXTS, "clean", "clean"]
    )
    matches_df.unpersist()


@pytest.mark.parametrize(
    "texts, items", [([], [(1, generate_text(1, 20))]), ([generate_text(1, 20)], [])]
)
def test_empty_input_returns_no_matches(spark, texts, items):
    assert find_benchmark_items(
        documents(spark, texts), benchmark(spark, items)
    ).isEmpty()
