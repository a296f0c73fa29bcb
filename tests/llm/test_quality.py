"""Tests for the quality rules and the rule cascade. The low-quality texts and insults are synthetic."""

import os
import time
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from cardmill.llm import jobs
from cardmill.llm.quality import (
    apply_rules,
    order_rules_by_efficiency,
    drop_low_quality,
    evaluate_quality,
    learn_insults,
    profile_rules,
)
from cardmill.llm.quality_rules import (
    QUALITY_RULES,
    TextMetrics,
    Rule,
    build_rules_with_insults,
)
from cardmill.sources.tables import create_local_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_substrings import reference_removed_positions

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = generate_text(1, 200)
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": "\nAccept cookies\n".join(
        generate_text(seed, 30) for seed in range(8)
    ),
    "odd_word_length": generate_text(1, 40).replace("w", "w" * 12),
    "many_symbols": CLEAN_TEXT.replace(" ", " | "),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "abusive": f"You idiot, {generate_text(1, 100)} MORON!",
}


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(count - 1 for count in Counter(lines).values()),
        len(reference_removed_positions([text], 8)[0]),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a a a a a ", "é#\n", "\n", "\r\n", "\x0b", "\xa0", "\x1c", "<|"]
        )
    ).map("".join)
)
def test_text_metrics_match_reference(text):
    assert tuple(TextMetrics(text)[name] for name in COUNT_COLUMNS) == reference_counts(
        text
    )


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    docs = documents(
        spark,
        [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, f"Take out the trash. {CLEAN_TEXT}"],
    )
    for rules in (QUALITY_RULES, QUALITY_RULES[::-1]):
        results = apply_rules(docs, rules).orderBy("doc_id").collect()
        assert [row.rejected_by for row in results] == [*LOW_QUALITY_TEXTS, None, None]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def with_cpu_delay(result):
        deadline = time.thread_time() + 0.002
        while time.thread_time() < deadline:
            pass
        return result

    rules = [
        Rule("never", lambda metrics: False),
        Rule("slow_and_rare", lambda metrics: with_cpu_delay(metrics["n_words"] < 10)),
        Rule(
            "slow_and_frequent", lambda metrics: with_cpu_delay(metrics["n_words"] < 90)
        ),
        Rule("cheap_and_rare", lambda metrics: metrics["n_words"] < 20),
    ]
    profiles = profile_rules(
        documents(spark, [generate_text(size, size) for size in range(100)]), rules
    )
    assert [profile.rejection_rate for profile in profiles] == [0, 0.1, 0.9, 0.2]
    assert [rule.name for rule in order_rules_by_efficiency(profiles)] == [
        rule.name for rule in reversed(rules)
    ]


def test_rules_short_circuit_on_first_rejection(spark):
    rules = [
        Rule("always", lambda metrics: True),
        Rule("broken", lambda metrics: 1 / 0),
    ]
    assert (
        apply_rules(documents(spark, [CLEAN_TEXT]), rules).first().rejected_by
        == "always"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 200_000),
        (8, CLEAN_TEXT),
        (8, CLEAN_TEXT),
        (None, CLEAN_TEXT),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    results = evaluate_quality(docs, measures=COUNT_COLUMNS).collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in results] == [
        reference_counts(row.text) for row in results
    ]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 6, 8, 8)
    ]
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_learns_insults_from_distinct_texts_ignoring_duplicates(spark):
    toxic_texts = [
        f"{generate_text(seed, 40)} Grébbish! {generate_text(100 + seed, 40)} the"
        for seed in range(10, 16)
    ] + [CLEAN_TEXT] * 50
    non_toxic_texts = [
        f"the {generate_text(20, 40)}",
        f"the {generate_text(21, 40)}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*toxic_texts, *non_toxic_texts, (None, "grébbish")]),
        "toxic",
        "word",
        "next",
    )
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + non_toxic_texts))
    ]
    labels = create_local_df(
        spark,
        [*label_rows, (0, 0), (1, None), (None, 0), (999, 1)],
        "doc_id long, toxic int",
    )
    assert learn_insults(docs, labels) == ["grébbish"]
    assert learn_insults(docs, labels, labelled_rows=4) == []
    assert (
        learn_insults(docs, labels.limit(0))
        == learn_insults(docs.limit(0), labels)
        == []
    )


def test_learned_insults_detect_held_out_toxic_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (
        jobs.read_corpus_table(spark, data_dir, table)
        for table in ("documents", "labels")
    )
    rules = build_rules_with_insults(
        learn_insults(docs, labels.filter("doc_id % 4 != 0"))
    )
    held_out_df = docs.join(labels.filter("doc_id % 4 = 0 AND quality = 1"), "doc_id")
    outcome_counts = Counter(
        to_sorted_tuples(apply_rules(held_out_df, rules), "toxic", "rejected_by")
    )
    assert outcome_counts[1, None] <= 0.05 * outcome_counts[1, "abusive"]
    assert outcome_counts[0, "abusive"] <= 0.002 * outcome_counts[0, None]


def test_quality_results_agree_with_sample_corpus_labels(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    results = (
        jobs.evaluate_document_quality(spark, small_dir)
        .join(labels, "doc_id")
        .collect()
    )
    assert not any(row.kept and row.base_failed for row in results)
    good_doc_kept_flags = [
        row.kept
        for row in results
        if row.quality and not row.toxic and not row.base_failed
    ]
    bad_doc_kept_flags = [row.kept for row in results if not row.quality or row.toxic]
    assert sum(good_doc_kept_flags) >= 0.9 * len(good_doc_kept_flags) and sum(
        bad_doc_kept_flags
    ) <= 0.3 * len(bad_doc_kept_flags)
