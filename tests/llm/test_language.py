"""Tests for language identification against a pure-Python n-gram ranking and on held-out documents."""

from collections import Counter
from itertools import groupby

from cardmill.llm import jobs
from cardmill.llm.language import identify_language, learn_profiles
from cardmill.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

# Synthetic sentences.
LABELLED_TEXTS = [
    ("en", "The weather is nice and the children are playing in the garden."),
    ("en", "They thought that nothing would change."),
    ("de", "Das Wetter ist schön und die Kinder spielen im Garten."),
    ("ru", "Погода хорошая, и дети играют в саду."),
]


def rank_ngrams(texts, profile_size):
    tokens = [
        "".join(chars)
        for text in texts
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    ]
    ngrams = (
        f" {token} "[start : start + n]
        for token in tokens
        for n in (1, 2, 3)
        for start in range(len(token) + 3 - n)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def nearest(text, profile_size):
    text_profile = rank_ngrams([text or ""], profile_size)
    if not text_profile:
        return "und", 0.0
    distances = {}
    for language in sorted({language for language, _ in LABELLED_TEXTS}):
        language_profile = rank_ngrams(
            [sample for label, sample in LABELLED_TEXTS if label == language],
            profile_size,
        )
        offsets = (
            (
                abs(language_profile.index(ngram) - rank)
                if ngram in language_profile
                else profile_size
            )
            for rank, ngram in enumerate(text_profile)
        )
        distances[language] = sum(offsets)
    best_language = min(distances, key=distances.get)
    return best_language, 1 - distances[best_language] / (
        profile_size * len(text_profile)
    )


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


def test_predictions_match_out_of_place_distance_reference(spark):
    training_df = make_labelled_df(
        spark, [*LABELLED_TEXTS, (None, "unlabelled"), ("fr", None), ("fr", "123")]
    )
    profiles = learn_profiles(
        with_conflicting_columns(training_df, "ngram", "n", "rank"), profile_size=60
    )
    german_with_english_prefix = "the " * 20 + "die Kinder spielen " * 50_000
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 !",
        "the thing",
        "DIE KINDER",
        "дети",
        "字",
        german_with_english_prefix,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (None, "the"), (None, "the")]), "score", "lang"
    )
    predictions = identify_language(docs, profiles).collect()
    assert len(predictions) == len(texts) + 2
    assert [(row.lang_pred, row.score) for row in predictions] == [
        nearest(row.text, 60) for row in predictions
    ]
    language_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert [language_by_id[doc_id] for doc_id in (0, 1, 6, 7, 8, 9, 10, 11)] == [
        "und"
    ] * 3 + ["en", "de", "ru", "de", "de"]


def test_accuracy_on_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = (
        jobs.predict_languages(spark, small_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert 150 < len(held_out) < 250
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in held_out)


def test_language_is_undetermined_without_training_labels(spark):
    profiles = learn_profiles(make_labelled_df(spark, []))
    assert (
        identify_language(documents(spark, ["some words"]), profiles).first().lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), profiles).isEmpty()
