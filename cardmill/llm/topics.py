"""Coarse keyword-based topic classification for unlabelled corpora, using only built-in DataFrame functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TOPIC = "general"
# Lowercase keywords for each topic.
TOPIC_KEYWORDS = {
    "finance": (
        "bank",
        "credit",
        "interest",
        "invoice",
        "loan",
        "market",
        "payment",
        "price",
    ),
    "health": (
        "disease",
        "doctor",
        "medical",
        "patient",
        "symptoms",
        "therapy",
        "treatment",
    ),
    "legal": (
        "copyright",
        "court",
        "law",
        "liability",
        "license",
        "licensed",
        "rights",
    ),
    "science": (
        "equation",
        "experiment",
        "hypothesis",
        "molecule",
        "research",
        "theorem",
    ),
    "software": (
        "api",
        "compiler",
        "database",
        "function",
        "server",
        "software",
        "token",
    ),
}


def classify_topic(
    words: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most distinct keyword matches, or `general` if none. The first listed wins ties."""

    def select_best_topic(matched_keywords: Column) -> Column:
        scores = [
            (F.size(F.array_intersect(matched_keywords, F.lit(list(terms)))), topic)
            for topic, terms in keywords.items()
        ]
        candidates = [
            F.struct(
                n_matches.alias("n_votes"),
                F.lit(-index).alias("place"),
                F.lit(topic).alias("topic"),
            )
            for index, (n_matches, topic) in enumerate(
                [(F.lit(0), DEFAULT_TOPIC), *scores]
            )
        ]
        return F.array_max(F.array(*candidates))["topic"]

    all_keywords = F.lit([term for terms in keywords.values() for term in terms]).cast(
        "array<string>"
    )
    # Transforming a one-element array binds the matches to a lambda variable, so the long word array is scanned once.
    return F.transform(
        F.array(F.array_intersect(words, all_keywords)), select_best_topic
    )[0]
