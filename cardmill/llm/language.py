"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three. A text is assigned the language whose
profile is nearest to its own by out-of-place distance: the sum of the rank differences.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.errors import DataCheckError
from cardmill.llm.annotate import annotate_documents
from cardmill.llm.arrays import expand_ranges, split_batches
from cardmill.llm.text import text_or_empty

UNDETERMINED_LANGUAGE = "und"
PROFILE_SIZE = 400
# Profiles are serialized with every task, so training fails if the labels contain more languages than this.
MAX_LANGUAGES = 2000

# Maps each language to its n-grams by descending frequency. An n-gram is packed as 21 bits per code point.
Profiles = Mapping[str, Sequence[int]]

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
# Counting needs about 80 bytes per character, so long texts are processed in chunks.
_CHARS_PER_CHUNK = 1 << 18


def learn_profiles(labelled: DataFrame, profile_size: int = PROFILE_SIZE) -> Profiles:
    """Count n-grams over the full `text` for each `lang` and rank them by frequency, breaking ties by code point.

    Rows with a null language or no letters are ignored. Duplicate rows are counted once per occurrence.
    """
    texts = labelled.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams_by_language, _build_letter_mask()),
        "lang string, ngram long, n long",
    )
    totals = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    # Spark applies the rank limit within each task before shuffling by language.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top_ngrams = totals.withColumn("rank", rank).filter(F.col("rank") <= profile_size)
    profiles_df = top_ngrams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"]
    )
    profiles = dict(profiles_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(profiles) > MAX_LANGUAGES:
        raise DataCheckError(f"The labels name more than {MAX_LANGUAGES} languages.")
    return profiles


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add `lang_pred` and its `score`, from 0 (no shared n-grams) to 1 (same ranking as the language profile).

    Only `text` is read. Ties are broken by language name. Null texts and texts without letters are labelled `und`
    with a score of 0, as are all texts if `profiles` is empty.
    """
    return annotate_documents(
        docs, _ProfileIndex(profiles).nearest, "lang_pred string, score double"
    )


class _ProfileIndex:
    """Inverted index from each n-gram to the languages whose profiles contain it and its rank in each."""

    def __init__(self, profiles: Profiles) -> None:
        self._languages = sorted(profiles)
        self._is_letter = _build_letter_mask()
        self._size = max(map(len, profiles.values()), default=0)
        entries = [
            (ngram, language_index, rank)
            for language_index, language in enumerate(self._languages)
            for rank, ngram in enumerate(profiles[language])
        ]
        self._ngrams, self._owners, self._ranks = (
            np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
        )

    def nearest(self, text: str) -> dict:
        ngrams, counts = _count_ngrams(text, self._is_letter)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        if not len(profile):
            return {"lang_pred": UNDETERMINED_LANGUAGE, "score": 0.0}
        ranks, entry_indices = expand_ranges(
            self._ngrams.searchsorted(profile),
            self._ngrams.searchsorted(profile, "right"),
        )
        # An n-gram missing from a language's profile gets the maximum penalty, which is the profile size.
        max_distance = self._size * len(profile)
        penalty_reductions = self._size - np.abs(ranks - self._ranks[entry_indices])
        distances = max_distance - np.bincount(
            self._owners[entry_indices], penalty_reductions, len(self._languages)
        )
        return {
            "lang_pred": self._languages[distances.argmin()],
            "score": 1 - distances.min() / max_distance,
        }


def _build_letter_mask() -> np.ndarray:
    """Return a boolean array, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


def _count_ngrams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts over a text's lower-cased, space-padded runs of letters."""
    padded = f" {text.lower()}  "
    starts = range(0, len(padded) - 2, _CHARS_PER_CHUNK)
    chunk_counts = [
        _count_chunk_ngrams(padded[start : start + _CHARS_PER_CHUNK + 2], is_letter)
        for start in starts
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = np.hstack(chunk_counts)
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_chunk_ngrams(
    chunk: str, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams in a chunk, excluding those that start in its last two characters."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.int64)
    letter_mask = is_letter[code_points]
    code_points[~letter_mask] = _SPACE_CODE_POINT
    bigrams = code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
    first_is_letter = letter_mask[:-2]
    second_is_letter = letter_mask[1:-1]
    return np.unique(
        np.concatenate(
            [
                code_points[:-2][first_is_letter],
                bigrams[first_is_letter | second_is_letter],
                trigrams[second_is_letter],
            ]
        ),
        return_counts=True,
    )


def _count_ngrams_by_language(
    is_letter: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _count_ngrams(" ".join(texts.to_pylist()), is_letter)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "ngram": ngrams, "n": counts}
            )
