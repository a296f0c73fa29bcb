"""Document scoring with an unpruned n-gram model of the corpus, which is far too large to broadcast.

The model stays distributed (Brants et al., 2007). Documents are hash-partitioned into batches. Each batch sends its
distinct n-grams, with their local training counts, to the shards that own them. The shards respond with the
corpus-wide counts. The batch uses these to build the part of the backoff automaton that its texts can reach,
and traverses it. A batch sends each n-gram only once, regardless of its frequency.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cardmill.llm.arrays import split_batches
from cardmill.llm.automaton import START, BackoffAutomaton, TokenStream
from cardmill.llm.copies import apply_deduplicated
from cardmill.llm.packing import (
    encode_varints,
    encode_delta_varints,
    decode_varints,
    decode_delta_varints,
)
from cardmill.llm.text import text_or_empty
from cardmill.settings import SHUFFLE_PARTITIONS

ORDER = 2
# Weight of the lower-order estimate, as a pseudo-count of tokens, for a context that was seen once.
PRIOR_STRENGTH = 10.0
# Target number of n-grams per batch, across all orders. A task needs about 120 bytes of memory per n-gram.
NGRAMS_PER_BATCH = 1_600_000

# These stages do far more work per byte than most shuffles, so allow this multiple of the usual task count.
_TASKS_PER_PARTITION = 4
_SCORE_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    prior: float = PRIOR_STRENGTH,
    batch_ngrams: int = NGRAMS_PER_BATCH,
) -> DataFrame:
    """Train a model of the given `order` on the documents where `is_training` is true, and score every row.

    A text's tokens are its words, with A to Z lower-cased, plus an end token; they are identified by 64-bit hashes.
    Returns `doc_id`, `is_training`, `n_tokens`, `n_known` (tokens seen in training), the corpus-wide `train_tokens`,
    and the text's log10 probability under the unigram model (`unigram_score`) and the full model (`score`).

    An empty text has only the end token. Duplicate rows count once per occurrence, and a null `is_training` is false.
    Without training texts every token is out of vocabulary, and all scores are 0.
    """
    if order < 1 or prior <= 0:
        raise ValueError("The order must be at least 1 and the prior above 0.")
    training_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), training_flag
    )
    return apply_deduplicated(
        texts,
        lambda deduplicated: _score_in_batches(
            deduplicated, order, prior, batch_ngrams
        ),
    )


def _score_in_batches(
    df: DataFrame, order: int, prior: float, batch_ngrams: int
) -> DataFrame:
    """Score the rows in batches, weighting each training row by `n_copies`."""
    n_tokens, train_tokens, vocab_size = _compute_corpus_totals(df)
    n_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
    n_batches = max(math.ceil(n_tokens * order / batch_ngrams), n_partitions)

    def build_requests(texts: pa.Table) -> pa.Table:
        return _count_ngrams(texts, order, n_shards=n_batches)

    def score_batch(texts: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_texts(
            texts, responses, train_tokens + vocab_size + 1, order, prior
        )

    def repartition_and_group(keyed_df: DataFrame, id_column: str) -> GroupedData:
        return keyed_df.repartitionById(
            min(n_batches, _TASKS_PER_PARTITION * n_partitions), id_column
        ).groupBy(id_column)

    # The request and scoring stages reuse this single shuffle of the texts.
    batches = repartition_and_group(
        df.withColumn("batch", F.pmod(F.hash("doc_id", "text"), n_batches)), "batch"
    )
    requests = batches.applyInArrow(
        build_requests, "batch int, shard int, ngrams binary, counts binary"
    )
    responses = repartition_and_group(requests, "shard").applyInArrow(
        _aggregate_shard_counts, "batch int, shard int, counts binary"
    )
    scores = batches.cogroup(repartition_and_group(responses, "batch")).applyInArrow(
        score_batch, f"{_SCORE_SCHEMA}, n_copies long"
    )
    return scores.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


def _compute_corpus_totals(df: DataFrame) -> tuple[int, int, int]:
    """Return the total token count, the training token count and the training vocabulary size."""
    batch_counts = df.mapInArrow(
        _count_tokens, "n_all long, n_training long, trained array<long>"
    )
    tokens = batch_counts.select(
        "n_all", "n_training", F.posexplode_outer("trained").alias("place", "token")
    )
    first_row_sums = [
        F.sum(F.when(F.col("place") > 0, None).otherwise(F.col(column)))
        for column in ("n_all", "n_training")
    ]
    return tuple(
        total or 0
        for total in tokens.agg(*first_row_sums, F.count_distinct("token")).first()
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per sub-batch with its token count, training token count and distinct training tokens."""
    for batch in split_batches(batches):
        stream = TokenStream.of(batch["text"])
        weights = _get_training_weights(batch)
        training_tokens = stream.tokens[
            stream.per_token(weights > 0) & (stream.tokens != START)
        ].view(np.int64)
        token_counts = {
            "n_all": [len(stream.tokens) - len(batch)],
            "n_training": [weights @ (np.diff(stream.bounds) - 1)],
        }
        yield pa.record_batch(
            token_counts
            | {"trained": pa.array([pd.unique(training_tokens)], pa.list_(pa.int64()))}
        )


def _get_training_weights(texts: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return each text's training weight: `n_copies` for training rows, otherwise 0."""
    return np.asarray(texts["is_training"]) * np.asarray(texts["n_copies"])


def _count_ngrams(texts: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Return a batch's distinct n-grams and their training counts, as one request row per destination shard."""
    stream = TokenStream.of(texts["text"].combine_chunks())
    weights = _get_training_weights(texts)
    ngrams_by_order = stream.ngrams(order)
    ngrams, counts = np.unique(
        np.concatenate([hashes for _, hashes in ngrams_by_order]), return_counts=True
    )
    # Most texts have a weight of 1, so only the n-grams of the remaining texts are looked up and corrected.
    corrections = stream.per_token(weights - 1)
    for positions, hashes in ngrams_by_order:
        to_correct = np.flatnonzero(corrections[positions])
        to_correct = to_correct[np.argsort(hashes[to_correct])]
        np.add.at(
            counts,
            np.searchsorted(ngrams, hashes[to_correct]),
            corrections[positions[to_correct]],
        )
    # Shards are range-partitioned by hash, so their responses align with the sorted n-grams.
    shards, shard_starts = np.unique((ngrams >> 32) * n_shards >> 32, return_index=True)
    bounds = np.append(shard_starts, len(ngrams))
    return pa.table(
        {
            "batch": pa.repeat(texts["batch"][0], len(shards)),
            "shard": shards.astype(np.int32),
            "ngrams": encode_delta_varints(ngrams, bounds),
            "counts": encode_varints(counts, bounds),
        }
    )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Sum a shard's n-gram counts across all batches and return the totals for each request row."""
    ngrams, bounds = decode_delta_varints(questions["ngrams"])
    ngram_ids, _ = pd.factorize(ngrams)
    totals = np.bincount(ngram_ids, weights=decode_varints(questions["counts"])[0])
    return questions.select(["batch", "shard"]).append_column(
        "counts", encode_varints(totals[ngram_ids], bounds)
    )


def _score_texts(
    texts: pa.Table, responses: pa.Table, unigram_mass: int, order: int, prior: float
) -> pa.Table:
    stream = TokenStream.of(texts["text"].combine_chunks())
    counts = decode_varints(responses.sort_by("shard")["counts"])[0].astype(np.float64)
    automaton = BackoffAutomaton(stream, counts, unigram_mass, order, prior)
    token_counts = counts[automaton.labels]
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "is_training": texts["is_training"],
            "n_tokens": np.diff(stream.bounds) - 1,
            "n_known": stream.sum_per_text(token_counts > 0),
            "unigram_score": stream.sum_per_text(
                np.log10((token_counts + 1) / unigram_mass)
            ),
            "score": stream.sum_per_text(automaton.traverse()),
            "n_copies": texts["n_copies"],
        }
    )
