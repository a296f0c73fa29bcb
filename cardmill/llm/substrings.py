"""Corpus-wide substring deduplication with relative Lempel-Ziv parsing.

The corpus serves as its own reference, split into blocks of a few hundred words. Factorizing every document against
every block would be quadratic, so an index selects the candidate blocks that can produce a long factor:

1. Each window of `min_words` words has an *anchor*, its minimum-hash shingle (winnowing; Schleimer et al., 2003).
   Equal windows have equal anchors, so a window with a unique anchor needs no parsing.
2. One of the blocks containing an anchor is chosen as its reference block. All text segments with that anchor are
   shuffled to it, indexed together, and greedily factorized, each against itself and all the others.
3. A hot (very frequent) anchor would skew its block. Its windows are rerouted using the whole window as the anchor,
   and the duplicates of a hot window are salted across several blocks, with dozens in each.

Hashes are used only for partitioning. Every reported span is a factor found by exact word comparison.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    chain_hash,
    expand_ranges,
    split_batches,
)
from cardmill.llm.copies import apply_deduplicated
from cardmill.llm.rlz import ReferenceBlock
from cardmill.llm.text import DOC_KEY_COLUMNS, select_keyed_texts, extract_words
from cardmill.operators.skew import repartition_for_parallelism
from cardmill.workspace import materialize_as_table

MIN_WORDS = 35
ANCHOR_WORDS = 10
# An anchor with more occurrences than this is treated as a hot key.
MAX_OCCURRENCES = 128

_BLOCK_WORDS = 256
# Minimum average duplicates per block after salting. The probability that one is alone in its block is below 1e-26.
_COPIES_PER_BLOCK = 64
_KEY_SCHEMA = "doc_key long, text_key int"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    max_occurrences: int = MAX_OCCURRENCES,
) -> DataFrame:
    """Remove every word in a sequence of `min_words` words that also occurs at another position in any document.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the removed `spans` as disjoint half-open
    ranges of word indices, and the remaining words as `text`, joined by single spaces. All occurrences are removed,
    including the first. Duplicate rows count as repeats of each other, and nothing is removed from a text of fewer
    than `min_words` words. `anchor_words` and `max_occurrences` affect only how much text is shuffled.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("Windows and anchors need at least one word.")
    return apply_deduplicated(
        select_keyed_texts(docs),
        partial(_remove_repeats, min_words, anchor_words, max_occurrences),
    )


def _remove_repeats(
    min_words: int, anchor_words: int, max_occurrences: int, texts: DataFrame
) -> DataFrame:
    """Remove repeated passages from deduplicated texts, each of which represents `n_copies` input rows."""
    # Shuffle the texts once; all joins below reuse this partitioning.
    texts_by_key = repartition_for_parallelism(texts, *DOC_KEY_COLUMNS)

    anchor_runs = _find_anchor_runs(
        texts.select(*DOC_KEY_COLUMNS, F.lit(0).alias("start"), "text"),
        min_words,
        min(anchor_words, min_words),
    )
    repeated_runs = materialize_as_table(
        _with_reference_block(anchor_runs, F.count("*") > max_occurrences)
    )
    hot_segments = _extract_segment_texts(
        texts_by_key,
        repeated_runs.filter("crowd").withColumn("block", F.lit(0).cast("long")),
        min_words,
    )
    n_blocks = F.pow(
        F.lit(2),
        F.floor(
            F.log2(F.greatest(F.count_distinct("home") / _COPIES_PER_BLOCK, F.lit(1)))
        ),
    )
    windows = _with_reference_block(
        _find_anchor_runs(hot_segments, min_words, min_words), n_blocks.cast("long")
    )
    salted = windows.withColumn(
        "block", F.xxhash64("block", F.pmod(_source_block_id(), "crowd"))
    )

    segments = _extract_segment_texts(
        texts_by_key,
        repeated_runs.filter("NOT crowd")
        .drop("crowd")
        .unionByName(salted.drop("crowd")),
        min_words,
    )
    blocks = repartition_for_parallelism(segments, "block").sortWithinPartitions(
        "block"
    )
    factors = blocks.mapInArrow(
        partial(_find_repeated_spans, min_words), f"{_KEY_SCHEMA}, start int, end int"
    )
    spans = factors.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"
    # A duplicated text matches its copy in full, so the whole text is a single factor.
    n_words = F.size(extract_words(F.col("text")))
    full_span = F.when(
        n_words >= min_words,
        F.array(F.struct(F.lit(0).alias("start"), n_words.alias("end"))),
    )
    spans_to_remove = F.when(F.col("n_copies") > 1, full_span).otherwise(F.col("spans"))
    texts_with_spans = texts_by_key.join(
        spans, list(DOC_KEY_COLUMNS), "left"
    ).withColumn("spans", spans_to_remove)
    return texts_with_spans.mapInArrow(_remove_spans, f"{schema}, n_copies long")


def _source_block_id() -> Column:
    """Return the id of the corpus block that contains the row's `start` position."""
    return F.xxhash64(*DOC_KEY_COLUMNS, F.floor(F.col("start") / _BLOCK_WORDS))


def _find_anchor_runs(
    segments: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return one row per run of `n_windows` consecutive windows that begins at `start` and shares an `anchor`."""
    schema = f"{_KEY_SCHEMA}, start int, n_windows int, anchor long"
    return segments.mapInArrow(partial(_winnow, min_words, anchor_words), schema)


def _with_reference_block(anchor_runs: DataFrame, skew_agg: Column) -> DataFrame:
    """Keep runs with a repeated anchor, adding its reference `block` and the per-anchor `skew_agg` as `crowd`."""
    occurrences = anchor_runs.select(
        F.col("anchor").alias("indexed"), _source_block_id().alias("home")
    )
    anchor_index = occurrences.groupBy("indexed").agg(
        F.count("*").alias("n"), F.min("home").alias("block"), skew_agg.alias("crowd")
    )
    # A null-safe join key forces a separate shuffle for the index, which lets Spark split skewed partitions.
    routed = anchor_runs.join(
        anchor_index.filter("n > 1"), F.col("anchor").eqNullSafe(F.col("indexed"))
    )
    return routed.select(*DOC_KEY_COLUMNS, "start", "n_windows", "block", "crowd")


def _extract_segment_texts(
    texts_by_key: DataFrame, anchor_runs: DataFrame, min_words: int
) -> DataFrame:
    """Extract the `text` of the runs, merging adjacent runs assigned to the same `block` into one segment."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    run_end = F.col("start") + F.col("n_windows")
    is_continuation = (F.lag("block").over(doc_window) == F.col("block")) & (
        F.lag(run_end).over(doc_window) >= F.col("start")
    )
    flagged = anchor_runs.withColumn("opens", F.when(is_continuation, 0).otherwise(1))
    with_segment_id = flagged.withColumn("stretch", F.sum("opens").over(doc_window))
    segments = with_segment_id.groupBy(*DOC_KEY_COLUMNS, "stretch", "block").agg(
        F.min("start").alias("start"), (F.max(run_end) + (min_words - 1)).alias("end")
    )
    spans_by_doc = segments.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end", "block")).alias("spans")
    )
    schema = f"{_KEY_SCHEMA}, start int, block long, text string"
    return texts_by_key.join(spans_by_doc, list(DOC_KEY_COLUMNS)).mapInArrow(
        _extract_spans, schema
    )


def _winnow(
    min_words: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        rows, window_starts = expand_ranges(
            words.bounds[:-1], words.bounds[1:] - min_words + 1
        )
        if not len(window_starts):
            continue
        shingle_hashes = _sliding_window_reduce(
            chain_hash, words.hashes(), anchor_words
        )
        # Pack the position into the low 32 bits so that ties on the minimum hash resolve to the leftmost shingle.
        sort_keys = shingle_hashes >> 32 << 32 | np.arange(
            len(shingle_hashes), dtype=np.uint64
        )
        anchors = (
            _sliding_window_reduce(np.minimum, sort_keys, min_words - anchor_words + 1)[
                window_starts
            ]
            & 0xFFFFFFFF
        ).view(np.int64)
        run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        rows = rows[run_starts]
        starts = (
            window_starts[run_starts]
            - words.bounds[rows]
            + batch["start"].to_numpy()[rows]
        )
        run_lengths = np.diff(run_starts, append=len(window_starts))
        anchor_hashes = shingle_hashes[anchors[run_starts]].view(np.int64)
        yield _build_keyed_batch(
            batch,
            rows,
            start=np.int32(starts),
            n_windows=np.int32(run_lengths),
            anchor=anchor_hashes,
        )


def _sliding_window_reduce(
    combine: Callable, values: np.ndarray, width: int
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. The two halves passed to `combine` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        rows, starts, ends = _get_word_ranges(batch, words)
        _, positions = expand_ranges(starts, ends)
        texts = _join_words(
            words.values.take(positions), sizes_to_offsets(ends - starts)
        )
        spans = batch["spans"].flatten()
        yield _build_keyed_batch(
            batch,
            rows,
            start=spans.field("start"),
            block=spans.field("block"),
            text=texts,
        )


def _find_repeated_spans(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_block(batches):
        rows, starts, ends = ReferenceBlock(
            TokenizedTexts.of(batch["text"])
        ).repeated_spans(min_words)
        offsets = batch["start"].to_numpy()[rows]
        yield _build_keyed_batch(
            batch, rows, start=np.int32(offsets + starts), end=np.int32(offsets + ends)
        )


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `block` so that no block spans two batches. Small blocks share one suffix array."""
    pending = []
    for batch in split_batches(batches):
        rows = pa.concat_batches([*pending, batch])
        block_ids = rows["block"].to_numpy()
        if last_block_start := np.searchsorted(block_ids, block_ids[-1]):
            yield rows.slice(0, last_block_start)
        pending = [rows.slice(last_block_start)]
    yield from pending


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        rows, starts, ends = _get_word_ranges(batch, words)
        # Pad each text with one position so that spans cannot merge across texts.
        n_positions = len(words.values) + len(batch)
        padding = np.arange(len(batch) + 1)
        coverage_deltas = np.bincount(
            starts + rows, minlength=n_positions
        ) - np.bincount(ends + rows, minlength=n_positions)
        is_covered = np.cumsum(coverage_deltas) > 0
        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
        )
        span_bounds = np.searchsorted(span_starts, words.bounds + padding)
        text_offsets = np.repeat((words.bounds + padding)[:-1], np.diff(span_bounds))
        spans = pa.StructArray.from_arrays(
            [span_starts - text_offsets, span_ends - text_offsets], ["start", "end"]
        )
        keep_mask = ~np.delete(is_covered, words.bounds[1:] + padding[:-1])
        kept_bounds = sizes_to_offsets(keep_mask)[words.bounds]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_bounds),
                "spans": pa.ListArray.from_arrays(span_bounds, spans),
                "text": _join_words(words.values.filter(keep_mask), kept_bounds),
                "n_copies": batch["n_copies"],
            }
        )


def _get_word_ranges(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index of each entry in `spans`, and its start and end offsets in the batch's flattened words."""
    spans = batch["spans"].flatten()
    rows = np.repeat(
        np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    return rows, *(
        words.bounds[rows] + spans.field(field_name).to_numpy()
        for field_name in ("start", "end")
    )


def _join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, words), pa.scalar(" ", words.type)
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS} | columns
    )
