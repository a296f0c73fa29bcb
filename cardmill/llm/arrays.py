"""Array helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target text size per batch. Intermediate arrays take about 20 times as much memory as the input text.
TEXT_BYTES_AT_ONCE = 1 << 20


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts. The words of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        values = token_lists.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        return cls(
            values if is_word.all() else values.filter(is_word),
            sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks. Words are read in 8-byte chunks."""
        if not len(self.values):
            return np.zeros(0, np.uint64)
        lengths = pc.binary_length(self.values).to_numpy()
        word_offsets = sizes_to_offsets(lengths)
        n_chunks = (lengths + 7) >> 3
        padded = self.values.buffers()[2].to_pybytes() + bytes(8)
        uint64_windows = np.ndarray(word_offsets[-1], "<u8", padded, strides=(1,))
        word_idx, chunk_idx = expand_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_offsets = word_offsets[word_idx] + 8 * chunk_idx
        remaining_bytes = (word_offsets[word_idx + 1] - chunk_offsets).view(np.uint64)
        chunks = uint64_windows[chunk_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.cumsum(chain_hash(splitmix64(chunks), remaining_bytes))
        return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def chain_hash(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Combine the hashes of a prefix and a suffix into a hash of the whole sequence."""
    return splitmix64(before * 0x9E3779B97F4A7C15 + after)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and the integers in each range."""
    sizes = np.maximum(ends - starts, 0)
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes_to_offsets(sizes)[:-1])[range_idx],
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has about `TEXT_BYTES_AT_ONCE` bytes in its `text` column."""
    for batch in batches:
        slice_ids = (
            sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // TEXT_BYTES_AT_ONCE
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
