"""Word-level relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of one in-memory reference block."""

import numpy as np

from cardmill.llm.arrays import TokenizedTexts, expand_ranges


class ReferenceBlock:
    """Concatenated passages indexed by a suffix array.

    Each passage is followed by a unique separator, so matches never cross passage boundaries. Passage `i`
    occupies the half-open range from `starts[i]` to `ends[i]`.
    """

    def __init__(self, passages: TokenizedTexts) -> None:
        n_passages = len(passages.counts)
        self.starts = passages.bounds[:-1] + np.arange(n_passages)
        self.ends = self.starts + passages.counts
        word_ids = passages.values.dictionary_encode().indices.to_numpy() + n_passages
        symbols = np.insert(word_ids, passages.bounds[1:], np.arange(n_passages))
        self._suffixes, self._names = _build_suffix_array(symbols)

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return, for each position, the length in words of its longest match at any other position in the block."""
        ranks = self._names[-1][positions]
        size = len(self._suffixes)
        prev_suffixes = self._suffixes[(ranks - 1) % size]
        next_suffixes = self._suffixes[(ranks + 1) % size]
        return np.maximum(
            self._common_length(positions, prev_suffixes),
            self._common_length(positions, next_suffixes),
        )

    def repeated_spans(
        self, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedily factorize each passage against the rest of the block; return factors of at least `min_words` words.

        The result holds passage indices and start and end offsets within each passage. A greedy parse can split
        a long match in two, so wherever two adjacent factors are long enough combined, the start positions before
        their boundary are also checked. No match spans two boundaries, since the factor between them would then
        have been longer.
        """
        matches = []
        passage_ids = np.arange(len(self.starts))
        cursors = self.starts
        prev_cursors = cursors
        while len(passage_ids):
            lengths = self.longest_match(cursors)
            matches.append(
                np.stack([passage_ids, cursors, lengths])[:, lengths >= min_words]
            )
            first_starts = np.maximum(prev_cursors, cursors - min_words) + 1
            boundaries, starts = expand_ranges(
                first_starts, np.minimum(cursors, cursors + lengths - min_words + 1)
            )
            crossing_lengths = self.longest_match(starts)
            matches.append(
                np.stack([passage_ids[boundaries], starts, crossing_lengths])[
                    :, crossing_lengths >= min_words
                ]
            )
            next_cursors = cursors + np.maximum(lengths, 1)
            is_active = (next_cursors < self.ends[passage_ids]) & (
                cursors + min_words < self.ends[passage_ids]
            )
            passage_ids = passage_ids[is_active]
            prev_cursors = cursors[is_active]
            cursors = next_cursors[is_active]
        passage_ids, positions, lengths = np.hstack(matches)
        starts = positions - self.starts[passage_ids]
        return passage_ids, starts, starts + lengths

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self._names) - 1)):
            ranks = self._names[level]
            lengths[ranks[left + lengths] == ranks[right + lengths]] += 1 << level
        return lengths


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling and return it with one rank array per level.

    Level k ranks the substring of 2**k symbols at each position, and equal substrings have equal ranks. The ranks
    of the last level are all distinct and form the inverse suffix array.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    levels = [symbols.astype(np.int32)]
    while True:
        prev_ranks = levels[-1]
        step = 1 << (len(levels) - 1)
        rank_pairs = (prev_ranks.astype(np.int64) << 32 | np.roll(prev_ranks, -step))[
            suffixes
        ]
        order = np.argsort(rank_pairs, kind="stable")
        suffixes = suffixes[order]
        rank_pairs = rank_pairs[order]
        ranks = np.cumsum(
            np.diff(rank_pairs, prepend=rank_pairs[0]) != 0, dtype=np.int32
        )
        levels.append(np.empty(size, np.int32))
        levels[-1][suffixes] = ranks
        if ranks[-1] == size - 1:
            return suffixes, levels
