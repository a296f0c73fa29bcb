"""An n-gram language model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training. It has an arc for each token observed after it, and a failure (backoff)
arc to the same history without its first token. The root is the empty history and has an arc for every token.

Unigrams use add-one smoothing, with one shared count for all unknown tokens. Higher orders use the shorter history
as a Dirichlet prior (MacKay and Peto, 1995): P(w | h) = (c(hw) + m * P(w | h')) / (c(h) + m). As in Witten-Bell
smoothing, m grows with the number of distinct tokens after h, estimated by Heaps' law: m = prior * c(h) ** 0.75.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cardmill.llm.arrays import TokenizedTexts, chain_hash

# Sentinel tokens that mark the start and end of each text. They share the value space of the word hashes.
START, END = np.uint64(1), np.uint64(2)

_HEAPS_EXPONENT = 0.75
_LANE_TOKENS = 128


class TokenStream(NamedTuple):
    """Concatenated texts, each encoded as `START`, the hashes of its ASCII-lowercased words, and `END`."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TokenStream":
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        insert_positions = np.column_stack(
            [words.bounds[:-1], words.bounds[1:]]
        ).ravel()
        tokens = np.insert(
            words.hashes(), insert_positions, np.tile([START, END], len(texts))
        )
        return cls(tokens, words.bounds + 2 * np.arange(len(texts) + 1))

    def per_token(self, text_values: np.ndarray) -> np.ndarray:
        return np.repeat(text_values, np.diff(self.bounds))

    def sum_per_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, including `END` but excluding `START`."""
        return np.add.reduceat(
            np.where(self.tokens == START, 0, token_values), self.bounds[:-1]
        )

    def ngrams(self, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the end positions and hashes of the n-grams within each text, for each n up to `order`."""
        positions = np.arange(len(self.tokens), dtype=np.int32)
        hashes = self.tokens
        ngrams_by_order = [(positions, hashes)]
        for _ in range(1, order):
            has_next = self.tokens[positions] != END
            positions = positions[has_next] + 1
            hashes = chain_hash(hashes[has_next], self.tokens[positions])
            ngrams_by_order.append((positions, hashes))
        return ngrams_by_order


class BackoffAutomaton:
    """The subset of the corpus automaton that is reachable from one token stream.

    State ids follow the stream's distinct n-grams in ascending hash order, with the root last.
    """

    def __init__(
        self,
        stream: TokenStream,
        counts: np.ndarray,
        unigram_mass: int,
        order: int,
        prior: float,
    ) -> None:
        """`counts` holds n-gram counts over the full training corpus; `unigram_mass` is the add-one denominator."""
        ngrams_by_order = stream.ngrams(order)
        all_ids = _hashes_to_ids(
            np.concatenate([hashes for _, hashes in ngrams_by_order])
        )
        self._order, self._root = order, len(counts)
        self.labels = all_ids[: len(stream.tokens)]
        self._failures = np.full(self._root, self._root, np.int32)
        priors = prior * np.maximum(counts, 1) ** _HEAPS_EXPONENT
        denominators = counts + priors
        self._failure_weights = np.log10(priors / denominators)

        sources = self._failures.copy()
        labels = np.arange(self._root, dtype=np.int32)
        probabilities = (counts + 1) / unigram_mass
        lower_order_ids = self.labels
        ngram_ids = self.labels
        offset = len(self.labels)
        for positions, _ in ngrams_by_order[1:]:
            ngram_ids = all_ids[offset : offset + len(positions)]
            offset = offset + len(positions)
            history = lower_order_ids[positions - 1]
            suffix = lower_order_ids[positions]
            sources[ngram_ids], labels[ngram_ids], self._failures[ngram_ids] = (
                history,
                self.labels[positions],
                suffix,
            )
            probabilities[ngram_ids] = (
                counts[ngram_ids] + priors[history] * probabilities[suffix]
            ) / denominators[history]
            lower_order_ids = np.empty_like(self.labels)
            lower_order_ids[positions] = ngram_ids

        # Highest-order n-grams and unknown tokens are never histories, so their arcs point to their suffixes.
        is_history = counts > 0
        is_history[ngram_ids] = False
        arcs = np.flatnonzero((counts > 0) | (sources == self._root))
        self._arcs = pd.Index(self._arc_keys(sources[arcs], labels[arcs]))
        self._targets = np.where(is_history[arcs], arcs, self._failures[arcs])
        self._weights = np.log10(probabilities[arcs])

    def traverse(self) -> np.ndarray:
        """Traverse the stream from left to right and return the log10 weight of the arcs taken for each token.

        The stream is split into lanes that advance in lockstep. Each lane first warms up on the last tokens of
        the previous lane, so it starts in that lane's final state.
        """
        n_warmup = self._order - 1
        n_tokens = len(self.labels)
        lane_starts = np.arange(0, n_tokens, _LANE_TOKENS)
        states = np.full(len(lane_starts), self._root)
        weights = []
        for offset in range(-n_warmup, _LANE_TOKENS):
            weights.append(
                self._advance(
                    states, self.labels[np.clip(lane_starts + offset, 0, n_tokens - 1)]
                )
            )
        return np.column_stack(weights[n_warmup:]).ravel()[:n_tokens]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each state in place on its label, following failure arcs as needed. Return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                self._arc_keys(states[pending], labels[pending])
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self._weights[matched_arcs]
            states[matched] = self._targets[matched_arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failures[states[pending]]
        return weights

    def _arc_keys(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._root + labels


def _hashes_to_ids(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes, return_inverse=True)[1].astype(np.int32)
