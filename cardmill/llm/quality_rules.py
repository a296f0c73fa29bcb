"""Heuristic text quality rules for any language with whitespace-delimited words.

Based on the filters published for the Gopher (Rae et al., 2021) and C4 (Raffel et al., 2020) corpora.
"""

import string
from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial
from typing import Any, NamedTuple

REPEAT_WINDOW_WORDS = 8

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
# Common English insults. Some also have harmless meanings, so the rule requires a minimum count and density.
_INSULTS = frozenset(
    b"asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron morons "
    b"pathetic scum scumbag stupid trash worthless".split()
)


class TextMetrics(dict):
    """Metrics for one text, keyed by name. Each entry of `TEXT_METRICS` is computed lazily and cached."""

    def __init__(self, text: str) -> None:
        encoded = text.encode()
        super().__init__(text=text, utf8=encoded, words=encoded.split())

    def __missing__(self, name: str) -> Any:
        self[name] = TEXT_METRICS[name](self)
        return self[name]

    def count(self, ascii_characters: bytes) -> int:
        return len(self["utf8"]) - len(self["utf8"].translate(None, ascii_characters))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMetrics], bool]


def _count_words_in_repeats(text: TextMetrics) -> int:
    """Count the words covered by n-grams that occur more than once in the text, including first occurrences."""
    ngrams = list(
        zip(
            *(text["words"][offset:] for offset in range(REPEAT_WINDOW_WORDS)),
            strict=False
        )
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts, n_covered, end = Counter(ngrams), 0, 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW_WORDS - max(start, end)
            end = start + REPEAT_WINDOW_WORDS
    return n_covered


def _is_abusive(insults: frozenset[bytes], text: TextMetrics) -> bool:
    n_insults = sum(
        map(
            insults.__contains__,
            text["utf8"].lower().translate(None, _PUNCTUATION).split(),
        )
    )
    return n_insults >= 2 and 100 * n_insults >= text["n_words"]


# Words are split on ASCII whitespace, characters are counted as code points, and blank lines are ignored.
TEXT_METRICS: dict[str, Callable[[TextMetrics], Any]] = {
    "lines": lambda text: [line for line in text["utf8"].split(b"\n") if line.strip()],
    "n_words": lambda text: len(text["words"]),
    "word_chars": lambda text: len(text["text"])
    - text.count(string.whitespace.encode()),
    "n_symbols": lambda text: text.count(_SYMBOLS),
    "n_capitals": lambda text: text.count(string.ascii_uppercase.encode()),
    "n_non_letters": lambda text: text.count(string.digits.encode() + _PUNCTUATION),
    "n_dup_lines": lambda text: len(text["lines"]) - len(set(text["lines"])),
    "n_repeat_words": _count_words_in_repeats,
}

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

QUALITY_RULES = (
    Rule("too_few_words", lambda text: text["n_words"] < MIN_WORDS),
    Rule(
        "repeated_passages",
        lambda text: 100 * text["n_repeat_words"]
        > MAX_REPEAT_PERCENT * text["n_words"],
    ),
    Rule(
        "repeated_lines",
        lambda text: 100 * text["n_dup_lines"]
        > MAX_REPEAT_PERCENT * len(text["lines"]),
    ),
    Rule(
        "odd_word_length",
        lambda text: not 2 * text["n_words"]
        <= text["word_chars"]
        <= 12 * text["n_words"],
    ),
    Rule("many_symbols", lambda text: 10 * text["n_symbols"] > text["n_words"]),
    Rule("mostly_capitals", lambda text: 2 * text["n_capitals"] > text["word_chars"]),
    Rule("few_letters", lambda text: 2 * text["n_non_letters"] > text["word_chars"]),
    Rule("abusive", partial(_is_abusive, _INSULTS)),
)


def build_rules_with_insults(insults: Iterable[str]) -> list[Rule]:
    """Return `QUALITY_RULES` with `insults` added to the word list of the `abusive` rule.

    The words must already be normalized: no ASCII uppercase letters and no ASCII punctuation.
    """
    rejects = partial(_is_abusive, _INSULTS | {word.encode() for word in insults})
    return [
        Rule(rule.name, rejects) if rule.name == "abusive" else rule
        for rule in QUALITY_RULES
    ]
