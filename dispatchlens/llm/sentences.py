"""Split a shard of texts into bounded-length sentences at content-defined boundaries.

Texts are split at every sentence end and line break. Any window of ``run_on_words`` words without
one is also split at its best boundary: a clause end, or else the word with the lowest hash
(winnowing; Schleimer et al., 2003). No boundary depends on words outside the window, so a passage
splits identically wherever it appears, except within ``run_on_words`` words of its ends.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from dispatchlens.llm.arrays import sizes_to_offsets

# Character role bit flags. Full-width punctuation ends a word even without a following space.
SPACE, LINE_BREAK, ENDS_SENTENCE, ENDS_CLAUSE, CLOSES, WIDE = (
    1 << bit for bit in range(6)
)
PUNCTUATION_BY_ROLE = {
    LINE_BREAK: "\n",
    ENDS_SENTENCE: ".!?…。！？",
    ENDS_CLAUSE: ",;:|，；、",
    CLOSES: "\"'”’)]",
    WIDE: "。！？，；、",
}

# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Sentences(NamedTuple):
    """Flattened sentences of several texts; ``text_offsets`` indexes each text's first sentence.

    ``starts`` are code point offsets within the source text. Whitespace belongs to the preceding
    sentence, and leading whitespace to the first. ``normal`` holds the normalised code points of
    all sentences, delimited by ``normal_offsets``, with one space between words and a line break
    after each sentence.
    """

    text_offsets: np.ndarray
    starts: np.ndarray
    normal: np.ndarray
    normal_offsets: np.ndarray


def split_sentences(texts: Sequence[str], run_on_words: int) -> Sentences:
    """Split ``texts`` into sentences of at most ``run_on_words`` words. Blank texts yield none."""
    text_starts = sizes_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    roles = _build_role_table().take(code_points)
    is_non_space = roles & SPACE == 0
    continues_word = np.zeros(len(code_points) + 1, bool)
    continues_word[1:-1] = is_non_space[1:] & (roles[:-1] & (SPACE | WIDE) == 0)
    word_starts = np.flatnonzero(is_non_space & ~continues_word[:-1])
    word_ends = np.flatnonzero(is_non_space & ~continues_word[1:]) + 1

    is_last_word = _is_window_minimum(
        _rank_split_points(code_points, roles, word_starts, word_ends), run_on_words
    )
    first_words = np.append(0, np.flatnonzero(is_last_word) + 1)
    sentence_starts = word_starts[first_words[:-1]]
    text_offsets = np.searchsorted(sentence_starts, text_starts)
    counts = np.diff(text_offsets)
    sentence_starts -= np.repeat(text_starts[:-1], counts)
    sentence_starts[text_offsets[:-1][counts > 0]] = 0

    word_offsets = sizes_to_offsets(word_ends - word_starts)
    normalized = np.insert(
        code_points[is_non_space],
        word_offsets[1:],
        np.where(is_last_word, ord("\n"), ord(" ")),
    )
    return Sentences(
        text_offsets,
        sentence_starts,
        normalized,
        word_offsets[first_words] + first_words,
    )


@cache
def _build_role_table() -> np.ndarray:
    """Build a lookup table of role flags indexed by code point."""
    roles = np.zeros(sys.maxunicode + 1, np.uint8)
    roles[np.strings.isspace(np.arange(len(roles), dtype="<u4").view("<U1"))] = SPACE
    for role, chars in PUNCTUATION_BY_ROLE.items():
        roles[[*map(ord, chars)]] |= role
    return roles


def _rank_split_points(
    code_points: np.ndarray,
    roles: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
) -> np.ndarray:
    """Rank the split after each word (lower is better): sentence end 0, clause end 1, else hash."""
    sums = np.append(np.uint32(0), np.cumsum(code_points, dtype=np.uint32))
    ranks = ((sums[word_ends] - sums[word_starts]) * HASH_MULTIPLIER >> 8).astype(
        np.int64
    ) + 2
    last_chars = word_ends - 1
    ranks[roles[last_chars] & ENDS_CLAUSE > 0] = 1

    # Sentence-ending punctuation may be followed by closing quotes and brackets.
    is_closing = roles & CLOSES > 0
    closing_words = np.flatnonzero(is_closing[last_chars])
    runs = np.flatnonzero(is_closing & ~np.roll(is_closing, 1))
    run_starts = runs[np.searchsorted(runs, last_chars[closing_words], "right") - 1]
    last_chars[closing_words] = np.maximum(run_starts - 1, word_starts[closing_words])
    ranks[roles[last_chars] & ENDS_SENTENCE > 0] = 0

    words_before = np.searchsorted(word_starts, np.flatnonzero(roles & LINE_BREAK > 0))
    ranks[words_before[words_before > 0] - 1] = 0
    return ranks


def _is_window_minimum(ranks: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of ranks that are 0 or the leftmost minimum of any sliding window."""
    minima = ranks << 32 | np.arange(len(ranks))
    width = 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    is_minimum = ranks == 0
    is_minimum[minima & 0xFFFFFFFF] = True
    return is_minimum
