"""Subword segmentation lattices, laid out for vectorised traversal of many words at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np

from dispatchlens.llm.arrays import sizes_to_offsets, parent_indices, slice_by_budget

# Character budget per lattice. Each character produces about three edges.
LATTICE_CHARACTERS = 1 << 15

# An Aho-Corasick automaton that returns piece IDs, paired with the length of each piece.
Matcher = tuple[ahocorasick.Automaton, np.ndarray]


def build_piece_matcher(pieces: Sequence[str]) -> Matcher:
    """Index ``pieces``. The ID ``len(pieces)`` is reserved for out-of-vocabulary characters."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for piece_id, piece in enumerate(pieces):
        automaton.add_word(piece, piece_id)
    automaton.make_automaton()
    return automaton, np.array([*map(len, pieces), 1], np.int32)


class LatticeStep(NamedTuple):
    """The ``edges`` that end at the same depth in their words, grouped by target ``nodes``."""

    edges: slice
    nodes: np.ndarray
    group_starts: np.ndarray


class Lattice:
    """A DAG with a node per character boundary and a ``source`` to ``target`` edge per piece match.

    Edges with the same target are stored contiguously, longest piece first.
    """

    def __init__(self, words: Sequence[str], matcher: Matcher):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = sizes_to_offsets(lengths)
        self.text = "".join(words)
        self.size = len(self.text) + len(words)
        self.first_nodes = offsets[:-1] + np.arange(len(words))
        self.last_nodes = self.first_nodes + lengths

        ends, piece_ids = _find_matches(self.text, matcher)
        word_indices = parent_indices(lengths)[ends]
        depth = ends + 1 - offsets[word_indices]
        piece_lengths = matcher[1][piece_ids]
        in_word_matches = np.flatnonzero(piece_lengths <= depth)
        downcast_depth = depth[in_word_matches].astype(
            np.min_scalar_type(lengths.max())
        )
        order = in_word_matches[np.argsort(downcast_depth, kind="stable")]

        self.word = word_indices[order]
        self.piece = piece_ids[order]
        self.last_character = ends[order]
        self.target = self.last_character + self.word + 1
        self.source = self.target - piece_lengths[order]
        self._groups = np.flatnonzero(np.diff(self.target, prepend=-1))
        self._step_edges = np.searchsorted(
            depth[order], np.arange(lengths.max() + 1), "right"
        )
        self._step_groups = np.searchsorted(self._groups, self._step_edges)

    def steps(self, backward: bool = False) -> Iterator[LatticeStep]:
        """Yield edges grouped by depth in topological order, or in reverse if ``backward``."""
        depths = range(len(self._step_edges) - 1)
        for depth in reversed(depths) if backward else depths:
            edges = slice(self._step_edges[depth], self._step_edges[depth + 1])
            groups = self._groups[
                self._step_groups[depth] : self._step_groups[depth + 1]
            ]
            yield LatticeStep(edges, self.target[groups], groups - edges.start)


def build_lattices(
    words: Sequence[str], matcher: Matcher
) -> Iterator[tuple[slice, Lattice]]:
    """Yield lattices of bounded size, each with the slice of ``words`` it covers."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return (
        (word_slice, Lattice(words[word_slice], matcher))
        for word_slice in slice_by_budget(lengths, LATTICE_CHARACTERS)
    )


def _find_matches(text: str, matcher: Matcher) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's inclusive end index and piece ID, sorted by end, then longest first."""
    automaton, piece_lengths = matcher
    ends, piece_ids = (
        np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)
        .reshape(-1, 2)
        .T
    )
    in_vocabulary = np.zeros(len(text), bool)
    in_vocabulary[ends[piece_lengths[piece_ids] == 1]] = True
    oov_positions = np.flatnonzero(~in_vocabulary)
    insert_at = np.searchsorted(ends, oov_positions, "right")
    return np.insert(ends, insert_at, oov_positions), np.insert(
        piece_ids, insert_at, len(piece_lengths) - 1
    )
