"""Count unigram tokens with a Viterbi search, without materializing the tokens.

Aho-Corasick finds the vocabulary matches. Each position in a word stores only its best path score
and the number of pieces on that path. The search follows the unigram encoder's rules:

- ties go to the path whose last piece starts first;
- an out-of-vocabulary character scores ten below the lowest-scoring piece;
- with byte fallback it counts as one token per UTF-8 byte; otherwise a run of them counts as one.

Scores are summed in double precision, as in the ``tokenizers`` library.
"""

from __future__ import annotations

from collections import deque
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dispatchlens.llm.arrays import (
    WordCache,
    map_shards,
    to_utf8_buffers,
    to_binary_array,
    sizes_to_offsets,
)
from dispatchlens.llm.frames import use_small_arrow_batches
from dispatchlens.llm.lattice import (
    LATTICE_CHARACTERS,
    Lattice,
    Matcher,
    build_lattices,
    build_piece_matcher,
)
from dispatchlens.llm.vocabularies import SCORED_PIECES, resolve_tokenizer_file

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0


class _Vocabulary(NamedTuple):
    normalizer: SentencePieceProcessor
    matcher: Matcher
    scores: np.ndarray
    has_bytes: bool
    spans_words: bool


def count_tokens(docs: DataFrame, model_file: Path | str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text`` excluding BOS and EOS tokens.

    Pieces, scores and normalisation come from the SentencePiece ``model_file``. It is always read
    as a unigram model, so counts for a BPE model file do not reflect its merge rules.

    Null and empty texts have 0 tokens. Rows are counted independently, so duplicate rows get the
    same result and empty input gives empty output. An existing ``n_tokens`` column is overwritten;
    other columns are preserved.
    """
    use_small_arrow_batches(docs.sparkSession)
    vocabulary = _read_vocabulary(model_file or resolve_tokenizer_file(SCORED_PIECES))
    broadcast = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    word_cache = WordCache(
        lambda words: _count_word_tokens(words, _Vocabulary(*broadcast.value))
    )

    def count_shard_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            _count_text_tokens(texts, _Vocabulary(*broadcast.value), word_cache)
        )

    return docs.withColumn(
        "n_tokens", map_shards(F.col("text"), count_shard_tokens, "long")
    )


def _read_vocabulary(model_file: Path | str) -> _Vocabulary:
    model = SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    pieces = [
        model.id_to_piece(piece_id).replace(SPACE_MARK, " ") for piece_id in regular_ids
    ]
    scores = [model.get_score(piece_id) for piece_id in regular_ids]
    return _Vocabulary(
        normalizer=model,
        matcher=build_piece_matcher(pieces),
        scores=np.array([*scores, min(scores) - UNKNOWN_PENALTY]),
        has_bytes=any(map(model.is_byte, range(len(model)))),
        spans_words=any(" " in piece.lstrip(" ") for piece in pieces)
        or " " not in pieces,
    )


def _count_text_tokens(
    texts: pa.Array, vocabulary: _Vocabulary, word_cache: WordCache
) -> np.ndarray:
    """Count tokens per text, splitting at forced boundaries and searching each unique word once."""
    normalized = vocabulary.normalizer.normalize(texts.to_pylist())
    data, text_starts = to_utf8_buffers(
        pa.array([text.replace(SPACE_MARK, " ") for text in normalized])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    if not vocabulary.spans_words:
        is_space = data == ord(" ")
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    token_offsets = sizes_to_offsets(
        word_cache(encoded.dictionary)[encoded.indices.to_numpy()]
    )
    return np.diff(token_offsets[np.searchsorted(boundaries, text_starts)])


def _count_word_tokens(encoded: pa.Array, vocabulary: _Vocabulary) -> np.ndarray:
    words = encoded.cast(pa.large_string()).to_numpy(zero_copy_only=False)
    is_oversized = pc.binary_length(encoded).to_numpy() > LATTICE_CHARACTERS
    counts = np.zeros(len(words), np.int64)
    regular_indices = np.flatnonzero(~is_oversized)
    counts[is_oversized] = [
        _streaming_best_path_length(word, vocabulary) for word in words[is_oversized]
    ]
    for chunk, lattice in build_lattices(words[regular_indices], vocabulary.matcher):
        counts[regular_indices[chunk]] = _best_path_lengths(lattice, vocabulary)
    return counts


def _best_path_lengths(lattice: Lattice, vocabulary: _Vocabulary) -> np.ndarray:
    """Return the number of tokens on each word's Viterbi path."""
    weights = vocabulary.scores[lattice.piece]
    is_unknown = lattice.piece == len(vocabulary.scores) - 1
    n_tokens = np.ones(len(weights), np.int64)
    if vocabulary.has_bytes:
        n_tokens[is_unknown] = [
            len(lattice.text[i].encode()) for i in lattice.last_character[is_unknown]
        ]
    can_merge = is_unknown & (not vocabulary.has_bytes)

    best_scores = np.zeros(lattice.size)
    lengths = np.zeros(lattice.size, np.int64)
    ends_in_unknown = np.zeros(lattice.size, bool)
    for edges, nodes, group_starts in lattice.steps():
        path_scores = best_scores[lattice.source[edges]] + weights[edges]
        best_scores[nodes] = np.maximum.reduceat(path_scores, group_starts)
        tied = np.flatnonzero(path_scores == best_scores[lattice.target[edges]])
        best_edges = edges.start + tied[np.searchsorted(tied, group_starts)]
        sources = lattice.source[best_edges]
        ends_in_unknown[nodes] = can_merge[best_edges]
        lengths[nodes] = (
            lengths[sources]
            + n_tokens[best_edges]
            - (can_merge[best_edges] & ends_in_unknown[sources])
        )
    return lengths[lattice.last_nodes]


def _streaming_best_path_length(word: str, vocabulary: _Vocabulary) -> int:
    """Compute the Viterbi path length in constant memory, for a word too long for a lattice."""
    automaton, piece_lengths = vocabulary.matcher
    sizes = piece_lengths.tolist()
    scores = vocabulary.scores.tolist()
    unknown_id = len(scores) - 1
    matches = automaton.iter(word)
    match = next(matches, None)
    recent_states = deque([(0.0, 0, False)], max(sizes))
    for position, character in enumerate(word):
        pieces = []
        while match and match[0] == position:
            pieces.append(match[1])
            match = next(matches, None)
        if not pieces or sizes[pieces[-1]] > 1:
            pieces.append(unknown_id)
        best_piece = max(
            pieces, key=lambda piece: recent_states[-sizes[piece]][0] + scores[piece]
        )
        score, length, ends_in_unknown = recent_states[-sizes[best_piece]]
        n_tokens = 1
        if best_piece == unknown_id:
            n_tokens = (
                len(character.encode())
                if vocabulary.has_bytes
                else int(not ends_in_unknown)
            )
        recent_states.append(
            (score + scores[best_piece], length + n_tokens, best_piece == unknown_id)
        )
    return recent_states[-1][1]
