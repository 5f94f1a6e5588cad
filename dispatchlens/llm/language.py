"""Language identification with one unigram model per language over a fixed vocabulary.

The forward algorithm sums a text's likelihood over all segmentations into subword pieces. Pieces
never cross word boundaries, so the sum factorises over words and a task scores each distinct word
once per shard. Case and non-letter characters are ignored, and a run of more than
``MAX_WORD_CHARACTERS`` without whitespace is split into several words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.arrays import WordCache, map_shards, iter_shards
from dispatchlens.llm.expressions import nested_literal
from dispatchlens.llm.frames import (
    in_sample,
    use_small_arrow_batches,
    with_struct_fields,
)
from dispatchlens.llm.lattice import (
    Lattice,
    Matcher,
    build_lattices,
    build_piece_matcher,
)
from dispatchlens.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    read_byte_pieces,
    resolve_tokenizer_file,
)
from dispatchlens.operators.skew import shuffle_partitions
from dispatchlens.storage.scratch import materialize

UNDETERMINED = "und"

# Fraction of each language's probability mass spread uniformly, so no piece has zero probability.
SMOOTHING = 0.01

MAX_WORD_CHARACTERS = 100

# Pseudocount of familiar words added to every text, since a few rare words are weak evidence.
CREDITED_WORDS = 4


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``log_probabilities[piece, language]``; the last row is for unknown bytes."""

    pieces: list[str]
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    rank_file: Path | str | None = None,
    documents_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` by expectation maximisation.

    The vocabulary is read from a tiktoken ``rank_file``. Priors use all rows; probabilities use the
    full text of about ``documents_per_language`` rows per language, sampled by ``doc_id``. Rows
    with a null ``lang`` are dropped; if no rows remain, the model has no languages.
    """
    pieces = read_byte_pieces(rank_file or resolve_tokenizer_file(MULTILINGUAL_RANKS))
    labelled_df = labelled_df.select("doc_id", "text", "lang").dropna(subset="lang")
    language_counts = dict(sorted(labelled_df.groupBy("lang").count().collect()))
    languages = list(language_counts)
    doc_counts = list(language_counts.values())
    piece_counts = np.zeros((len(pieces) + 1, len(languages)))
    if languages:
        language_id = (
            F.array_position(nested_literal(languages, "array<string>"), F.col("lang"))
            - 1
        )
        doc_count = F.get(
            nested_literal(doc_counts, "array<long>"), language_id.cast("int")
        )
        sample_df = labelled_df.where(in_sample(doc_count, documents_per_language))
        word_counts_df = materialize(
            _count_words_by_language(sample_df.select(language_id, "text")),
            "language-words",
        )
        matcher = labelled_df.sparkSession.sparkContext.broadcast(
            build_piece_matcher(pieces)
        )
        for _ in range(iterations):
            piece_counts = _expected_counts(
                word_counts_df, matcher, _smoothed_log_probabilities(piece_counts)
            )
    return LanguageModel(
        pieces, languages, np.log(doc_counts), _smoothed_log_probabilities(piece_counts)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of the full ``text``, ``lang_pred``, and its posterior ``score``.

    The posterior is normalised over the model's languages only. Use ``familiarity`` to detect
    unknown languages: it is the fraction of words that are at least as likely under some language
    as under a uniform baseline, smoothed with a pseudocount of ``CREDITED_WORDS`` such words.

    Text that is null or has no letters gets ``und`` and zero scores, as does all text if the model
    has no languages. Ties go to the language that sorts first. Rows are scored independently, so
    duplicates get the same result and empty input gives empty output. Other columns are preserved
    unless an output column has the same name.
    """
    use_small_arrow_batches(docs.sparkSession)
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    uniform_log_probs = _smoothed_log_probabilities(
        np.zeros((len(model.log_probabilities), 1))
    )
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (
            build_piece_matcher(model.pieces),
            np.hstack([model.log_probabilities, uniform_log_probs]),
        )
    )

    @WordCache
    def score_words(words: pa.Array) -> np.ndarray:
        """Return each word's log likelihoods, a familiarity flag and a 1 for counting words."""
        scores, baseline = np.hsplit(word_log_likelihoods(*model_bc.value, words), [-1])
        return np.column_stack(
            [scores, (scores >= baseline).any(axis=1), np.ones(len(words))]
        )

    def predict(texts: pa.Array) -> pa.Array:
        sums, has_letters = log_likelihoods(texts, score_words)
        likelihoods, (familiar_counts, word_counts) = (
            sums[:, :-2],
            sums[:, -2:].T + CREDITED_WORDS,
        )
        familiarity = has_letters * familiar_counts / word_counts
        label_ids = np.full(len(texts), len(log_priors))
        score = np.zeros(len(texts))
        if len(log_priors):
            log_joint = likelihoods[has_letters] + log_priors
            label_ids[has_letters] = log_joint.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = {
            "lang_pred": labels.take(label_ids),
            "score": score,
            "familiarity": familiarity,
        }
        return pa.record_batch(columns).to_struct_array()

    result_schema = "lang_pred string, score double, familiarity double"
    return with_struct_fields(docs, map_shards(F.col("text"), predict, result_schema))


def log_likelihoods(
    texts: pa.Array, score_words: Callable[[pa.Array], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log likelihood per language, and a mask of texts that contain letters."""
    words, word_indices, text_indices = _extract_words(texts)
    scores_by_language = score_words(words).T
    text_scores = np.zeros((len(texts), len(scores_by_language)))
    for language_id, scores in enumerate(scores_by_language):
        text_scores[:, language_id] = np.bincount(
            text_indices, scores[word_indices], len(texts)
        )
    return text_scores, np.bincount(text_indices, minlength=len(texts)) > 0


def word_log_likelihoods(
    matcher: Matcher, log_probabilities: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return each word's log likelihood per language, marginalised over its segmentations."""
    word_scores = np.zeros((len(words), log_probabilities.shape[1]))
    for word_slice, lattice in build_lattices(_as_latin1(words), matcher):
        word_scores[word_slice] = _forward(lattice, log_probabilities[lattice.piece])[
            lattice.last_nodes
        ]
    return word_scores


def _as_latin1(words: pa.Array) -> list[str]:
    return [word.decode("latin-1") for word in words.to_numpy(zero_copy_only=False)]


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct words as space-prefixed bytes, and each occurrence's word and text index."""
    tokens = pc.ascii_split_whitespace(texts)
    if (
        pc.binary_length(tokens.flatten()).to_numpy().max(initial=0)
        > MAX_WORD_CHARACTERS
    ):
        long_word_pattern = rf"[^\s\v]{{{MAX_WORD_CHARACTERS}}}"
        tokens = pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, long_word_pattern, r"\0 ")
        )
    encoded = tokens.flatten().dictionary_encode()
    prefixed = pc.utf8_replace_slice(pc.utf8_lower(encoded.dictionary), 0, 0, " ")
    letters = pc.replace_substring_regex(prefixed, r"[^\pL\pM]\PL*", " ")
    cleaned = pc.ascii_rtrim(letters, " ").cast(pa.large_binary()).dictionary_encode()
    word_indices = cleaned.indices.to_numpy()[encoded.indices.to_numpy()]
    is_nonempty = (pc.binary_length(cleaned.dictionary).to_numpy() > 0)[word_indices]
    return (
        cleaned.dictionary,
        word_indices[is_nonempty],
        pc.list_parent_indices(tokens).to_numpy()[is_nonempty],
    )


def _forward(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Compute the log of the total probability of all paths from a word's start to each node."""
    log_alpha = np.zeros((lattice.size, *weights.shape[1:]))
    for edges, nodes, group_starts in lattice.steps():
        path_scores = log_alpha[lattice.source[edges]] + weights[edges]
        log_alpha[nodes] = np.logaddexp.reduceat(path_scores, group_starts)
    return log_alpha


def _edge_posteriors(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Compute each edge's probability of being in its word's segmentation (forward-backward)."""
    log_beta = np.full(lattice.size, -np.inf)
    log_beta[lattice.last_nodes] = 0
    for edges, _, _ in lattice.steps(backward=True):
        path_scores = weights[edges] + log_beta[lattice.target[edges]]
        log_beta[lattice.source[edges]] = np.logaddexp(
            log_beta[lattice.source[edges]], path_scores
        )
    edge_scores = (
        _forward(lattice, weights)[lattice.source] + weights + log_beta[lattice.target]
    )
    return np.exp(edge_scores - log_beta[lattice.first_nodes][lattice.word])


def _count_words_by_language(sample_df: DataFrame) -> DataFrame:
    """Count word occurrences per language, given a DataFrame of language IDs and texts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language_ids, texts in (batch.columns for batch in batches):
            for language_id in language_ids.unique():
                for shard in iter_shards(
                    texts.filter(pc.equal(language_ids, language_id))
                ):
                    words, word_indices, _ = _extract_words(shard)
                    columns = {
                        "language": pa.repeat(language_id, len(words)),
                        "word": words.cast(pa.binary()),
                        "uses": np.bincount(word_indices, minlength=len(words)),
                    }
                    yield pa.record_batch(columns)

    return (
        sample_df.mapInArrow(count_words, "language long, word binary, uses long")
        .repartition(shuffle_partitions(sample_df.sparkSession), "language", "word")
        .groupBy("language", "word")
        .agg(F.sum("uses").alias("uses"))
    )


def _expected_counts(
    words: DataFrame, matcher: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language under the given probabilities (the E-step)."""
    log_probs_bc = words.sparkSession.sparkContext.broadcast(log_probabilities)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs_bc.value.size)
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            word_counts = batch["uses"].to_numpy()
            for word_slice, lattice in build_lattices(
                _as_latin1(batch["word"]), matcher.value
            ):
                flat_indices = (
                    lattice.piece * log_probs_bc.value.shape[1]
                    + language_ids[word_slice][lattice.word]
                )
                posteriors = _edge_posteriors(
                    lattice, log_probs_bc.value.ravel()[flat_indices]
                )
                np.add.at(
                    counts,
                    flat_indices,
                    posteriors * word_counts[word_slice][lattice.word],
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    # Sum as decimals so the result does not depend on aggregation order.
    totals = (
        words.mapInArrow(accumulate_counts, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum(F.col("uses").cast("decimal(28,12)")).cast("double").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Normalise each column to smoothed log probabilities; all-zero columns become uniform."""
    uniform = np.full(counts.shape, 1 / len(counts))
    totals = counts.sum(axis=0)
    probabilities = np.divide(counts, totals, out=uniform.copy(), where=totals > 0)
    return np.log((1 - SMOOTHING) * probabilities + SMOOTHING * uniform)
