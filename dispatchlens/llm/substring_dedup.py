"""Deduplicate passages using sliding windows (spans) of consecutive sentences.

Every span is hashed to 128 bits and matched across the corpus. The document with the smallest id
keeps a span's first occurrence; sentences covered by any other occurrence are removed. Each task
pre-aggregates its own duplicates, so even a span found in a third of all documents contributes
only a few candidates per task. Hashes are shuffled once to choose among the candidates, and texts
once to join with their duplicate hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dispatchlens.llm.arrays import sizes_to_offsets, concat_ranges, iter_shards
from dispatchlens.llm.frames import use_small_arrow_batches, with_struct_fields
from dispatchlens.llm.sentences import Sentences, split_sentences
from dispatchlens.operators.joins import lookup_join

MAX_ID = 2**63 - 1

# Sentence splitting uses four bytes per character, so these shards are smaller than usual.
SHARD_BYTES = 1 << 18

RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_sentences": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
RESULT_TYPE = (
    "text string, n_sentences long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)


class SpanRule(NamedTuple):
    """Settings for duplicate span detection.

    A span is ``sentences`` consecutive sentences, or the whole text if it has fewer. Sentences
    longer than ``run_on_words`` are split, so any ``(sentences + 2) * run_on_words`` words contain
    a full span, even if quoted from within long sentences or unpunctuated. All duplicates are
    removed, except those shorter than ``min_characters``.
    """

    sentences: int = 3
    run_on_words: int = 10
    min_characters: int = 0


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove spans that occur earlier in the same ``text`` or in one with a smaller ``doc_id``.

    Sentences are compared exactly after normalising whitespace. ``n_sentences`` and ``n_removed``
    are sentence counts, and ``removed_spans`` lists the removed ranges as zero-based, end-exclusive
    code point offsets.

    Null and empty texts are unchanged. Rows that share an id are not deduplicated against each
    other, and null ids sort last. Empty input gives empty output. Other columns are preserved
    unless they share a name with an output column.
    """
    if min(rule.sentences, rule.run_on_words) < 1:
        raise ValueError(
            "a span needs at least one sentence, and a sentence at least one word"
        )
    use_small_arrow_batches(docs.sparkSession)
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("owner")

    @F.arrow_udf(RESULT_TYPE)
    def deduplicate(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        return pa.array(
            _deduplicate_texts(texts, duplicate_hashes, rule), RESULT_ARROW_TYPE
        )

    spans = docs.select(owner, F.col("text").cast("string")).mapInArrow(
        partial(_preaggregate_span_owners, rule),
        "hash binary, owner long, is_beaten boolean",
    )
    # Duplicates already found within a task need no global comparison, so salt them by owner.
    hash_window = Window.partitionBy("hash", F.when(F.col("is_beaten"), F.col("owner")))
    duplicates = (
        spans.withColumn("first_owner", F.min("owner").over(hash_window))
        .where("is_beaten OR owner > first_owner")
        .groupBy("owner")
        .agg(F.collect_list("hash").alias("lost"))
    )
    rows = lookup_join(
        docs.select(owner, F.struct("*").alias("doc")), duplicates, ["owner"], "left"
    )
    # Store the result struct in the text field to avoid column name collisions.
    result = deduplicate(F.col("doc.text").cast("string"), "lost")
    rows = rows.select(F.col("doc").withField("text", result).alias("doc"))
    return with_struct_fields(rows.select("doc.*"), F.col("text"))


def sentences(text: str, rule: SpanRule = SpanRule()) -> list[str]:
    """Split ``text`` into sentences, keeping trailing whitespace so they concatenate back to it."""
    starts = split_sentences([text], rule.run_on_words).starts
    return [text[start:end] for start, end in pairwise([*starts, len(text)])]


def _hash_spans(split: Sentences, rule: SpanRule) -> tuple[list[bytes], np.ndarray]:
    """Return all span hashes in order, and the number of spans per text."""
    sentence_counts = np.diff(split.text_offsets)
    span_counts = np.maximum(sentence_counts - rule.sentences + 1, sentence_counts > 0)
    starts = concat_ranges(split.text_offsets[:-1], span_counts)
    ends = starts + np.repeat(np.minimum(sentence_counts, rule.sentences), span_counts)
    normalized = split.normal.tobytes()
    byte_offsets = split.normal_offsets * split.normal.itemsize
    bounds = zip(byte_offsets[starts].tolist(), byte_offsets[ends].tolist())
    return [
        xxh3_128_digest(normalized[start:end]) for start, end in bounds
    ], span_counts


def _preaggregate_span_owners(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each owner's span hashes, setting ``is_beaten`` if a smaller owner is found locally.

    Only spans in the current shard and those that keep recurring from earlier shards are compared.
    """
    recurring_hashes = pa.array([], pa.binary())
    recurring_owners = np.empty(0, np.int64)
    for hashes, owners in _iter_shard_spans(rule, batches):
        hashes = pa.concat_arrays([recurring_hashes, hashes])
        owners = np.append(recurring_owners, owners)
        span_ids = hashes.dictionary_encode().indices.to_numpy()
        order = np.lexsort((owners, span_ids))
        is_first = np.diff(span_ids[order], prepend=-1) != 0
        is_new = (is_first | (owners[order] != np.roll(owners[order], 1))) & (
            order >= len(recurring_hashes)
        )
        new_rows = order[is_new]
        yield pa.record_batch(
            {
                "hash": hashes.take(new_rows),
                "owner": owners[new_rows],
                "is_beaten": ~is_first[is_new],
            }
        )
        repeated_rows = order[is_first & ~np.roll(is_first, -1)]
        recurring_hashes = hashes.take(repeated_rows)
        recurring_owners = owners[repeated_rows]


def _iter_shard_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        owners = batch["owner"].to_numpy()
        for shard in iter_shards(batch["text"], SHARD_BYTES):
            split = split_sentences(shard.to_pylist(), rule.run_on_words)
            hashes, counts = _hash_spans(split, rule)
            yield pa.array(hashes, pa.binary()), np.repeat(owners[: len(shard)], counts)
            owners = owners[len(shard) :]


def _deduplicate_texts(
    texts: pa.Array, duplicate_hashes: pa.Array, rule: SpanRule
) -> Iterator[tuple]:
    """Yield one result row per text, given the hashes of its spans that other documents own."""
    rows = zip(texts.is_valid().to_pylist(), duplicate_hashes)
    for shard in (shard.to_pylist() for shard in iter_shards(texts, SHARD_BYTES)):
        split = split_sentences(shard, rule.run_on_words)
        hashes, counts = _hash_spans(split, rule)
        bounds = pairwise(split.text_offsets.tolist()), pairwise(
            sizes_to_offsets(counts).tolist()
        )
        for text, sentence_range, span_range, (is_valid, duplicates) in zip(
            shard, *bounds, rows
        ):
            starts = split.starts[slice(*sentence_range)]
            ranges = _find_duplicate_ranges(
                hashes[slice(*span_range)], duplicates.as_py() or (), rule
            )
            deduplicated, n_removed, removed_spans = _remove_duplicate_ranges(
                text, starts, ranges, rule
            )
            yield deduplicated if is_valid else None, len(
                starts
            ), n_removed, removed_spans


def _find_duplicate_ranges(
    hashes: list[bytes], duplicate_hashes: Sequence[bytes], rule: SpanRule
) -> list[list[int]]:
    """Return the merged, end-exclusive sentence ranges covered by duplicate spans."""
    if not duplicate_hashes and len(set(hashes)) == len(hashes):
        return []
    seen, ranges = set(duplicate_hashes), []
    for start, span_hash in enumerate(hashes):
        if span_hash not in seen:
            seen.add(span_hash)
        elif ranges and start <= ranges[-1][1]:
            ranges[-1][1] = start + rule.sentences
        else:
            ranges.append([start, start + rule.sentences])
    return ranges


def _remove_duplicate_ranges(
    text: str, starts: np.ndarray, ranges: list[list[int]], rule: SpanRule
) -> tuple[str, int, list[tuple[int, int]]]:
    """Return ``text`` without ``ranges``, the removed sentence count, and the removed offsets."""
    segments = []
    removed_spans = []
    n_removed = 0
    cursor = 0
    for first, end in ranges:
        start = int(starts[first])
        stop = int(starts[end]) if end < len(starts) else len(text)
        if len(text[start:stop].strip()) >= rule.min_characters:
            # Preserve the trailing line break when the removed range starts mid-line.
            starts_mid_line = first > 0 and "\n" not in text[starts[first - 1] : start]
            stop -= starts_mid_line and text[stop - 1] == "\n"
            segments.append(text[cursor:start])
            removed_spans.append((start, stop))
            n_removed = n_removed + len(starts[first:end])
            cursor = stop
    return "".join([*segments, text[cursor:]]), n_removed, removed_spans
