"""Detect benchmark contamination in training texts using one FM-index per corpus shard.

The corpus is never shuffled. Each task indexes the texts it reads, one shard at a time, and runs a
backward search for every benchmark window. Words outside the benchmark vocabulary cannot be part
of a match, so each run of them is collapsed into a single separator in the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dispatchlens.llm.arrays import (
    SHARD_BYTES,
    map_shards,
    to_utf8_buffers,
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from dispatchlens.llm.expressions import PLAIN_WORD, let, text_or_empty, total
from dispatchlens.llm.fm_index import SEPARATOR, FmIndex
from dispatchlens.llm.frames import use_small_arrow_batches
from dispatchlens.storage.scratch import materialize

SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"

# Maps each byte to its lowercase form, or to zero if it is a word delimiter.
WORD_BYTES = bytes(
    b if re.match(PLAIN_WORD, chr(b)) else 0 for b in bytes(range(256)).lower()
)


class _TokenizedTexts(NamedTuple):
    """Flattened words of several texts, with their byte ranges and each text's word offset."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray


class _WindowIndex(NamedTuple):
    """Distinct windows as rows of token IDs, each mapped to the benchmark items containing it."""

    vocabulary: pa.Array
    phrases: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 4 << 20,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its full ``text`` and the benchmark.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window_words``
    consecutive words of an item, or the entire item if it is shorter. Matching ignores ASCII case
    and punctuation. The added columns are ``n_words``, ``items`` (sorted IDs of the matched items,
    as strings), ``spans`` (merged match ranges in words and in code points, zero-based and
    end-exclusive) and ``n_hit`` (the number of words in those spans).

    The benchmark is broadcast in blocks of at most ``block_bytes``, or a single oversized item, and
    each block costs one pass over the corpus. Neither ``block_bytes`` nor ``shard_bytes`` affects
    the results.

    Null or empty texts in either input have no words. Benchmark rows sharing an ID count as one
    item, and a null ID is treated as an empty string. Duplicate documents get identical results, an
    empty corpus returns no rows and an empty benchmark matches nothing. Other columns are preserved
    unless an output column has the same name.
    """
    use_small_arrow_batches(docs.sparkSession)
    df = docs.withColumns(
        {"spans": F.array().cast(SPANS_TYPE), "items": F.array().cast("array<string>")}
    )
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        df = materialize(df, "contamination") if block_idx else df
        df = _with_matches(df, _build_window_index(block, window_words), shard_bytes)
    span_lengths = F.transform("spans", lambda span: span.end_word - span.first_word)
    return df.withColumn("n_hit", total(span_lengths))


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` found by :func:`find_contamination` from ``text``, preserving nulls."""

    def join_remaining_text(ranges: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], F.length(text))
        parts = F.zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        )
        return F.when(F.size(ranges) > 0, F.array_join(parts, "")).otherwise(text)

    return let(spans, join_remaining_text)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield benchmark items in size-limited blocks. Always yields at least one block."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    block, size = [], 0
    for item in benchmark.select(
        item_id, text_or_empty().alias("text")
    ).toLocalIterator():
        item_size = len(item.item_id) + len(item.text.encode()) + 1
        if block and size + item_size > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item_size
    yield block


def _build_window_index(block: list[Row], window_words: int) -> _WindowIndex:
    words = _words(
        *to_utf8_buffers(pa.array([item.text for item in block], pa.string()))
    )
    encoded = words.values.dictionary_encode()
    symbols = (encoded.indices.to_numpy() + 1).astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    word_counts = np.diff(words.text_offsets)
    n_windows = np.maximum(word_counts - window_words + 1, word_counts > 0)
    item_idx = parent_indices(n_windows)
    starts = concat_ranges(words.text_offsets[:-1], n_windows)
    phrases = np.full((len(starts), window_words), SEPARATOR, symbols.dtype)
    for offset in range(window_words):
        in_bounds = offset < word_counts[item_idx]
        phrases[in_bounds, offset] = symbols[starts[in_bounds] + offset]
    phrases, inverse, counts = np.unique(
        phrases, axis=0, return_inverse=True, return_counts=True
    )
    item_ids = pa.array([row.item_id for row in block], pa.string())
    items = item_idx[np.argsort(inverse.ravel())]
    return _WindowIndex(
        encoded.dictionary, phrases, sizes_to_offsets(counts), items, item_ids
    )


def _words(data: np.ndarray, text_starts: np.ndarray) -> _TokenizedTexts:
    normalized = np.frombuffer(data.tobytes().translate(WORD_BYTES), np.uint8)
    is_word_byte = normalized != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_starts] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    values = to_binary_array(normalized[is_word_byte], sizes_to_offsets(ends - starts))
    return _TokenizedTexts(values, starts, ends, np.searchsorted(starts, text_starts))


def _with_matches(df: DataFrame, windows: _WindowIndex, shard_bytes: int) -> DataFrame:
    """Merge the matches for one benchmark block into the accumulated ``spans`` and ``items``."""
    broadcast_windows = df.sparkSession.sparkContext.broadcast(tuple(windows))
    matches = map_shards(
        F.col("text"),
        lambda texts: _search_shard(texts, _WindowIndex(*broadcast_windows.value)),
        f"n_words long, places {SPANS_TYPE}, items array<string>",
        shard_bytes,
    )
    return df.withColumns(
        {
            "n_words": matches["n_words"],
            "spans": _merged(F.concat("spans", matches["places"])),
            "items": F.sort_array(F.array_union("items", matches["items"])),
        }
    )


def _search_shard(texts: pa.Array, windows: _WindowIndex) -> pa.Array:
    data, text_starts = to_utf8_buffers(texts)
    words = _words(data, text_starts)
    phrase_ids, first_word = _find_occurrences(words, windows)
    end_word = first_word + np.count_nonzero(windows.phrases[phrase_ids], axis=1)
    match_offsets = np.searchsorted(first_word, words.text_offsets)
    text_idx = parent_indices(np.diff(match_offsets))
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    spans = {
        "first_word": first_word - words.text_offsets[text_idx],
        "end_word": end_word - words.text_offsets[text_idx],
        "start": to_char_offsets(words.starts[first_word])
        - to_char_offsets(text_starts[text_idx]),
        "end": to_char_offsets(words.ends[end_word - 1])
        - to_char_offsets(text_starts[text_idx]),
    }
    columns = {
        "n_words": np.diff(words.text_offsets),
        "places": pa.ListArray.from_arrays(
            match_offsets, pa.record_batch(spans).to_struct_array()
        ),
        "items": _group_items_by_text(phrase_ids, match_offsets, windows),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_occurrences(
    words: _TokenizedTexts, windows: _WindowIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase ID and first word index of each match in a shard, sorted by position."""
    symbols = pc.index_in(words.values, windows.vocabulary).fill_null(-1).to_numpy() + 1
    text_ends = words.text_offsets[1:]
    symbols = np.insert(symbols.astype(windows.phrases.dtype), text_ends, SEPARATOR)
    indexed = np.flatnonzero(
        (symbols != SEPARATOR) | np.append(True, symbols[:-1] != SEPARATOR)
    )
    phrase_ids, starts = FmIndex(symbols[indexed], len(windows.vocabulary)).find(
        windows.phrases
    )
    sort_order = np.argsort(starts)
    positions = indexed[starts[sort_order]]
    texts_before = np.searchsorted(text_ends + np.arange(len(text_ends)), positions)
    return phrase_ids[sort_order], positions - texts_before


def _group_items_by_text(
    phrase_ids: np.ndarray, match_offsets: np.ndarray, windows: _WindowIndex
) -> pa.Array:
    sizes = np.diff(match_offsets)
    matched_items = [np.empty(0, np.int64)]
    for text_idx in np.flatnonzero(sizes):
        unique_ids = np.unique(
            phrase_ids[match_offsets[text_idx] : match_offsets[text_idx + 1]]
        )
        starts = windows.item_offsets[unique_ids]
        ends = windows.item_offsets[unique_ids + 1]
        matched_items.append(
            np.unique(windows.items[concat_ranges(starts, ends - starts)])
        )
        sizes[text_idx] = len(matched_items[-1])
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), windows.item_ids.take(np.concatenate(matched_items))
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """

    def sort_bounds(ranges: Column) -> Column:
        fields = ("first_word", "end_word", "start", "end")
        return F.arrays_zip(*(F.sort_array(ranges[field]) for field in fields)).cast(
            SPANS_TYPE
        )

    def merge_intervals(bounds: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.nvl(
                F.get(bounds, i).first_word > F.get(bounds, i - 1).end_word, F.lit(True)
            )

        return F.zip_with(
            F.filter(bounds, lambda _, i: has_gap_before(i)),
            F.filter(bounds, lambda _, i: has_gap_before(i + 1)),
            lambda head, tail: F.struct(
                head.first_word, tail.end_word, head["start"], tail["end"]
            ),
        )

    return let(let(spans, sort_bounds), merge_intervals).cast(SPANS_TYPE)
