"""NumPy and Arrow helpers that run on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at a time. Working memory is tens of times larger.
SHARD_BYTES = 2 << 20
CACHE_BYTES = 16 << 20


class WordCache:
    """Memoize a function of distinct words across shards, up to ``CACHE_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], np.ndarray]):
        self._compute = compute
        self._words = pa.array([], pa.large_binary())
        self._values: list[np.ndarray] = []

    def __call__(self, words: pa.Array) -> np.ndarray:
        indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        uncached = words.filter(indices < 0)
        values = np.concatenate([*self._values, self._compute(uncached)])
        indices[indices < 0] = np.arange(len(self._words), len(values))
        if self._words.nbytes + uncached.nbytes + values.nbytes <= CACHE_BYTES:
            self._words, self._values = pa.concat_arrays([self._words, uncached]), [
                values
            ]
        return values[indices]


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``budget``. Oversized items get their own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null ``texts`` and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array delimited by ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_shards(texts: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[pa.Array]:
    """Yield size-bounded shards of whole texts, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    return (
        texts[part]
        for part in slice_by_budget(pc.binary_length(texts).to_numpy(), shard_bytes)
    )


def map_shards(
    text: Column,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply ``compute`` to shards of ``text`` in an Arrow UDF, expecting one result per text."""

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [compute(shard) for shard in iter_shards(texts, shard_bytes)]
        )
        # Workers are reused across tasks and would otherwise hold this memory during other stages.
        pa.default_memory_pool().release_unused()
        return results

    return process_batch(text.cast("string"))
