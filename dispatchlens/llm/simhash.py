"""Near-duplicate detection with SimHash and bit-sliced fingerprint comparison.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. The 64 bits are
split into blocks. Fingerprints within a small Hamming distance agree on most blocks, so they share
a bucket for at least one combination of blocks (Manku et al., 2007). All pairs in a bucket are
compared; large buckets are tiled across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dispatchlens.llm.arrays import map_shards
from dispatchlens.llm.bit_planes import BITS, unpack_bits, find_hamming_pairs
from dispatchlens.llm.expressions import nested_literal
from dispatchlens.llm.frames import use_small_arrow_batches
from dispatchlens.operators.components import connected_components
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.skew import shuffle_partitions
from dispatchlens.storage.scratch import materialize

# Use more and longer keys above this average bucket size. MAX_KEYS caps shuffle replication.
TARGET_BUCKET_SIZE = 1_024
MAX_KEYS = 64

HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 8_192,
) -> DataFrame:
    """Replace ``text`` with its 64-bit ``fingerprint`` and its group's ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest ``doc_id``. ``tile_rows`` affects only how work is distributed.

    A null or blank text has fingerprint 0 and is linked like any other. A row with a null id joins
    its group but does not determine ``component_id``, which is null only if all ids in the group
    are. Duplicate rows are preserved, and empty input gives empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    fingerprinted = materialize(
        fingerprint_documents(docs, shingle_words).drop("component_id"), "fingerprints"
    )
    distinct = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct = materialize(distinct, "distinct-fingerprints")

    edges = build_fingerprint_edges(
        distinct.select("fingerprint"), max_distance, tile_rows
    )
    components = (
        connected_components(edges)
        .toDF("fingerprint", "root")
        .join(distinct, "fingerprint")
    )
    components = materialize(components, "linked-fingerprints")
    component_ids = components.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked_ids = lookup_join(components, component_ids, ["root"]).select(
        "fingerprint", "linked_id"
    )
    groups = distinct.join(linked_ids, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    packed = fingerprinted.select("fingerprint", F.struct("*").alias("doc"))
    return lookup_join(packed, groups, ["fingerprint"]).select("doc.*", "component_id")


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Replace ``text`` with ``fingerprint``, the bitwise majority of its shingle hashes.

    Shingles are hashed with XXH64 (seed 42), and ties give a 0 bit. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    use_small_arrow_batches(docs.sparkSession)
    fingerprints = map_shards(
        F.col("text"), partial(_compute_simhashes, shingle_words), "long"
    )
    return docs.withColumn("fingerprint", fingerprints).drop("text")


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # bytes.lower() and bytes.split() handle only ASCII letters and whitespace.
        words = text.lower().split()
        shifted_words = (
            islice(words, i, None) for i in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        majority_bits[row] = (
            unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Build edges over distinct fingerprints with the same connectivity as all near pairs.

    Each tile emits a spanning forest instead of all pairs, so it has no more edges than rows.
    """
    masks = key_masks(max_distance, fingerprints.count())
    signed_masks = nested_literal(
        np.array(masks, np.uint64).view(np.int64).tolist(), "array<long>"
    )
    keyed = fingerprints.select(
        "fingerprint", F.posexplode(signed_masks).alias("choice", "mask")
    ).select(
        "fingerprint",
        "choice",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
    )
    return (
        _tile_buckets(keyed, tile_rows)
        .repartition(shuffle_partitions(fingerprints.sparkSession), "tile")
        .sortWithinPartitions("choice", "tile", "fingerprint")
        .mapInArrow(
            partial(_link_tiles, masks, max_distance), "fingerprint long, root long"
        )
    )


def key_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    n_blocks = max_distance + 1
    while (
        n_fingerprints >> (BITS * (n_blocks - max_distance) // n_blocks)
        > TARGET_BUCKET_SIZE
        and comb(n_blocks + 1, max_distance) <= MAX_KEYS
    ):
        n_blocks += 1
    bounds = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    return [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]


def _tile_buckets(keyed: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each large bucket into strips and assign a tile to every pair of strips."""
    large_buckets = (
        keyed.groupBy("choice", "key")
        .agg(F.ceil(F.count("*") / tile_rows).alias("strips"))
        .where(F.col("strips") > 1)
    )
    n_strips = F.coalesce("strips", F.lit(1))
    strip_pair = F.pmod(F.xxhash64("fingerprint"), n_strips), F.col("partner")
    tile = F.xxhash64("choice", "key", F.least(*strip_pair), F.greatest(*strip_pair))
    return (
        lookup_join(
            keyed,
            materialize(large_buckets, "large-buckets"),
            ["choice", "key"],
            "left",
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_strips - 1)))
        .where((n_strips == 1) | (strip_pair[0] != strip_pair[1]))
        .select("choice", tile.alias("tile"), "fingerprint")
    )


def _link_tiles(
    masks: list[int], max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_complete_tiles(batches):
        for mask_index in np.unique(rows[0]):
            _, tiles, fingerprints = rows[:, rows[0] == mask_index]
            key_bits_last = sorted(
                range(BITS), key=lambda bit: masks[mask_index] >> bit & 1
            )
            tile_ends = np.searchsorted(tiles, tiles, "right")
            roots = np.arange(len(tiles))
            unsigned = fingerprints.astype(np.uint64)
            for left, right in find_hamming_pairs(
                unsigned, tile_ends, max_distance, key_bits_last
            ):
                _union_sets(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            endpoints = fingerprints[non_roots], fingerprints[roots[non_roots]]
            yield pa.record_batch(list(endpoints), ["fingerprint", "root"])


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch the sorted choice, tile and fingerprint columns so that no tile spans batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.argmax(rows[1] == rows[1, -1])
        yield rows[:, :last_tile_start]
        pending = rows[:, last_tile_start:]
    yield pending


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so every index points to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
