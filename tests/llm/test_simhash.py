"""Test SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dispatchlens.llm.bit_planes import find_hamming_pairs
from dispatchlens.llm.queries import document_near_duplicates
from dispatchlens.llm.simhash import (
    build_fingerprint_edges,
    fingerprint_documents,
    key_masks,
    near_duplicate_groups,
)
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
)


def fingerprint(text, shingle_words=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_clustered_hashes(rng, count):
    hashes = [rng.getrandbits(64) for _ in range(5)]
    while len(hashes) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    return list(dict.fromkeys(hashes))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    hashes = generate_clustered_hashes(random.Random(radius), 300) * 2
    stops = np.minimum((np.arange(len(hashes)) // 410 + 1) * 410, len(hashes))
    batches = find_hamming_pairs(np.array(hashes, np.uint64), stops, radius)
    actual_pairs = [pair for left, right in batches for pair in zip(left, right)]
    assert sorted(actual_pairs) == [
        (i, j)
        for i, j in combinations(range(len(hashes)), 2)
        if j < stops[i] and (hashes[i] ^ hashes[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("fingerprints", "keys"), [(10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_any_three_bit_flips_preserve_at_least_one_blocking_key(fingerprints, keys):
    masks = key_masks(3, fingerprints)
    flips = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert len(masks) == keys and all(
        any(not flip & mask for mask in masks) for flip in flips
    )


@pytest.mark.parametrize("tile_rows", [7, 8_192])
def test_fingerprint_edges_yield_same_components_as_brute_force(spark, tile_rows):
    hashes = (
        np.array(generate_clustered_hashes(random.Random(5), 600), np.uint64)
        .view(np.int64)
        .tolist()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    edges = build_fingerprint_edges(
        table(session, zip(hashes), "fingerprint long"), 3, tile_rows
    )
    pairs = (
        (a, b) for a, b in combinations(hashes, 2) if ((a ^ b) % 2**64).bit_count() <= 3
    )
    assert connected_components(hashes, edges.collect()) == connected_components(
        hashes, pairs
    )


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(
    spark, shingle_words
):
    texts = [*EDGE_CASE_TEXTS, "a b c d", random_text(random.Random(1), 20_000)]
    rows = collect_sorted_by_id(
        fingerprint_documents(make_documents(spark, texts), shingle_words)
    )
    expected = [fingerprint(text, shingle_words) for text in texts]
    assert [row.fingerprint % 2**64 for row in rows] == expected


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    docs = make_documents(spark, ["one two three", "é"]).withColumn(
        "expected", F.xxhash64("text")
    )
    assert all(
        row.fingerprint == row.expected for row in fingerprint_documents(docs).collect()
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (7, None),
        (3, " "),
        (None, ""),
        (None, "alone"),
        (9, "a b"),
        (9, "a b"),
        (7, "A B"),
    ]
    groups = near_duplicate_groups(table(spark, rows, "doc_id long, text string"))
    actual = sorted(
        map(str, groups.select("doc_id", "component_id").toArrow().to_pylist())
    )
    expected = [(7, 3), (3, 3), (None, 3), (None, None), (9, 7), (9, 7), (7, 7)]
    assert actual == sorted(
        str({"doc_id": doc_id, "component_id": component_id})
        for doc_id, component_id in expected
    )


def test_sample_documents_match_brute_force(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    fingerprints = {doc.doc_id: fingerprint(doc.text) for doc in docs}
    pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    component_ids = connected_components(fingerprints, pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_sorted_by_id(document_near_duplicates(spark, medium_dir)) == expected
