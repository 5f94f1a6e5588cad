"""Test decontamination and the FM-index against a brute-force search."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dispatchlens.llm.decontamination import find_contamination, remove_spans
from dispatchlens.llm.fm_index import SEPARATOR, FmIndex
from dispatchlens.llm.queries import document_contamination
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(texts, items, window_words=10):
    """Yield the word count, matched word positions and matched benchmark item IDs for each text."""
    windows = {}
    for item_id, item_text in items:
        words = words_of(item_text)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_key = "" if item_id is None else str(item_id)
            windows.setdefault(tuple(words[start : start + window_words]), set()).add(
                item_key
            )
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, windows)):
            for start in range(len(words) - size + 1):
                if item_ids := windows.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), sorted(hit_positions), sorted(matched_ids)


@given(
    symbols=st.lists(st.integers(0, 3), max_size=200),
    phrase=st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_index_locates_every_occurrence(symbols, phrase):
    padded = np.array([phrase + [SEPARATOR] * (4 - len(phrase))], np.uint8)
    _, starts = FmIndex(np.array([*symbols, SEPARATOR], np.uint8), 3).find(padded)
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(starts) == expected


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 300, "shard_bytes": 500}])
def test_hits_match_brute_force_across_block_and_shard_sizes(spark, sizes):
    rng = random.Random(2)
    items = [(i % 12, random_text(rng, rng.randint(3, 8), 4)) for i in range(14)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "TWO, words"),
        (22, "École"),
        (23, "𝒜stral letters"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(80), 5) for _ in range(150)),
        "two",
        "words",
    ]
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    rows = collect_sorted_by_id(
        find_contamination(make_documents(spark, texts), benchmark, 5, **sizes)
    )
    for row, (n_words, hit_positions, item_ids) in zip(
        rows, brute_force_search(texts, items, 5), strict=True
    ):
        covered = [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ]
        assert (row.n_words, covered, row.n_hit, row["items"]) == (
            n_words,
            hit_positions,
            len(hit_positions),
            item_ids,
        )
        assert all(a.end_word < b.first_word for a, b in zip(row.spans, row.spans[1:]))
        for span in row.spans:
            span_words = words_of(row.text)[span.first_word : span.end_word]
            assert words_of(row.text[span.start : span.end]) == span_words


def test_removes_contaminated_spans_from_text(spark):
    texts = [
        None,
        "clean",
        "😀 Big cat; big CAT, ünd big cat",
        "filler " * 300_000 + "big cat!",
    ]
    scanned_df = find_contamination(
        make_documents(spark, texts), table(spark, [(1, "big cat")], BENCHMARK_SCHEMA)
    )
    rows = collect_sorted_by_id(
        scanned_df.withColumn("text", remove_spans(F.col("text"), F.col("spans")))
    )
    assert [row.text for row in rows] == [
        None,
        "clean",
        "😀 , ünd ",
        "filler " * 300_000 + "!",
    ]


def test_empty_benchmark_produces_no_hits(spark):
    (row,) = find_contamination(
        make_documents(spark, ["a b"]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.spans, row["items"]) == (2, 0, [], [])


def test_sample_documents_match_brute_force(spark, medium_dir):
    docs = collect_sorted_by_id(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    items = spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    expected = [
        (
            doc.doc_id,
            n_words,
            len(hit_positions),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc, (n_words, hit_positions, ids) in zip(
            docs, brute_force_search([doc.text for doc in docs], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_by_id(document_contamination(spark, medium_dir)) == expected
