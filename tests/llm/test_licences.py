"""Test licence scanning against a brute-force phrase search and example notices."""

import random
import re

import pytest

from dispatchlens.llm.licence_templates import NOTICES, Template
from dispatchlens.llm.licences import document_frequencies, scan_licences
from dispatchlens.llm.queries import document_licences
from tests.llm.rows import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents

PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


def brute_force_search(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_brute_force(spark, small_dir, tmp_path):
    rng = random.Random(8)
    parts = [
        "CC",
        "by",
        "cc-by",
        "General\nPublic",
        "license",
        "all rights",
        "reserved.",
        "écc",
    ]
    texts = [
        " ".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += ["filler " * 100_000 + "cc by all rights reserved " * 50_000]
    texts += [
        doc.text
        for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(document_licences(spark, str(tmp_path)))
    assert [row[1:6] for row in rows] == [brute_force_search(text) for text in texts]
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_notice_match_requires_key_phrases_and_minimum_word_coverage(spark):
    cases = {
        "Released under the MIT License.": ["mit"],
        "Distributed under the MIT license": ["mit"],
        "Das geht mit License nicht": [],
        "This work is under the GNU General Public License, version 3.": [
            "gpl",
            "gpl-3.0",
        ],
        "Licensed under the Apache License, Version 1.1": [],
        "Apache License " + "unrelated " * 30 + "2.0": [],
        "Licensed under CC BY-NC 4.0. All rights reserved": [
            "cc-by",
            "cc-by-nc-4.0",
            "reserved",
        ],
        "Redistribution and use in source and binary forms": [],
        "License Public General": [],
    }
    rows = collect_sorted_by_id(scan_licences(make_documents(spark, cases)))
    assert [row.labels for row in rows] == list(cases.values())
    assert rows[0].score == 1 and rows[1].score == 0.8


def test_detects_every_notice_regardless_of_document_frequencies(spark):
    docs = make_documents(
        spark, [f"Some words first. {notice.text} More." for notice in NOTICES]
    )
    negated_frequencies = {
        word: -count for word, count in document_frequencies(docs).items()
    }
    rows = collect_sorted_by_id(scan_licences(docs))
    assert all(
        notice.label in row.labels and row.score == 1
        for notice, row in zip(NOTICES, rows)
    )
    assert (
        collect_sorted_by_id(scan_licences(docs, frequencies=negated_frequencies))
        == rows
    )


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licences(make_documents(spark, []), [Template("own", "no braces here")])
