"""Test secret scanning against Python regular expressions and held-out tokens.

All credentials in this module are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispatchlens.llm.queries import document_secrets
from dispatchlens.llm.secret_samples import generate_labelled_tokens, random_key
from dispatchlens.llm.secret_scan import STATES, scan_secrets, train_randomness_model
from tests.llm.rows import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents, table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

NON_SECRETS = """
    AbstractSingletonProxyFactoryBean getElementsByClassName internationalization x86_64-linux-gnu
    MAX_CONCURRENT_UPLOADS_PER_HOST usr/share/applications/editor Donaudampfschifffahrtsgesellschaft
    2024-03-10_backup_of_the_photos 4111111111111111 convertUtf8ToBase64String
    electroencephalography
    NSAttributedStringKey requestAnimationFrame UNCHARACTERISTICALLY test_rejects_negative_amounts
""".split()


def brute_force_search(text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(generate_labelled_tokens(make_documents(spark, [])))


def test_base_spans_match_brute_force(spark, small_dir, tmp_path):
    rng = random.Random(9)
    parts = ["Token", "api_key", "to\u212aen", "=", " : ", "'", "abc", "abcdef012345"]
    parts += ["😀", " ", "\n"]
    parts += ["AKIA", "EXAMPLE0", "secret=x", "PASSWD="]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    texts += ["é " * 200_000 + "token=madeup " * 50_000, "f" * 100_000]
    texts += [
        doc.text
        for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        collect_sorted_by_id(document_secrets(spark, str(tmp_path))), texts, strict=True
    ):
        spans = brute_force_search(text)
        assert row[1:4] == tuple(
            sum(s.startswith(kind) for s in spans) for kind, *_ in SECRET_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == spans


def test_log_ratio_matches_transition_counts(spark):
    rows = [("ab", True), ("aa", False), ("", False), (None, True), ("zz", None)]
    fitted_model = train_randomness_model(
        table(spark, rows, "token string, is_random boolean")
    )
    assert fitted_model.log_ratios.shape == (STATES, STATES)
    tokens = make_documents(spark, ["ab", "aa", "zz"])
    rows = collect_sorted_by_id(
        tokens.withColumn("score", fitted_model.log_ratio(F.col("text")))
    )
    assert [row.score for row in rows] == pytest.approx(
        [np.log(3), -np.log(3), 0], abs=1e-3
    )


def test_detects_held_out_keys_without_false_positives(spark, model):
    rng = random.Random(10)
    keys = [random_key(rng) for _ in range(500)]
    rows = collect_sorted_by_id(
        scan_secrets(
            make_documents(spark, [f"see {t}." for t in keys + NON_SECRETS]), model
        )
    )
    detected = [
        ("random", 4, 4 + len(key), 4) in row.secrets for row, key in zip(rows, keys)
    ]
    assert sum(detected) >= 0.97 * len(keys)
    assert [row.text for row in rows[len(keys) :] if row.secrets] == []


def test_assignment_match_includes_value_start_offset(spark, model):
    (row,) = scan_secrets(
        make_documents(spark, ['é password = "letmein"']), model
    ).collect()
    assert row.secrets == [("assign", 2, 21, 14)]
