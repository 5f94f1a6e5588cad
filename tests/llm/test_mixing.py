"""Test source mixing against exact arithmetic and brute-force subset sums."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dispatchlens.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    explode_copies,
)
from dispatchlens.llm.queries import document_mix
from tests.llm.rows import collect_sorted_by_id, table

DOCUMENT_SIZES_SCHEMA = "doc_id long, source string, size long"


def exact_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = {}
    budget = Fraction(3, 2) * source_sizes.total()
    while weights:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def check_mix(rows, tolerance):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size or 0
        sampled_sizes[row.source] += (row.size or 0) * row.copies
    targets = exact_targets(source_sizes)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= (2 if row.size else 0)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= tolerance
        for source in source_sizes
    )


def production_mix(docs, **options):
    return mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2, **options)


@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_knapsack_matches_brute_force_optimum(histogram, data):
    sizes, counts = np.array(list(histogram.items())).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    quota = fit_budget(sizes, counts, budget)
    min_error = min(
        abs(sizes @ choice - budget)
        for choice in product(*(range(c + 1) for c in counts))
    )
    assert ((0 <= quota) & (quota <= counts)).all() and abs(
        sizes @ quota - budget
    ) == min_error


def test_meets_large_budget_exactly_and_preserves_size_distribution():
    sizes = np.arange(1, 20_001)
    counts = 10**9 // sizes**2 + 1
    budget = int(sizes @ counts) * 3 // 10
    quota = fit_budget(sizes, counts, budget)
    assert sizes @ quota == budget
    for bucket in np.array_split(np.arange(len(sizes)), 4):
        assert quota[bucket].sum() / counts[bucket].sum() == pytest.approx(
            0.3, abs=0.01
        )


def test_meets_targets_with_skewed_sizes_and_edge_case_rows(spark):
    rng = random.Random(7)
    sources = ["a", "a", "a", "B", "B", "é", "\uffff", "😀", None]
    rows = [
        (doc_id, rng.choice(sources), rng.randint(1, 60)) for doc_id in range(2_000)
    ]
    rows += [(doc_id, "a", 7) for doc_id in range(2_000, 12_000)]
    rows += [(-1, "blank", 0), (-2, "a", None), (-3, "a", 9), (-3, "a", 9)]
    docs = table(spark, rows, DOCUMENT_SIZES_SCHEMA)
    mixed_rows = collect_sorted_by_id(production_mix(docs))
    check_mix(mixed_rows, 0.5)
    assert Counter(production_mix(docs.repartition(5)).collect()) == Counter(mixed_rows)
    assert Counter(production_mix(docs, seed=1).collect()) != Counter(mixed_rows)


def test_excludes_source_without_weight(spark):
    docs = table(
        spark, [(1, "a", 10), (None, "a", 10), (3, "b", 20)], DOCUMENT_SIZES_SCHEMA
    )
    mixed_df = mix_sources(
        docs, table(spark, [("a", 1.0)], "source string, weight double"), 1.0, 3
    )
    epoch_counts = Counter(
        map(tuple, explode_copies(mixed_df).select("source", "epoch").collect())
    )
    assert epoch_counts == {("a", 1): 2, ("a", 2): 2}


def test_sample_documents_meet_source_targets(spark, medium_dir):
    docs = collect_sorted_by_id(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    mixed_rows = collect_sorted_by_id(document_mix(spark, medium_dir))
    assert [row.size for row in mixed_rows] == [
        len(doc.text.encode().split()) for doc in docs
    ]
    assert all(row.taken == row.size * row.copies for row in mixed_rows)
    check_mix(mixed_rows, 5)


def test_cutoffs_select_same_documents_as_full_ranking(spark, monkeypatch):
    rng = random.Random(3)
    sources = ["web", "web", "books", None, "long name " * 20]
    rows = [
        (i, rng.choice(sources), rng.choice([7, 7, 7, rng.randrange(60)]))
        for i in range(3_000)
    ]
    rows += [(None, "anonymous", 5)] * 900
    docs = table(spark, rows, "doc_id long, source string, size long")
    mixes = []
    for max_cutoffs in 10**6, 20, 1:
        monkeypatch.setattr("dispatchlens.llm.mixing.MAX_CUTOFFS", max_cutoffs)
        mixes.append(
            Counter(
                mix_sources(docs, assign_cyclic_weights(docs, [1, 2]), 0.7, 2).collect()
            )
        )
    assert mixes[0] == mixes[1] == mixes[2]
    tied_rows = [row for row in mixes[0].elements() if row.source == "anonymous"]
    assert len({row.copies for row in tied_rows}) == 2
    assert (
        abs(sum(row.size * row.copies for row in tied_rows) - tied_rows[0].target) <= 3
    )


def test_documents_of_common_sizes_are_not_shuffled(spark, capsys):
    docs = spark.range(2_000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "id % 50 size"
    )
    mix_sources(docs, assign_cyclic_weights(docs, [3, 1, 2]), 1.5, 2).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
