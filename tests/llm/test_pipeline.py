"""Test the corpus pipeline stage by stage and end to end."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.rows import INTERNAL_COLUMN_NAMES, random_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

LEAKED_BENCHMARK_TEXT = "which of these ten made up words stands in the benchmark"
LONG, OTHER = (
    random_text(random.Random(seed), n_words)
    for seed, n_words in [(1, 60_000), (2, 50)]
)
TEXTS = {
    1: LONG,
    2: LONG,
    3: LONG + " and more",
    4: f"{OTHER} {LEAKED_BENCHMARK_TEXT}",
    5: None,
    6: "",
    7: "12345",
    None: "a row without an id",
}

# Document IDs that each filter stage should drop. Document 4 appears twice in the input.
EXPECTED_DROPPED_IDS = {
    "language_id": [5, 6, 7],
    "exact_dedup": [1, 4, 5],
    "simhash_near_dedup": [2, 3, 6],
    "benchmark_decontamination": [4, 4],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (i, text, "en" if i else None, "web" if i else None, i)
        for i, text in TEXTS.items()
    ]
    table(spark, rows + [rows[3]], DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    benchmark = table(spark, [(1, LEAKED_BENCHMARK_TEXT)], "item_id long, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, folder):
    conflicting_columns = [
        *INTERNAL_COLUMN_NAMES,
        "lang_pred",
        "component_id",
        "n_hit",
        "size",
        "copies",
        "kept",
    ]
    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    return source_df.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine")))


@pytest.mark.parametrize("name", EXPECTED_DROPPED_IDS)
def test_filter_stage_drops_expected_rows_and_preserves_others(
    spark, folder, docs, name
):
    result_df = dict(STAGES)[name](spark, docs, folder)
    before = Counter(docs.collect())
    after = Counter(result_df.collect())
    assert result_df.columns == docs.columns and after <= before
    assert (
        sorted(row.doc_id for row in (before - after).elements())
        == EXPECTED_DROPPED_IDS[name]
    )


def test_language_filter_keeps_all_rows_of_unlabelled_corpus(spark, folder, docs):
    unlabelled_df = docs.withColumn("lang", F.lit(None).cast("string"))
    assert (
        dict(STAGES)["language_id"](spark, unlabelled_df, folder).count()
        == docs.count()
    )


def test_language_filter_drops_unknown_languages_and_keeps_sample_documents(
    spark, small_dir
):
    sample_df = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    texts = [
        "погода хорошая и дети играют в саду ",
        "xkqzj wvpfk qqzxv jjkwy zzkqp mmvxk ",
    ]
    unknown_lang_df = table(
        spark, [(-1, text * 20, None) for text in texts], sample_df.schema.toDDL()
    )
    filtered_df = dict(STAGES)["language_id"](
        spark, sample_df.union(unknown_lang_df), small_dir
    )
    assert Counter(filtered_df.collect()) == Counter(sample_df.collect())


def test_source_mixing_replicates_entire_rows(spark, folder, docs):
    mixed_df = dict(STAGES)["source_mixing"](spark, docs, folder)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    copy_counts = Counter(mixed_df.drop("epoch").collect())
    assert set(copy_counts) == {row for row in docs.collect() if row.text}
    assert {count for row, count in copy_counts.items() if row.doc_id != 4} == {1, 2}


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    assert (
        dict(STAGES)[name](spark, table(spark, [], DOCUMENTS_SCHEMA), folder).collect()
        == []
    )


def test_pipeline_applies_all_filters_end_to_end(spark, folder):
    assert {row.doc_id for row in run(spark, folder).collect()} == {2, None}
