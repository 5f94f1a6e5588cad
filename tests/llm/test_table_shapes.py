"""Test every operator with empty input, duplicate and null rows, and column name collisions."""

import pytest
from pyspark.sql import functions as F

from dispatchlens.llm.decontamination import find_contamination
from dispatchlens.llm.exact_dedup import drop_exact_duplicates
from dispatchlens.llm.html_extraction import extract_main_text, train_block_tree
from dispatchlens.llm.labelled_pages import generate_labelled_pages
from dispatchlens.llm.language import identify_languages, train_language_model
from dispatchlens.llm.licences import scan_licences
from dispatchlens.llm.mixing import assign_cyclic_weights, mix_sources
from dispatchlens.llm.secret_samples import generate_labelled_tokens
from dispatchlens.llm.secret_scan import scan_secrets, train_randomness_model
from dispatchlens.llm.simhash import near_duplicate_groups
from dispatchlens.llm.substring_dedup import remove_repeated_spans
from dispatchlens.llm.token_counts import count_tokens
from tests.llm.rows import INTERNAL_COLUMN_NAMES, table

INPUT_SCHEMA = (
    "doc_id long, text string, html string, lang string, source string, size long"
)
ROWS = [(1, "some words", "<p>some words", "en", "web", 2)] * 2 + [(None,) * 6]


def contamination(docs):
    return find_contamination(docs, docs.withColumn("item_id", F.col("doc_id")))


# Each operator and its output columns.
OPERATORS = {
    "languages": (
        lambda df: identify_languages(df, train_language_model(df)),
        "lang_pred score familiarity",
    ),
    "licences": (scan_licences, "n_words matches labels score"),
    "near copies": (near_duplicate_groups, "fingerprint component_id"),
    "main text": (
        lambda df: extract_main_text(
            df, train_block_tree(generate_labelled_pages(df.sparkSession, 6))
        ),
        "text",
    ),
    "secrets": (
        lambda df: scan_secrets(
            df, train_randomness_model(generate_labelled_tokens(df, 10))
        ),
        "secrets",
    ),
    "contamination": (contamination, "n_words n_hit spans items"),
    "mix": (
        lambda df: mix_sources(df, assign_cyclic_weights(df, [1]), 1, 2),
        "source_size target copies",
    ),
    "copies": (drop_exact_duplicates, ""),
    "repeats": (remove_repeated_spans, "text n_sentences n_removed removed_spans"),
    "tokens": (count_tokens, "n_tokens"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    operator, output_columns = OPERATORS[name]
    result = operator(table(spark, [], INPUT_SCHEMA))
    assert result.collect() == [] and set(output_columns.split()) <= set(result.columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_output_columns_and_preserves_other_columns(spark, name):
    operator, output_columns = OPERATORS[name]
    docs = table(spark, ROWS, INPUT_SCHEMA)
    extra_columns = {*INTERNAL_COLUMN_NAMES, *output_columns.split()} - set(
        docs.columns
    )
    result = operator(docs.withColumns(dict.fromkeys(extra_columns, F.lit("mine"))))
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert len(rows) == (2 if name == "copies" else 3) and len(set(map(str, rows))) == 2
    for row in rows:
        assert {
            column for column in extra_columns if row[column] != "mine"
        } == extra_columns & set(output_columns.split())
