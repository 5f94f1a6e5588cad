"""Queries that run each operator with production parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.decontamination import find_contamination
from dispatchlens.llm.exact_dedup import ExactDeduplicator
from dispatchlens.llm.expressions import text_or_empty, word_count
from dispatchlens.llm.frames import read_table
from dispatchlens.llm.html_extraction import extract_main_text, train_block_tree
from dispatchlens.llm.labelled_pages import generate_labelled_pages
from dispatchlens.llm.language import identify_languages, train_language_model
from dispatchlens.llm.licence_templates import BASE_PHRASES
from dispatchlens.llm.licences import scan_licences
from dispatchlens.llm.mixing import assign_cyclic_weights, mix_sources
from dispatchlens.llm.secret_samples import generate_labelled_tokens
from dispatchlens.llm.secret_scan import (
    BASE_RULES,
    RANDOM,
    scan_secrets,
    train_randomness_model,
)
from dispatchlens.llm.simhash import near_duplicate_groups
from dispatchlens.llm.substring_dedup import remove_repeated_spans
from dispatchlens.llm.token_counts import count_tokens
from dispatchlens.storage.scratch import materialize

# Production mix: cyclic source weights, target size relative to the corpus, and maximum epochs.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "familiarity"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of standalone licence phrases."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licences(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(
        pages, train_block_tree(generate_labelled_pages(spark))
    ).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a rule-match digest."""

    def format_spans(secrets: Column) -> Column:
        entries = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    docs = _read_documents(spark, data_dir)
    rule_matches = F.filter("secrets", lambda secret: secret["kind"] != RANDOM)
    return scan_secrets(
        docs, train_randomness_model(generate_labelled_tokens(docs))
    ).select(
        "doc_id",
        *(count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM).alias("n_random"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap by matched words and matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    size = word_count(text_or_empty()).alias("size")
    docs = _read_documents(spark, data_dir, "source")
    sizes = materialize(docs.select("doc_id", "source", size), "sizes")
    mixed = mix_sources(
        sizes, assign_cyclic_weights(sizes, MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    groups = (
        ExactDeduplicator(spark, f"{data_dir}/documents.parquet").catch_up().groups()
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report how much was removed."""
    docs = _read_documents(spark, data_dir).withColumn(
        "length", F.length(text_or_empty())
    )
    removed_chars = (F.col("length") - F.length(text_or_empty())).cast("long")
    return remove_repeated_spans(docs).select(
        "doc_id",
        "text",
        "n_sentences",
        "n_removed",
        removed_chars.alias("removed_chars"),
        (F.col("n_removed") > 0).alias("has_repeats"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count."""
    return count_tokens(_read_documents(spark, data_dir)).select("doc_id", "n_tokens")


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )
