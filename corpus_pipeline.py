"""Five-stage pipeline from raw documents to a training mix, materializing each stage's output.

Every stage takes ``(spark, docs, sf_dir)`` and returns a subset of the rows of ``docs`` with all
input columns preserved, regardless of their names. Empty input produces empty output, and texts
are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.decontamination import find_contamination
from dispatchlens.llm.exact_dedup import drop_exact_duplicates
from dispatchlens.llm.expressions import text_or_empty, word_count
from dispatchlens.llm.frames import broadcast_if_small, read_table
from dispatchlens.llm.language import identify_languages, train_language_model
from dispatchlens.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from dispatchlens.llm.queries import MIX_EPOCHS, MIX_SHARE, MIX_WEIGHTS
from dispatchlens.llm.simhash import near_duplicate_groups
from dispatchlens.storage.scratch import scratch_path, write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.5
# Low enough for a short text that is mostly names, code or a quotation in another language.
MIN_FAMILIARITY = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a known language.

    The model is trained on rows with a ``lang`` label. If there are none, all rows are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    is_known = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("familiarity") >= MIN_FAMILIARITY
    )
    return (
        identify_languages(_pack_row(docs, "text"), model)
        .where(is_known)
        .select("row.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest ``doc_id``. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ``doc_id`` in each SimHash group.

    Null texts and texts with no words form one group. Null IDs rank last, and all rows tied for
    the smallest ID are kept.
    """
    packed = _pack_row(docs, "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicate_groups(packed.drop("row"), shingle_words=3, max_distance=3)
    duplicates = groups.where(~F.equal_null("doc_id", "component_id")).select(
        "doc_id", "text_hash"
    )
    duplicates = write_table(
        duplicates.toDF("loser_id", "loser_hash"), scratch_path(spark, "near-copies")
    )
    is_duplicate = F.equal_null("doc_id", "loser_id") & (
        F.col("text_hash") == F.col("loser_hash")
    )
    packed = packed.drop("text")
    return packed.join(
        broadcast_if_small(duplicates), is_duplicate, "left_anti"
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a text window with the ``benchmark`` table. Null texts are kept."""
    checked = find_contamination(
        _pack_row(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return checked.where("n_hit = 0").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row once per epoch it is sampled in, overwriting any existing ``epoch`` column.

    A null source is treated as a separate source. Rows with no words are never sampled.
    """
    sized = _pack_row(
        docs, "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    mixed = mix_sources(
        sized, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS
    )
    row_with_epoch = F.col("row").withField("epoch", F.col("epoch")).alias("row")
    return explode_copies(mixed).select(row_with_epoch).select("row.*")


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized mix."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _pack_row(docs: DataFrame, *input_cols: Column | str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct that protects all columns from being overwritten."""
    return docs.select(*input_cols, F.struct("*").alias("row"))
