"""Test streaming exact deduplication against a Python reference implementation."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dispatchlens.llm.exact_dedup import (
    ExactDeduplicator,
    drop_exact_duplicates,
    sha256,
)
from dispatchlens.llm.frames import get_source_path
from dispatchlens.llm.queries import document_exact_duplicates
from dispatchlens.session import clone_session
from tests.llm.rows import EDGE_CASE_TEXTS, collect_sorted_by_id, table

DOCUMENTS_SCHEMA = "doc_id long, text string"
LONG_TEXT = "x" * 2_000_000


def collect_duplicate_groups(rows):
    """Group rows by text and return ``(doc_id, keep_id, group_size, kept)`` per row, sorted by ID."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    )


def length_parity(text):
    return (F.length(text) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, length_parity])
def test_groups_are_correct_across_restarts_and_hash_collisions(
    spark, tmp_path, digest
):
    first_batch = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT + "a", "One", "one "]),
        (500, "two Words"),
    ]
    second_batch = list(
        enumerate(
            [*EDGE_CASE_TEXTS, LONG_TEXT + "a", LONG_TEXT + "b", "new", "new"], 100
        )
    )
    input_dir = str(tmp_path / "in box")
    ingested_rows = []
    for batch in first_batch, second_batch, []:
        if batch:
            table(spark, batch, DOCUMENTS_SCHEMA).coalesce(2).write.mode(
                "append"
            ).parquet(input_dir)
        ingested_rows += batch
        job = ExactDeduplicator(spark, input_dir, f"{tmp_path}/job", digest=digest)
        groups = job.catch_up().groups()
        assert collect_sorted_by_id(
            groups.select("doc_id", "keep_id", "group_size", "kept")
        ) == collect_duplicate_groups(ingested_rows)


def test_compares_bytes_when_hits_exceed_max_named_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dispatchlens.llm.exact_dedup.MAX_NAMED_FILES", 1)
    rows = list(enumerate("ababcc"))
    input_dir = f"{tmp_path}/inbox"
    table(spark, rows, DOCUMENTS_SCHEMA).write.option("maxRecordsPerFile", 1).parquet(
        input_dir
    )
    groups = (
        ExactDeduplicator(spark, input_dir, digest=length_parity).catch_up().groups()
    )
    assert collect_sorted_by_id(
        groups.select("doc_id", "keep_id", "group_size", "kept")
    ) == collect_duplicate_groups(rows)


def test_skewed_duplicate_group_is_compared_across_partitions(spark, tmp_path):
    pair_counts = Counter()

    class InstrumentedDeduplicator(ExactDeduplicator):
        def _paired(self, hits):
            pairs = super()._paired(hits)
            pair_counts.update(
                pairs.select(F.spark_partition_id(), "text", "known").collect()
            )
            return pairs

    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    table(spark, enumerate(["same"] * 9_000), DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/in"
    )
    groups = InstrumentedDeduplicator(session, f"{tmp_path}/in").catch_up().groups()
    assert groups.where("kept").select("doc_id", "group_size").collect() == [
        (8_999, 9_000)
    ]
    assert pair_counts.total() == 8_999 and max(pair_counts.values()) < 0.4 * 9_000


def test_failed_batch_is_replayed_idempotently(spark, tmp_path):
    class FailingDeduplicator(ExactDeduplicator):
        def _record(self, batch, batch_id):
            super()._record(batch, batch_id)
            raise RuntimeError("stopped before the batch was committed")

    rows = [(1, "a"), (2, "a"), (3, "b")]
    input_dir = f"{tmp_path}/inbox"
    job_dir = f"{tmp_path}/job"
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(input_dir)
    with pytest.raises(Exception, match="stopped before"):
        FailingDeduplicator(spark, input_dir, job_dir).catch_up()
    groups = ExactDeduplicator(spark, input_dir, job_dir).catch_up().groups()
    assert collect_sorted_by_id(
        groups.select("doc_id", "keep_id", "group_size", "kept")
    ) == collect_duplicate_groups(rows)
    assert list(
        tmp_path.glob("job/progress/state/**/*.sst")
    ), "the state is not in RocksDB"


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "b", "y"),
        (None, "b", "y"),
        (None, None, "z"),
    ]
    rows += [(4, "", None), (1, "c", "x")]
    deduped_df = drop_exact_duplicates(
        table(spark, rows, f"{DOCUMENTS_SCHEMA}, _metadata string")
    )
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        [rows[0], rows[2], *rows[5:]]
    )


def test_parquet_table_is_streamed_from_its_source_files(spark, tmp_path):
    rows = [(1, "a", "x", "y"), (2, "a", "x", "y"), (3, "A", None, "z")]
    path = f"{tmp_path}/in box"
    table(
        spark, rows, f"{DOCUMENTS_SCHEMA}, locator string, `a.b` string"
    ).write.parquet(path)
    source_df = spark.read.parquet(path)
    deduped_df = drop_exact_duplicates(source_df)
    assert (
        collect_sorted_by_id(deduped_df) == rows[1:]
        and deduped_df.columns == source_df.columns
    )
    assert set(source_df.inputFiles()) <= set(deduped_df.inputFiles())
    assert (
        collect_sorted_by_id(drop_exact_duplicates(source_df.where("doc_id != 2")))
        == rows[::2]
    )


def test_source_path_resolves_only_for_plain_unpartitioned_parquet_scans(
    spark, small_dir, tmp_path
):
    path = f"{small_dir}/documents.parquet"
    source_df = spark.read.parquet(path)
    source_df.write.partitionBy("lang").parquet(f"{tmp_path}/split")
    source_df.write.json(f"{tmp_path}/json")
    unsupported_dfs = [
        source_df.limit(5),
        source_df.withColumn("text", F.lower("text")),
        source_df.union(source_df),
        source_df.join(source_df.select("doc_id"), "doc_id"),
        spark.read.parquet(f"{tmp_path}/split"),
        spark.read.json(f"{tmp_path}/json"),
        table(spark, [(1, "a")], DOCUMENTS_SCHEMA),
    ]
    assert get_source_path(source_df) == path
    assert [get_source_path(df) for df in unsupported_dfs] == [None] * len(
        unsupported_dfs
    )


def test_sample_documents_match_reference_groups(spark, medium_dir):
    docs = collect_sorted_by_id(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    )
    digests = (hashlib.sha256(doc.text.encode()).hexdigest() for doc in docs)
    expected = [
        (*row, digest) for row, digest in zip(collect_duplicate_groups(docs), digests)
    ]
    assert (
        collect_sorted_by_id(document_exact_duplicates(spark, medium_dir)) == expected
    )
