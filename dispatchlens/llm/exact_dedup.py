"""Exact deduplication as a stateful stream over an append-only folder of Parquet files.

State is stored in RocksDB and never expires. For each digest it tracks the row count, plus the ID
and locator (file path and row index) of the first-seen row and of the retained row. Text is not
stored in state: a row with a known digest is compared byte for byte with the text at the
first-seen row's locator.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.expressions import text_or_empty
from dispatchlens.llm.frames import broadcast_if_small, get_source_path
from dispatchlens.operators.joins import SALTS_PER_PARTITION, lookup_join
from dispatchlens.operators.skew import shuffle_partitions
from dispatchlens.session import clone_session
from dispatchlens.storage.scratch import materialize, scratch_path
from dispatchlens.streaming.job import MAX_FILE_AGE

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Micro-batches are few and large, so checkpoint snapshots and unload the store on each commit.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# If digest matches span more files than this, scan the full table instead of pruning by file.
MAX_NAMED_FILES = 10_000

# Duplicate groups larger than this are salted to spread their text comparisons across tasks.
COPIES_PER_SALT = 250


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return F.unhex(F.sha2(text, 256))


class ExactDeduplicator:
    """Incrementally deduplicates the Parquet ``table`` by ``text``, checkpointing to ``folder``.

    Files may be added to the table between runs, but not modified or removed. Each micro-batch
    reads up to ``batch_bytes`` and overwrites its own output, so a run can be safely interrupted at
    any point. Results are correct for any ``digest`` function, regardless of hash collisions.

    Among rows with identical text, the one with the largest ``doc_id`` is retained. Null IDs rank
    lowest, and ties go to the last row in file order. Null text is treated as an empty string, and
    texts of any length are compared in full. Other columns are not read, and an empty table
    produces no groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        folder: str | None = None,
        batch_bytes: int = 1 << 40,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.table = table.rstrip("/")
        self.folder = folder or scratch_path(spark, "exact-dedup")
        self.batch_bytes = batch_bytes
        self.digest = digest

    def catch_up(self) -> ExactDeduplicator:
        """Resume from the checkpoint, process all available files, and stop."""
        writer = (
            self._events().writeStream.outputMode("update").trigger(availableNow=True)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        writer.foreachBatch(self._record).start().awaitTermination()
        return self

    def groups(self) -> DataFrame:
        """Return the ``doc_id``, ``locator``, ``digest`` and dedup result of every processed row.

        ``group_size`` is the number of rows with the same text, ``keep_id`` is the ID of the
        group's retained row, and ``kept`` flags that row.
        """
        members = self.spark.read.parquet(f"{self.folder}/members")
        state_updates = self.spark.read.parquet(f"{self.folder}/events").where(
            "copies IS NOT NULL"
        )
        state = state_updates.groupBy("digest").agg(
            F.max("keeper").alias("keeper"), F.max("copies").alias("copies")
        )
        # The state merges distinct texts whose digests collide, so re-aggregate those by text.
        collisions = materialize(
            members.dropna(subset="variant").select("digest").distinct(), "shared"
        )
        colliding_members = lookup_join(members, collisions, ["digest"], "left_semi")
        variant_groups = colliding_members.groupBy("digest", "variant")
        group_stats = lookup_join(
            state, collisions, ["digest"], "left_anti"
        ).unionByName(
            variant_groups.agg(*_dedup_aggregates()), allowMissingColumns=True
        )
        return lookup_join(
            members, group_stats, ["digest", "variant"], null_safe=True
        ).select(
            "doc_id",
            "locator",
            "digest",
            F.col("keeper.doc_id").alias("keep_id"),
            F.col("copies").alias("group_size"),
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
        )

    def _events(self) -> DataFrame:
        """Build a stream of new rows unioned with the updated state for their digests."""
        source = (
            clone_session(self.spark, STATE_SETTINGS)
            .readStream.schema(self._stored().schema)
            .options(maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=self.batch_bytes)
            .parquet(_to_exact_glob(self.table))
        )
        new_rows = source.select(
            self.digest(text_or_empty()).alias("digest"), "doc_id", _row_locator()
        )
        # Both branches reuse this lightweight shuffle, so texts are scanned and hashed only once.
        new_rows = new_rows.repartition("locator")
        state = (
            new_rows.withColumn("batch_time", F.current_timestamp())
            .groupBy("digest")
            .agg(
                F.min(F.struct("batch_time", "doc_id", "locator")).alias("first"),
                *_dedup_aggregates(),
            )
        )
        return state.unionByName(new_rows, allowMissingColumns=True)

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, storing text that differs from the first-seen one as ``variant``."""
        path = f"{self.folder}/events/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        events = self.spark.read.schema(batch.schema).parquet(path)
        new_rows = events.where("copies IS NULL").select("digest", "doc_id", "locator")
        first_seen = events.where("copies > 1").selectExpr(
            "digest", "copies", "first.locator AS first"
        )
        matches = materialize(
            lookup_join(new_rows, first_seen, ["digest"]), "digest-hits"
        )
        members = new_rows.join(
            materialize(self._variants(matches), "variants"), "locator", "left"
        )
        members.write.mode("overwrite").parquet(
            f"{self.folder}/members/batch={batch_id}"
        )

    def _variants(self, matches: DataFrame) -> DataFrame:
        """Return hash collisions: matches whose bytes differ from those at locator ``first``."""
        is_collision = F.col("text").cast("binary") != F.col("known").cast("binary")
        return (
            self._paired(matches)
            .where(is_collision)
            .select("locator", F.col("text").alias("variant"))
        )

    def _paired(self, matches: DataFrame) -> DataFrame:
        """Join each digest match to its ``text`` and the ``known`` text at its ``first`` locator.

        Large groups are salted because duplicates compress too well for Spark to detect the skew.
        """
        max_salts = F.lit(SALTS_PER_PARTITION * shuffle_partitions(self.spark))
        n_salts = F.least(F.ceil(F.col("copies") / COPIES_PER_SALT), max_salts)
        salt = F.pmod(F.xxhash64("locator"), n_salts).alias("salt")
        matches = matches.where("locator != first").select("locator", "first", salt)
        texts = self._texts(
            matches.select(F.explode(F.array("locator", "first")).alias("locator"))
        )
        first_texts = (
            matches.select("first", "salt")
            .distinct()
            .join(texts.toDF("first", "known"), "first")
        )
        return matches.join(texts, "locator").join(
            first_texts.hint("merge"), ["first", "salt"]
        )

    def _texts(self, locators: DataFrame) -> DataFrame:
        """Fetch the texts at ``locators``, pruning the scan if they reference few enough files."""
        df = self._stored()
        file_hashes = (
            locators.select(F.xxhash64("locator.file"))
            .distinct()
            .take(MAX_NAMED_FILES + 1)
        )
        if len(file_hashes) <= MAX_NAMED_FILES:
            in_list = ", ".join(
                ["NULL", *(f"{file_hash}L" for (file_hash,) in file_hashes)]
            )
            df = df.where(f"xxhash64(_metadata.file_path) IN ({in_list})")
        df = df.select(_row_locator(), text_or_empty().alias("text"))
        lookup_keys = broadcast_if_small(
            locators.select(F.xxhash64("locator").alias("key")).distinct()
        )
        df = df.join(lookup_keys, F.xxhash64("locator") == F.col("key"), "left_semi")
        # Force a sort-merge join: duplicates compress so well that Spark might broadcast them.
        return materialize(df, "hit-texts").hint("merge")

    def _stored(self) -> DataFrame:
        schema = self.spark.read.parquet(self.table).select("doc_id", "text").schema
        return self.spark.read.schema(schema).parquet(self.table)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate with :class:`ExactDeduplicator`, preserving all columns regardless of name.

    The stream and its row locators require source files. An unmodified Parquet table is streamed in
    place; any other input is first staged in the shared scratch folder. Exactly one row is retained
    per distinct text, even when rows are identical in every column.
    """
    spark = docs.sparkSession
    table = get_source_path(docs)
    aliases = [
        n if n in ("doc_id", "text") else f"column_{i}"
        for i, n in enumerate(docs.columns)
    ]
    if table is None:
        table = scratch_path(spark, "dedup-inbox")
        docs.toDF(*aliases).write.parquet(table)
    join_key = F.xxhash64("locator.file"), F.col("locator.row")
    groups = ExactDeduplicator(spark, table).catch_up().groups()
    duplicates = materialize(
        groups.where(~F.col("kept")).select(*join_key).toDF("file", "row"), "copies"
    )
    df = spark.read.parquet(table).select("*", _row_locator()).toDF(*aliases, "locator")
    is_duplicate = (join_key[0] == F.col("file")) & (join_key[1] == F.col("row"))
    deduplicated = df.join(broadcast_if_small(duplicates), is_duplicate, "left_anti")
    return deduplicated.select(*aliases).toDF(*docs.columns)


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _dedup_aggregates() -> list[Column]:
    return [
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
        F.count("*").alias("copies"),
    ]


def _to_exact_glob(path: str) -> str:
    """Return a glob matching only ``path``. Streaming sources need a glob to read a single file."""
    return re.sub(r"[^/]+$", r"{\g<0>}", path)
