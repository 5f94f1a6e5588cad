"""Mix sources to target weights by treating each source's token budget as a subset-sum problem.

Each source contributes as many full epochs as fit in its target. Its documents are then counted by
exact size, a bounded knapsack sets a quota per size to fill the remaining budget, and a seeded hash
(``draw``) selects the documents. The knapsack only needs the size histogram, which is small: ``n``
tokens yield fewer than ``sqrt(2n)`` distinct sizes.

Hashes are ranked on a narrow projection. Documents of a common size are then compared map-side with
the broadcast hash cutoff for that size; only the remaining documents are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.llm.frames import SEED
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.skew import shuffle_partitions
from dispatchlens.operators.sweep import SumBefore, Sweep
from dispatchlens.storage.scratch import materialize

# Minimum tokens reserved for the knapsack. The rest is allocated proportionally across all sizes.
KNAPSACK_TOKENS = 1 << 16

# Limits on the cutoff count and source name length, which keep the broadcast to about 40 MB at most.
MAX_CUTOFFS = 200_000
MAX_NAME_BYTES = 128

GROUP_KEYS = ["origin", "size"]
CELL_KEYS = [*GROUP_KEYS, "cell"]


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, nulls last."""
    sources_df = docs.select(F.isnull("source").alias("is_null"), "source").distinct()
    ranked_df = (
        Sweep.over_all(sources_df, sources_df.columns)
        .fold(rank=SumBefore(F.lit(1)))
        .rows
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked_df.select(
        "source", weights[F.col("rank") % len(pattern)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights_df: DataFrame,
    share: float,
    max_epochs: int,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include, given its token count ``size``.

    The budget is ``share`` times the total token count, split in proportion to the ``weight`` of
    each ``source``. Each ``target`` is capped at ``max_epochs`` times the ``source_size``, and the
    excess is redistributed.

    Null is treated as a regular source, and sources without a weight contribute nothing. A null
    size counts as 0, and documents with no tokens are never selected. Sampling hashes ``doc_id``,
    so it is deterministic except among rows with the same id, source and size. Empty input gives
    empty output. Other columns are preserved unless an output column has the same name.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    # Cells are equal-width hash buckets, one per task. The bucket count does not affect the ranks.
    bucket_width = (2**63 - 1) // shuffle_partitions(docs.sparkSession)
    keyed_df = docs.select(
        source_key,
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1).alias("draw"),
        F.struct("*").alias("doc"),
    ).withColumn("cell", F.expr(f"draw div {bucket_width}"))
    hashes_df = materialize(keyed_df.drop("doc"), "draws")
    buckets_df = materialize(
        hashes_df.groupBy(*CELL_KEYS).agg(F.count("*").alias("members")), "size-cells"
    )
    histogram_df = buckets_df.groupBy(*GROUP_KEYS).agg(
        F.sum("members").alias("documents")
    )
    sources_df = (
        buckets_df.groupBy("origin")
        .agg(F.sum(F.col("size") * F.col("members")).alias("source_size"))
        .join(
            weights_df.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
    )
    quotas_df = _compute_quotas(
        lookup_join(
            histogram_df,
            _compute_token_targets(sources_df, share, max_epochs),
            ["origin"],
        ),
        seed,
    )
    quotas_df = materialize(quotas_df, "quotas")
    rank_offset = F.sum("members").over(
        Window.partitionBy(*GROUP_KEYS).orderBy("cell")
    ) - F.col("members")
    plan_df = buckets_df.withColumn("earlier", rank_offset).join(quotas_df, GROUP_KEYS)

    cutoffs_df = materialize(
        _compute_cutoffs(_select_largest_groups(quotas_df), plan_df, hashes_df),
        "cutoffs",
    )
    matched_df = keyed_df.join(F.broadcast(cutoffs_df), GROUP_KEYS)
    mixed_df = _with_copies(matched_df, F.col("draw") <= F.col("last_draw"))
    if cutoffs_df.count() == quotas_df.count():
        return mixed_df
    unmatched_df = _rank_by_draw(
        keyed_df.join(F.broadcast(cutoffs_df), GROUP_KEYS, "left_anti"), plan_df
    )
    return mixed_df.union(_with_copies(unmatched_df, F.col("rank") <= F.col("quota")))


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a one-based ``epoch`` column."""
    selected_df = mixed_df.where("copies > 0")
    return selected_df.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))


def _rank_by_draw(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Add ``rank`` by ``draw`` within each source and size. Each window spans only one bucket."""
    rank_in_bucket = F.row_number().over(Window.partitionBy(*CELL_KEYS).orderBy("draw"))
    return df.join(plan_df.hint("merge"), CELL_KEYS).withColumn(
        "rank", F.col("earlier") + rank_in_bucket
    )


def _select_largest_groups(quotas_df: DataFrame) -> DataFrame:
    """Select at most ``MAX_CUTOFFS`` groups, skipping those with overlong source names.

    If there are too many groups, keep those with at least ``1 / MAX_CUTOFFS`` of the documents.
    """
    num_groups, num_docs = quotas_df.agg(F.count("*"), F.sum("documents")).first()
    min_docs = 0 if num_groups <= MAX_CUTOFFS else num_docs / MAX_CUTOFFS
    name_bytes = F.zeroifnull(F.octet_length(F.col("origin.source").cast("string")))
    return quotas_df.where(
        (F.col("documents") >= min_docs) & (name_bytes <= MAX_NAME_BYTES)
    )


def _compute_cutoffs(
    quotas_df: DataFrame, plan_df: DataFrame, hashes_df: DataFrame
) -> DataFrame:
    """Compute each group's hash cutoff, ``last_draw``, omitting groups whose quota splits a tie."""
    remaining_quota = F.col("quota") - F.col("earlier")
    cutoff_buckets_df = plan_df.where(remaining_quota.between(1, F.col("members")))
    is_tied = (F.count("*") == 2) & (F.min("draw") == F.max("draw"))
    boundaries_df = (
        _rank_by_draw(hashes_df, cutoff_buckets_df)
        .where((F.col("rank") - F.col("quota")).between(0, 1))
        .groupBy(*GROUP_KEYS)
        .agg(F.min("draw").alias("last_draw"), is_tied.alias("is_tied"))
    )
    return (
        quotas_df.join(boundaries_df, GROUP_KEYS, "left")
        .fillna({"last_draw": -1, "is_tied": False})
        .where(~F.col("is_tied"))
        .select(*GROUP_KEYS, "source_size", "target", "epochs", "last_draw")
    )


def _with_copies(df: DataFrame, is_sampled: Column) -> DataFrame:
    """Flatten ``doc`` and add the output columns. Sampled documents get one extra copy."""
    copies = F.when(F.col("size") > 0, F.col("epochs") + is_sampled.cast("long"))
    doc = F.col("doc").withField("source_size", F.col("source_size"))
    doc = doc.withField("target", F.col("target")).withField(
        "copies", F.zeroifnull(copies)
    )
    return df.select(doc.alias("doc")).select("doc.*")


def _compute_token_targets(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by weight, redistributing the excess from capped sources."""
    sources_df = materialize(sources_df, "source-sizes")
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * tokens_per_weight >= cap
        num_capped, total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))).cast("double"),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            target = F.least(cap.cast("double"), weight * tokens_per_weight).alias(
                "target"
            )
            return sources_df.select("origin", "source_size", target)
        tokens_per_weight = max(
            tokens_per_weight, (share * total_tokens - capped_tokens) / uncapped_weight
        )
        prev_num_capped = num_capped


def _compute_quotas(histogram_df: DataFrame, seed: int) -> DataFrame:
    """Add each source's number of full ``epochs`` and the ``quota`` of extra documents per size."""
    target_tokens = F.round("target").cast("long")
    epoch_tokens = F.greatest("source_size", F.lit(1))
    histogram_df = histogram_df.withColumns(
        {
            "epochs": F.call_function("div", target_tokens, epoch_tokens),
            "budget": target_tokens % epoch_tokens,
        }
    )

    def assign_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        sizes = source["size"].to_numpy()
        doc_counts = source["documents"].to_numpy()
        quota = fit_budget(sizes, doc_counts, source["budget"][0].as_py(), seed)
        return source.append_column("quota", [quota])

    schema = histogram_df.withColumn("quota", F.col("documents")).schema
    return histogram_df.groupBy("origin").applyInArrow(assign_quotas, schema)


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED
) -> np.ndarray:
    """Return a document quota per size, up to ``counts``, with a token total closest to ``budget``.

    Most of a large budget is filled by sampling every size at the same rate, which preserves the
    length distribution. Quotas are rounded by systematic sampling so rare sizes are represented.
    """
    order = np.random.default_rng(seed).permutation(np.flatnonzero(sizes))
    quota = np.zeros(len(sizes), np.int64)
    if budget <= 0 or not len(order):
        return quota
    proportional_budget = max(0, budget - max(KNAPSACK_TOKENS, 2 * int(sizes.max())))
    fraction = min(1.0, proportional_budget / int(sizes @ counts))
    token_deficit = 0.0
    for size_idx in order:
        token_deficit += fraction * counts[size_idx] * sizes[size_idx]
        expected = fraction * counts[size_idx]
        quota[size_idx] = np.clip(
            round(token_deficit / sizes[size_idx]),
            math.floor(expected),
            math.ceil(expected),
        )
        token_deficit -= quota[size_idx] * sizes[size_idx]
    quota[order] += _solve_knapsack(
        sizes[order], (counts - quota)[order], budget - int(sizes @ quota)
    )
    return quota


def _solve_knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the counts whose total size is closest to ``budget``; ties go to the lower total."""
    gcd = int(np.gcd.reduce(sizes))
    sizes, target = sizes // gcd, budget / gcd
    rounded_target = math.ceil(target - 0.5)
    max_sum = int(target + min(target, sizes.max()))
    # Record the item that first reached each sum. The remainder is reachable with earlier items.
    backpointers = np.full(max_sum + 1, -1, np.int32)
    backpointers[0], items = 0, [(0, 0)]
    for size_idx, count in _binary_split_counts(np.minimum(counts, max_sum // sizes)):
        if backpointers[rounded_target] >= 0:
            break
        item_size = sizes[size_idx] * count
        reachable = backpointers >= 0
        backpointers[item_size:][reachable[:-item_size] & ~reachable[item_size:]] = len(
            items
        )
        items.append((size_idx, count))
    sums = np.flatnonzero(backpointers >= 0)
    remaining = sums[np.abs(sums - target).argmin()]
    selected_counts = np.zeros(len(sizes), np.int64)
    while remaining:
        size_idx, count = items[backpointers[remaining]]
        selected_counts[size_idx] += count
        remaining -= sizes[size_idx] * count
    return selected_counts


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into 1, 2, 4, ... and a remainder, so any smaller count is a subset sum."""
    remaining, chunk_size = counts.copy(), 1
    while remaining.any():
        chunks = np.minimum(remaining, chunk_size)
        yield from (
            (size_idx, int(chunks[size_idx])) for size_idx in np.flatnonzero(chunks)
        )
        remaining = remaining - chunks
        chunk_size = 2 * chunk_size
