"""Build the graph of members that share at least two items, without enumerating all its edges.

All members with a given pair of items are adjacent, so the graph is a union of such cliques.
Replacing each clique with a star preserves connectivity. For exact degrees, each clique is encoded
as a bitset of 64-bit words. A member's neighbours are those in its largest clique, counted from its
size alone, plus any additional members of its other cliques. In the densest case, where a whole
scope shares the same items, the other cliques add nothing and the cost stays linear.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.operators.joins import balanced_join, lookup_join
from dispatchlens.operators.sweep import SumBefore, Sweep
from dispatchlens.storage.scratch import materialize

# Members with more items than this have too many item pairs, so they are joined on single items.
MAX_PAIRED_ITEMS = 256
WORD_BITS = 64


class OverlapGraph(NamedTuple):
    """Connectivity-preserving ``edges``, and the full-graph ``degrees`` of non-isolated members."""

    edges: DataFrame
    degrees: DataFrame


def build_overlap_graph(
    df: DataFrame,
    scope: str,
    member: str,
    item: str,
    max_paired_items: int = MAX_PAIRED_ITEMS,
) -> OverlapGraph:
    """Connect members of a scope that share two or more items. Assumes one scope per member."""
    member_items = (
        df.select(scope, member, item).distinct().toDF("scope", "member", "item")
    )
    shared_items = (
        member_items.groupBy("scope", "item").count().where(F.col("count") > 1)
    )
    member_items = materialize(
        lookup_join(member_items, shared_items, ["scope", "item"], "left_semi"), "items"
    )
    members = member_items.groupBy("scope", "member").agg(F.count("*").alias("items"))
    members = (
        Sweep.over(members, ["scope"], ["member"]).fold(number=SumBefore(F.lit(1))).rows
    )
    hot_members = members.where(F.col("items") > max_paired_items).select("member")
    memberships = _build_item_pair_cliques(
        member_items.join(hot_members, "member", "left_anti")
    )
    if not hot_members.isEmpty():
        memberships = memberships.unionByName(
            _build_hot_member_cliques(hot_members, member_items),
            allowMissingColumns=True,
        )
    cliques = (
        memberships.groupBy("clique")
        .agg(F.count("*").alias("size"), F.min("member").alias("lowest"))
        .where(F.col("size") > 1)
    )
    member_indices = members.select("member", "number")
    memberships = lookup_join(
        lookup_join(memberships, cliques, ["clique"]), member_indices, ["member"]
    )
    memberships = materialize(memberships, "cliques")
    return OverlapGraph(
        memberships.select("member", "lowest"), _compute_degrees(memberships)
    )


def _build_item_pair_cliques(member_items: DataFrame) -> DataFrame:
    """Assign each member to one clique per pair of its items."""
    return (
        member_items.groupBy("scope", "member")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("*", F.posexplode("items").alias("index", "second"))
        .withColumn("first", F.explode(F.slice("items", 1, F.col("index"))))
        .select(F.struct("scope", "first", "second").alias("clique"), "member")
    )


def _build_hot_member_cliques(
    hot_members: DataFrame, member_items: DataFrame
) -> DataFrame:
    """Build a two-member clique for each of the few hot members and each of its neighbours."""
    hot_member_items = member_items.join(hot_members, "member", "left_semi").select(
        "scope", "item", "member"
    )
    hot_member_items = hot_member_items.toDF("busy_scope", "busy_item", "busy")
    neighbour_items = member_items.withColumnRenamed("member", "neighbour")
    return (
        balanced_join(
            hot_member_items,
            neighbour_items,
            ["busy_scope", "busy_item"],
            ["scope", "item"],
        )
        .groupBy("busy", "neighbour")
        .count()
        .where((F.col("count") > 1) & (F.col("busy") != F.col("neighbour")))
        .select(
            F.struct("busy", "neighbour").alias("clique"),
            F.explode(F.array("busy", "neighbour")).alias("member"),
        )
    )


def _compute_degrees(memberships: DataFrame) -> DataFrame:
    member_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("number") % WORD_BITS
    )
    bitsets = memberships.groupBy(
        "clique", F.floor(F.col("number") / WORD_BITS).alias("word")
    ).agg(F.bit_or(member_bit).alias("bits"))
    largest_cliques = memberships.groupBy("member").agg(
        F.max_by("clique", F.struct("size", "clique")).alias("largest"),
        F.max("size").alias("largest_size"),
    )
    other_cliques = lookup_join(memberships, largest_cliques, ["member"]).where(
        F.col("clique") != F.col("largest")
    )
    extra_bits = F.col("bits").bitwiseAND(
        F.bitwise_not(F.coalesce("covered", F.lit(0)))
    )
    bitset_diffs = (
        other_cliques.select("clique", "largest")
        .distinct()
        .join(bitsets, "clique")
        .join(bitsets.toDF("largest", "word", "covered"), ["largest", "word"], "left")
        .select("clique", "largest", "word", extra_bits.alias("bits"))
        .where(F.col("bits") != 0)
    )
    extra_neighbour_counts = (
        other_cliques.join(bitset_diffs, ["clique", "largest"])
        .groupBy("member", "word")
        .agg(F.bit_count(F.bit_or("bits")).alias("neighbours"))
        .drop("word")
    )
    return (
        extra_neighbour_counts.union(
            largest_cliques.select("member", F.col("largest_size") - 1)
        )
        .groupBy("member")
        .agg(F.sum("neighbours").alias("degree"))
    )
