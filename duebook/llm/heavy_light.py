"""Candidate generation for set similarity joins, using a size-aware overlap join on prefixes.

The method is from Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees"
(2018). *Light* sets, below a size boundary, enumerate pairs of their prefix tokens and join on
those pairs. *Heavy* sets scan the inverted lists of their tokens and count their co-occurrences
with every other set. The boundary is chosen to minimize the combined cost.

Long inverted lists are never expanded into pairs: their members form a block that is verified as a
whole. Any two similar sets share enough keys to be found through either the short or the long
lists, so there are no false negatives.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.frames import apply_in_passes, settled
from duebook.llm.shingles import Similarity, min_prefix_overlap
from duebook.operators.joins import lookup_join

# Inverted lists longer than this become blocks instead of being expanded into pairs.
_MAX_SCANNED_LIST_LENGTH = 8
_SIZE_CLASSES_PER_DOUBLING = 4
# The inverted index of all prefix tokens is larger than the texts, so build it in passes to limit
# disk usage.
_TOKEN_PASSES = 4


def build_candidate_blocks(
    sets: DataFrame, similarity: Similarity, boundary: int | None
) -> DataFrame:
    """Return (``block``, ``id``) rows such that any two similar sets share at least one block.

    ``sets`` must be deduplicated and have id, size and prefix columns. If ``boundary`` is None,
    the boundary with the lowest estimated cost is used.
    """
    candidates = settled(_filter_candidate_sets(sets, similarity))
    if boundary is None:
        boundary = choose_size_boundary(candidates)
    blocking_keys = _build_blocking_keys(candidates, similarity, boundary)
    list_stats = (
        blocking_keys.groupBy("light", "key")
        .agg(
            F.count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.min("block").alias("list_block"),
        )
        .filter(
            (F.col("members") > 1) & (F.col("light") | (F.col("largest") >= boundary))
        )
    )
    postings = settled(
        lookup_join(blocking_keys, list_stats, ["light", "key"], "inner")
        .filter(similarity.links(F.col("reach"), F.col("size"), F.col("smallest")))
        .drop("smallest", "largest")
    )
    is_long_list = F.col("members") > _MAX_SCANNED_LIST_LENGTH
    short_list_blocks = _build_short_list_blocks(
        postings.filter(~is_long_list), similarity, boundary
    )
    return short_list_blocks.union(
        _build_long_list_blocks(postings.filter(is_long_list), similarity)
    ).distinct()


def choose_size_boundary(candidates: DataFrame) -> int:
    """Return the cheapest light/heavy boundary, given each set's size, tokens and scan_cost."""
    num_tokens = F.size("tokens").cast("long")
    cost_saving = F.col("scan_cost") - num_tokens * (num_tokens - 1) / 2
    size_class = F.floor(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING).alias(
        "size_class"
    )
    class_stats = sorted(
        candidates.groupBy(size_class).agg(F.max("size"), F.sum(cost_saving)).collect()
    )
    boundaries = [0, *(max_size + 1 for _, max_size, _ in class_stats)]
    return boundaries[
        np.argmax(np.cumsum([0, *(saving for _, _, saving in class_stats)]))
    ]


def _filter_candidate_sets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep only the sets that share enough prefix ``tokens`` with other sets to possibly match.

    The rarest shingle shared by two similar sets appears in both prefixes, so shingles before a
    set's first shared token cannot contribute to a match. The number of remaining shingles,
    ``reach``, is an upper bound on the overlap (positional filtering).
    """

    def collect_shared_tokens(postings: DataFrame) -> DataFrame:
        token_counts = (
            postings.groupBy("token")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        return (
            lookup_join(postings, token_counts, "token", "inner")
            .groupBy("id", "size")
            .agg(
                F.collect_list("token").alias("tokens"),
                F.min("place").alias("place"),
                F.sum(F.least("members", F.lit(_MAX_SCANNED_LIST_LENGTH))).alias(
                    "scan_cost"
                ),
            )
        )

    postings = sets.select("id", "size", F.posexplode("prefix").alias("place", "token"))
    return (
        apply_in_passes(postings, ["token"], _TOKEN_PASSES, collect_shared_tokens)
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.flatten(F.collect_list("tokens"))).alias("tokens"),
            (F.col("size") - F.min("place")).alias("reach"),
            F.sum("scan_cost").alias("scan_cost"),
        )
        .filter(
            F.size("tokens")
            >= min_prefix_overlap(similarity.smallest_partner(F.col("size")))
        )
    )


def _build_blocking_keys(
    candidates: DataFrame, similarity: Similarity, boundary: int
) -> DataFrame:
    """Emit token-pair keys for light sets and token keys for sets that could match a heavy set.

    A ``block`` takes its id from its most central set, the one with the highest ratio of reach to
    size. Most inverted lists of a near-duplicate group therefore map to the same block.
    """
    centrality_rank = F.floor(1023 * (1 - F.col("reach") / F.col("size")))
    block_id = F.shiftleft(centrality_rank, 53) + F.shiftrightunsigned(
        F.xxhash64("id"), 11
    )
    set_cols = ["id", "size", "reach", block_id.alias("block")]

    def hash_token_pairs(token: Column, position: Column) -> Column:
        later_tokens = F.slice("tokens", position + 2, F.size("tokens"))
        return F.transform(later_tokens, lambda other: F.xxhash64(token, other))

    pair_keys = F.flatten(F.transform("tokens", hash_token_pairs))
    light_sets = candidates.filter(F.col("size") < boundary)
    can_match_heavy = F.col("size") >= similarity.smallest_partner(
        F.lit(boundary).cast("long")
    )
    return light_sets.select(
        F.lit(True).alias("light"), F.explode(pair_keys).alias("key"), *set_cols
    ).union(
        candidates.filter(can_match_heavy).select(
            F.lit(False), F.explode("tokens"), *set_cols
        )
    )


def _min_shared_keys(smaller_size: Column) -> Column:
    min_overlap = min_prefix_overlap(smaller_size)
    return F.when(F.col("light"), min_overlap * (min_overlap - 1) / 2).otherwise(
        min_overlap
    )


def _build_short_list_blocks(
    postings: DataFrame, similarity: Similarity, boundary: int
) -> DataFrame:
    """Build blocks for pairs that share at least half of their required keys in short lists."""
    entries = postings.select(
        "light", "key", F.struct("id", "size", "reach", "block").alias("one")
    )
    size = F.col("one.size")
    other_size = F.col("other.size")
    return (
        entries.join(entries.withColumnRenamed("one", "other"), ["light", "key"])
        .filter("one.id < other.id")
        .filter(F.col("light") | (F.greatest(size, other_size) >= boundary))
        .filter(similarity.links(F.least("one.reach", "other.reach"), size, other_size))
        .groupBy("light", "one", "other")
        .count()
        .filter(2 * F.col("count") >= _min_shared_keys(F.least(size, other_size)))
        .selectExpr(
            "least(one.block, other.block) AS block",
            "explode(array(one.id, other.id)) AS id",
        )
    )


def _build_long_list_blocks(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Build blocks for sets that have more than half of their required keys in long lists."""
    return (
        postings.groupBy("light", "id", "size")
        .agg(F.count("*").alias("count"), F.collect_set("list_block").alias("blocks"))
        .filter(
            2 * F.col("count")
            > _min_shared_keys(similarity.smallest_partner(F.col("size")))
        )
        .select(F.explode("blocks").alias("block"), "id")
    )
