"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical sets are deduplicated before the join. ``heavy_light`` builds candidate blocks from set
prefixes, and full shingle sets are built and compared only for block members. A large block is
first matched within random chunks; after that, only the sets outside its largest connected
component are compared with all others. Processing thousands of near-duplicates therefore costs
about as much as reading them, with no false negatives.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.frames import (
    hash_bucket,
    settled,
    replicate_to_tiles,
    unique_column_name,
    with_lookup,
)
from duebook.llm.heavy_light import build_candidate_blocks
from duebook.llm.shingles import (
    Similarity,
    compute_frequency_ranks,
    build_shingle_profiles,
    shingle_set,
    find_verified_links,
)
from duebook.operators.components import connected_components
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.sources.workspace import materialize

# Approximate limit on the number of sets in a chunk, regardless of how small they are.
_MAX_SETS_PER_CHUNK = 512


@dataclass(frozen=True)
class JoinOptions:
    """Performance tuning options for the similarity join. They do not affect the result.

    ``counters`` is the size of the broadcast table that estimates shingle frequencies, at two bytes
    per counter; larger corpora benefit from more. Each task compares two chunks of about
    ``chunk_shingles`` shingles. ``boundary`` is the minimum size of a heavy set and defaults to the
    value with the lowest estimated cost.
    """

    counters: int = 1 << 22
    chunk_shingles: int = 1 << 19
    boundary: int | None = None


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    options: JoinOptions = JoinOptions(),
) -> DataFrame:
    """Return doc_id, ``n_shingles`` and ``component_id`` for each (doc_id, text) row.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A document's set
    holds the distinct shingles of its full text, compared by 64-bit hash. A text with fewer words
    than the shingle width yields one shingle. ``component_id`` is the smallest doc_id in the
    document's connected component.

    A null or blank text has no shingles and never matches. A row with a null id never matches and
    gets a null component. Rows that share an id are treated as one document, which matches if any
    of its texts does. Other columns are dropped. ``docs`` is scanned three times.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    ranks = compute_frequency_ranks(texts, similarity.width, options.counters)
    profiles = materialize(build_shingle_profiles(texts, similarity, ranks))
    valid_profiles = profiles.filter("id IS NOT NULL AND size > 0")
    distinct_sets = settled(
        valid_profiles.groupBy("fingerprint", "size").agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.any_value("prefix").alias("prefix"),
        )
    )
    canonical_ids = distinct_sets.filter("copies > 1").selectExpr(
        "fingerprint", "id AS lowest"
    )
    exact_links = lookup_join(
        valid_profiles, canonical_ids, "fingerprint", "inner"
    ).select("id", "lowest")

    blocks = settled(
        build_candidate_blocks(distinct_sets, similarity, options.boundary)
    )
    links = _find_block_links(
        settled(_with_shingle_sets(blocks, texts, similarity, options)), similarity
    )
    components = connected_components(links.union(exact_links)).toDF("id", "root")
    return lookup_join(profiles.select("id", "size"), components, "id").selectExpr(
        "id AS doc_id", "size AS n_shingles", "coalesce(root, id) AS component_id"
    )


def remove_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    options: JoinOptions = JoinOptions(),
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept, and all columns are preserved.
    """
    dedup_decisions = (
        find_near_duplicate_groups(docs, similarity, options)
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count")
    )
    keep_col = unique_column_name(docs, "stays")
    flagged = with_lookup(
        docs,
        F.col("doc_id").cast("long"),
        broadcast_if_small(dedup_decisions),
        lambda decision: {keep_col: decision["stays"]},
    )
    duplicate_id_rows = flagged.filter(F.col(keep_col)).drop(keep_col)
    first_per_id = duplicate_id_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.struct("text")).alias(keep_col)
    )
    return (
        flagged.filter(F.isnull(keep_col))
        .drop(keep_col)
        .union(first_per_id.select(f"{keep_col}.*"))
    )


def _with_shingle_sets(
    blocks: DataFrame, texts: DataFrame, similarity: Similarity, options: JoinOptions
) -> DataFrame:
    """Add each block member's ``shingles`` and ``load``, the fraction of a chunk it occupies."""
    member_texts = lookup_join(
        texts, broadcast_if_small(blocks.select("id").distinct()), "id", "semi"
    )
    sets = member_texts.distinct().select(
        "id", shingle_set("text", similarity.width).alias("shingles")
    )
    load = F.greatest(
        F.size("shingles") / options.chunk_shingles, F.lit(1 / _MAX_SETS_PER_CHUNK)
    )
    return blocks.join(sets, "id").withColumn("load", F.least(load, F.lit(1.0)))


def _find_block_links(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return enough (``id``, ``lowest``) edges to connect all similar sets within each block."""

    def verify(tile: pa.Table) -> pa.Table:
        return find_verified_links(tile, similarity)

    def find_tile_links(tiles: DataFrame, *tile_cols: str) -> DataFrame:
        groups = tiles.select("block", *tile_cols, "id", "shingles").groupBy(
            "block", *tile_cols
        )
        return groups.applyInArrow(verify, "id long, lowest long")

    chunk_counts = members.groupBy("block").agg(F.ceil(F.sum("load")).alias("chunks"))
    large_blocks = broadcast_if_small(chunk_counts.filter("chunks > 1"))
    members = lookup_join(members, large_blocks, "block").fillna(1, "chunks")

    # Hash each set of a large block to two chunks so that components connect across chunks.
    chunk_ids = [
        hash_bucket(F.col("chunks"), F.lit(seed), "block", "id") for seed in (1, 2)
    ]
    chunked = members.withColumn(
        "chunk", F.explode(F.array_distinct(F.array(*chunk_ids)))
    )
    links = settled(find_tile_links(chunked, "chunk"))
    if large_blocks.isEmpty():
        return links
    components = connected_components(links).toDF("id", "root")
    return find_tile_links(
        _build_unresolved_tiles(members.filter("chunks > 1"), components), "low", "high"
    ).union(components)


def _build_unresolved_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that pair each set outside a block's largest component with the whole block."""
    labeled = settled(
        lookup_join(members, components, "id").withColumn(
            "root", F.coalesce("root", "id")
        )
    )
    block_layouts = (
        labeled.groupBy("block", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("block")
        .agg(
            F.count("*").alias("groups"),
            F.max_by("root", "load").alias("main_root"),
            F.ceil(F.max("load")).alias("main_chunks"),
            F.ceil(F.sum("load") - F.max("load")).alias("open_chunks"),
        )
        .filter("groups > 1")
    )
    is_unresolved = F.col("root") != F.col("main_root")
    unresolved_chunks = F.col("open_chunks")
    main_chunks = F.col("main_chunks")
    main_chunk_id = unresolved_chunks + hash_bucket(main_chunks, "id")
    chunked = lookup_join(
        labeled, broadcast_if_small(block_layouts), "block", "inner"
    ).withColumn(
        "chunk",
        F.when(is_unresolved, hash_bucket(unresolved_chunks, "id")).otherwise(
            main_chunk_id
        ),
    )
    return replicate_to_tiles(
        chunked, unresolved_chunks + F.when(is_unresolved, main_chunks).otherwise(0)
    )
