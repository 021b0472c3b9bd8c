"""Find near-duplicate embeddings with a pivot-permutation index.

Following Tellez, Chavez and Navarro, "Succinct Nearest Neighbor Search" (2011), a vector's
signature is the ordered list of its nearest reference points, or pivots. The vector is indexed in
the inverted lists of the first few. Two vectors in a list are candidates if their signatures share
enough pivots, and candidates are verified by exact cosine similarity. Identical vectors are indexed
once, large lists are split into tiles, and each tile emits a count and one link per vector rather
than every pair.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import as_lists, as_matrix
from duebook.llm.forest import connected_component_ids
from duebook.llm.frames import (
    hash_bucket,
    apply_in_passes,
    settled,
    replicate_to_tiles,
    with_lookup,
)
from duebook.llm.vectors import (
    Vectors,
    normalize_vectors,
    fast_dot_products,
    row_blocks,
    filter_valid_vectors,
)
from duebook.operators.components import connected_components
from duebook.operators.joins import lookup_join
from duebook.sources.workspace import materialize

_LINKS_SCHEMA = "id long, links long, lowest long"
# Pivots with a higher cosine similarity would randomly split a cluster of near-duplicates.
_MAX_PIVOT_SIMILARITY = 0.5
_MIN_PIVOTS = 64


@dataclass(frozen=True)
class PivotOptions:
    """Configuration for the pivot-permutation index.

    A vector's signature has ``described`` pivots, and it is indexed under the nearest ``indexed``.
    Candidates share an inverted list and at least ``min_shared`` pivots. The defaults give about
    99% recall at cosine similarity 0.9, and more above it; a lower threshold needs more lists per
    vector. The pivot count grows with the square root of the row count up to ``max_pivots``, which
    also caps the sample that pivots are drawn from. A task compares two chunks of about
    ``chunk_rows`` vectors, and the lists are shuffled in ``waves`` passes; neither setting affects
    the result.
    """

    described: int = 24
    indexed: int = 8
    min_shared: int = 5
    max_pivots: int = 16_384
    chunk_rows: int = 1024
    waves: int = 4
    seed: int = 0


def with_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    options: PivotOptions = PivotOptions(),
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of vec_id and embedding.

    Two vectors are linked if the index finds the pair and their double-precision cosine similarity
    is at least ``threshold``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that is
    the row's own id.

    Only rows that pass ``filter_valid_vectors`` are linked; any other row is kept as a singleton
    component, whose id is null if the row's id is. Rows that share an id are treated as one vector
    and get the same result. All rows and columns are preserved, except that existing columns with
    the three output names are overwritten.
    """
    vectors = filter_valid_vectors(embeddings)
    fingerprint = F.struct(*[F.xxhash64(F.lit(seed), "vector") for seed in (1, 2)])
    fingerprinted = vectors.rows.withColumn("fingerprint", fingerprint)
    deduplicated = fingerprinted.groupBy("fingerprint").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"),
    )
    with_signatures = settled(
        deduplicated.withColumn("pivots", _pivot_signature(vectors, options))
    )
    exact_duplicates = with_signatures.filter("copies > 1").selectExpr(
        "fingerprint", "copies - 1 AS links", "id AS lowest"
    )
    tile_links = _find_links(with_signatures.drop("fingerprint"), threshold, options)
    link_counts = tile_links.groupBy("id").agg(F.sum("links").alias("other_links"))
    roots = connected_components(tile_links.select("id", "lowest"))

    # Exact duplicates inherit the links and component of their representative vector.
    members = lookup_join(
        fingerprinted.drop("vector"), exact_duplicates, "fingerprint"
    ).selectExpr(
        "id AS member", "coalesce(lowest, id) AS id", "coalesce(links, 0) AS links"
    )
    results = lookup_join(
        lookup_join(members, link_counts, "id"), roots.toDF("id", "root"), "id"
    ).selectExpr(
        "member",
        "links + coalesce(other_links, 0) AS links",
        "coalesce(root, id) AS root",
    )
    vec_id = F.col("vec_id").cast("long")

    def build_output_columns(result: Column) -> dict[str, Column]:
        component = F.coalesce(result["root"], vec_id)
        return {
            "n_links": F.coalesce(result["links"], F.lit(0)),
            "component_id": component,
            "kept": vec_id.eqNullSafe(component),
        }

    return with_lookup(
        embeddings, vec_id, results.filter("links > 0"), build_output_columns
    )


def select_pivots(sample: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Select ``count`` unit vectors: well-separated ones from ``sample``, padded with random ones."""
    pivots = normalize_vectors(
        np.random.default_rng(seed).normal(size=(count, sample.shape[1]))
    )
    n_selected = 0
    for candidate in normalize_vectors(sample[:count]):
        if not (pivots[:n_selected] @ candidate > _MAX_PIVOT_SIMILARITY).any():
            pivots[n_selected] = candidate
            n_selected += 1
    return pivots


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest pivots, nearest first."""
    signatures = np.empty((len(vectors), count), np.int32)
    for block in row_blocks(len(vectors), len(pivots)):
        distances = -normalize_vectors(vectors[block]) @ pivots.T
        nearest = np.argpartition(distances, count - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(distances, nearest, 1), axis=1)
        signatures[block] = np.take_along_axis(nearest, order, 1)
    return signatures


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count shared pivots with an index under ``below`` for each ``left``/``right`` row pair."""
    pivots, inverse_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    right_has_pivot = np.zeros((len(pivots), len(right)), np.uint8)
    right_has_pivot[inverse_idx[len(left) :], np.arange(len(right))[:, None]] = (
        right < below
    )
    shared_counts = np.zeros((len(left), len(right)), np.uint8)
    for column in inverse_idx[: len(left)].T:
        shared_counts += right_has_pivot[column]
    return shared_counts


def _find_tile_links(
    tile: pa.Table, threshold: float, options: PivotOptions
) -> pa.Table:
    """Find each vector's links in a tile. A pair counts only in its first shared inverted list."""
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    ids, copies, chunks = (tile[name].to_numpy() for name in ("id", "copies", "chunk"))
    vectors = as_matrix(tile["vector"])
    signatures = as_matrix(tile["pivots"], np.int32)
    left = np.flatnonzero(chunks == low)
    right = np.flatnonzero(chunks == high)

    indexed_pivots = signatures[:, : options.indexed]
    is_candidate = (
        _count_shared_pivots(signatures[left], signatures[right]) >= options.min_shared
    )
    is_candidate &= (
        _count_shared_pivots(indexed_pivots[left], indexed_pivots[right], below=pivot)
        == 0
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )

    dot_products = fast_dot_products(vectors[left], vectors[right], rows, columns)
    src = left[rows]
    dst = right[columns]
    norms = np.linalg.norm(vectors, axis=1)
    is_match = dot_products / (norms[src] * norms[dst]) >= threshold
    src, dst = src[is_match], dst[is_match]

    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    tile_links = pa.table(
        {
            "id": ids,
            "links": link_counts,
            "lowest": connected_component_ids(ids, src, dst),
        }
    )
    return tile_links.filter(link_counts > 0)


def _pivot_signature(vectors: Vectors, options: PivotOptions) -> Column:
    """Sample pivots from ``vectors`` and return a column of those nearest each row's ``vector``."""
    if not vectors.count:
        return F.lit(None).cast("array<int>")
    # This pivot count balances the cost of computing signatures against that of comparing vectors.
    n_pivots = min(options.indexed * math.isqrt(vectors.count), options.max_pivots)
    n_pivots = max(n_pivots, options.described, _MIN_PIVOTS)
    sample = as_matrix(vectors.sample(n_pivots, options.seed)["vector"])
    sc = vectors.rows.sparkSession.sparkContext
    pivots = sc.broadcast(select_pivots(sample, n_pivots, options.seed))

    @F.arrow_udf("array<int>")
    def compute_signatures(column: pa.Array) -> pa.Array:
        return as_lists(
            nearest_pivots(as_matrix(column), pivots.value, options.described)
        )

    return compute_signatures("vector")


def _find_links(
    with_signatures: DataFrame, threshold: float, options: PivotOptions
) -> DataFrame:
    """Return the link count (``links``) and component id (``lowest``) per tile and linked ``id``."""
    tile_keys = ["pivot", "low", "high"]

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold, options)

    def link_tiles(tiles: DataFrame) -> DataFrame:
        return (
            tiles.drop("chunks")
            .groupBy(tile_keys)
            .applyInArrow(link_tile, _LINKS_SCHEMA)
        )

    postings = with_signatures.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, options.indexed))
    )
    # At most one row per pivot, so this is small enough to broadcast.
    chunk_counts = postings.groupBy("pivot").agg(
        F.ceil(F.count("*") / options.chunk_rows).alias("chunks")
    )
    chunked = postings.join(F.broadcast(materialize(chunk_counts)), "pivot")
    chunked = chunked.withColumn("chunk", hash_bucket(F.col("chunks"), "pivot", "id"))
    return apply_in_passes(
        replicate_to_tiles(chunked, F.col("chunks")),
        tile_keys,
        options.waves,
        link_tiles,
    )
