"""Approximate nearest-neighbour search by inner product: IVF index and adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated
and split into equal-sized shards, so small lists share a task and a skewed list spans many. Queries
are routed in blocks to the shards of the lists they probe, where ``dimension_scan`` scans them.
The number of probes is calibrated against a brute-force search for a sample of queries.
Queries are processed in passes that each shuffle the index about once, so disk usage scales with
the size of the index regardless of the number of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.batches import as_lists, as_matrix, lengths_to_offsets
from duebook.llm.dimension_scan import DimensionScan, TopKCandidates
from duebook.llm.frames import hash_bucket, apply_in_passes
from duebook.llm.vectors import (
    Vectors,
    normalize_vectors,
    row_blocks,
    filter_valid_vectors,
)
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.sources.tables import create_literal_df
from duebook.sources.workspace import materialize

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_LIST = 16
_CLUSTERING_PASSES = 6
# Lists are scanned in chunks of this many vectors; each chunk tightens the pruning threshold.
_STRIP_ROWS = 256


@dataclass(frozen=True)
class SearchOptions:
    """Search settings. ``sample_rows`` caps the k-means sample, and thus the number of centroids.

    Queries probe enough lists to reach a recall of ``list_recall`` on up to ``sample_queries``
    sampled queries. Each task handles about ``shard_rows`` vectors and ``block_rows`` queries.
    """

    list_recall: float = 0.97
    sample_rows: int = 32_768
    sample_queries: int = 256
    shard_rows: int = 8192
    block_rows: int = 1024
    scan: DimensionScan = DimensionScan()
    seed: int = 0


@dataclass(frozen=True)
class _IvfIndex:
    """IVF index: ``rows`` (id, vector, list, shard) with per-list ``centroids`` and ``sizes``."""

    rows: DataFrame
    centroids: Broadcast
    sizes: np.ndarray


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Find each query's approximate top ``k`` embeddings by inner product, excluding its own id.

    Both inputs need vec_id and embedding; other columns are ignored. Returns query_id, a 1-based
    ``rank``, vec_id and ``score``, the double-precision inner product of the original vectors. Ties
    go to the smaller vec_id, and a query gets all candidates if there are fewer than ``k``. Inputs
    go through ``filter_valid_vectors``, which deduplicates ids. The result is empty if either input
    has no valid vectors.
    """
    vectors = filter_valid_vectors(embeddings)
    query_vectors = filter_valid_vectors(queries, vectors.dimension)
    if not vectors.count or not query_vectors.count:
        return _select_top_k(
            create_literal_df(embeddings.sparkSession, [], _CANDIDATES_SCHEMA), k
        )
    index = _build_index(vectors, options)
    num_probes = _estimate_num_probes(
        index, query_vectors.sample(options.sample_queries, options.seed), k, options
    )
    routed = _route_queries(query_vectors, index, num_probes, k, options)

    def search_pass(pass_queries: DataFrame) -> DataFrame:
        return _select_top_k(_scan_shards(index, pass_queries, k, options), k)

    return apply_in_passes(
        routed, ["id"], _estimate_num_passes(index, routed, options), search_pass
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query. Spark limits each task's rows before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    other_columns = candidates.drop("query_id").columns
    return candidates.select("query_id", rank.alias("rank"), *other_columns).filter(
        F.col("rank") <= k
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = row_blocks(len(points), len(centroids))
    return np.concatenate(
        [(points[block] @ centroids.T).argmax(axis=1) for block in blocks]
    )


def _probe_order(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        -(normalize_vectors(vectors) @ centroids.T), axis=1, kind="stable"
    )


def _fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run spherical k-means, initialised from the first rows of a random sample."""
    centroids = sample[:num_centroids].copy()
    for _ in range(_CLUSTERING_PASSES):
        assignments = _nearest_centroids(sample, centroids)
        sums = np.column_stack(
            [np.bincount(assignments, column, num_centroids) for column in sample.T]
        )
        update_mask = sums.any(axis=1)
        centroids[update_mask] = normalize_vectors(sums[update_mask])
    return centroids


def _build_index(vectors: Vectors, options: SearchOptions) -> _IvfIndex:
    spark = vectors.rows.sparkSession
    sample = normalize_vectors(
        as_matrix(vectors.sample(options.sample_rows, options.seed)["vector"])
    )
    num_lists = max(
        1, min(math.isqrt(vectors.count), len(sample) // _SAMPLE_ROWS_PER_LIST)
    )
    centroids = spark.sparkContext.broadcast(_fit_centroids(sample, num_lists))

    @F.arrow_udf("long")
    def nearest_list(column: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(normalize_vectors(as_matrix(column)), centroids.value)
        )

    assigned = materialize(vectors.rows.withColumn("list", nearest_list("vector")))
    sizes = np.zeros(num_lists, np.int64)
    for list_id, size in assigned.groupBy("list").count().collect():
        sizes[list_id] = size
    layout = pa.table(
        {
            "list": np.arange(num_lists),
            "first": lengths_to_offsets(sizes)[:-1],
            "size": sizes,
        }
    )
    position = F.col("first") + hash_bucket(F.col("size"), "id")
    rows = assigned.join(F.broadcast(spark.createDataFrame(layout)), "list").select(
        "id", "vector", "list", F.floor(position / options.shard_rows).alias("shard")
    )
    return _IvfIndex(rows, centroids, sizes)


def _estimate_num_probes(
    index: _IvfIndex, sample: pa.Table, k: int, options: SearchOptions
) -> int:
    """Estimate the probes needed to reach ``list_recall``, using brute force as ground truth."""
    query_ids = sample["id"].to_numpy()
    queries = as_matrix(sample["vector"])

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("id")
            ids = batch["id"].to_numpy()
            vectors = as_matrix(batch["vector"])
            top_k = TopKCandidates(len(queries), k)
            for start in range(0, len(ids), _STRIP_ROWS):
                chunk = slice(start, start + _STRIP_ROWS)
                scores = queries @ vectors[chunk].T
                is_candidate = (scores > top_k.scores[:, -1:]) & (
                    query_ids[:, None] != ids[chunk]
                )
                rows, columns = np.nonzero(is_candidate)
                top_k.offer(rows, ids[chunk][columns], scores[is_candidate])
            neighbours = top_k.found(query_ids)
            list_ids = batch["list"].take(np.searchsorted(ids, neighbours["vec_id"]))
            yield pa.record_batch({**neighbours, "list": list_ids})

    ground_truth = _select_top_k(
        index.rows.mapInArrow(brute_force, f"{_CANDIDATES_SCHEMA}, list long"), k
    )
    probe_ranks = dict(
        zip(query_ids, np.argsort(_probe_order(queries, index.centroids.value), axis=1))
    )
    required_probes = [
        probe_ranks[row.query_id][row.list] + 1 for row in ground_truth.collect()
    ]
    return int(
        np.quantile(required_probes or [1], options.list_recall, method="higher")
    )


def _route_queries(
    queries: Vectors, index: _IvfIndex, num_probes: int, k: int, options: SearchOptions
) -> DataFrame:
    """Add to each query a bitmap of the ``lists`` it probes and the ``shards`` that store them."""
    centroids, sizes = index.centroids, index.sizes
    list_offsets = lengths_to_offsets(sizes)
    shard_starts = np.arange(0, list_offsets[-1], options.shard_rows)
    # Each shard covers the lists from ``first_list`` (inclusive) to ``end_list`` (exclusive).
    first_list = np.searchsorted(list_offsets, shard_starts, side="right") - 1
    end_list = np.searchsorted(list_offsets[:-1], shard_starts + options.shard_rows)

    def route_block(vectors: np.ndarray) -> pa.Array:
        order = _probe_order(vectors, centroids.value)
        preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
        probe_mask = np.empty(order.shape, bool)
        np.put_along_axis(
            probe_mask,
            order,
            (np.arange(len(sizes)) < num_probes) | (preceding_rows <= k),
            1,
        )
        cumulative_probes = np.pad(
            np.cumsum(probe_mask & (sizes > 0), axis=1), ((0, 0), (1, 0))
        )
        shard_mask = cumulative_probes[:, end_list] > cumulative_probes[:, first_list]
        list_bitmaps = pa.array(
            [bits.tobytes() for bits in np.packbits(probe_mask, axis=1)]
        )
        shards = as_lists([np.flatnonzero(row) for row in shard_mask])
        return pa.StructArray.from_arrays([list_bitmaps, shards], ["lists", "shards"])

    @F.arrow_udf("lists binary, shards array<long>")
    def route(column: pa.Array) -> pa.Array:
        vectors = as_matrix(column)
        blocks = row_blocks(len(vectors), len(sizes) + len(first_list))
        return pa.concat_arrays([route_block(vectors[block]) for block in blocks])

    routed = queries.rows.withColumn("route", route("vector"))
    return materialize(routed.select("id", "vector", "route.*"))


def _estimate_num_passes(
    index: _IvfIndex, routed: DataFrame, options: SearchOptions
) -> int:
    """Choose the number of passes so that a shard averages one block of queries per pass."""
    (num_query_shard_pairs,) = routed.agg(F.sum(F.size("shards"))).first()
    num_shards = math.ceil(index.sizes.sum() / options.shard_rows)
    return math.ceil(num_query_shard_pairs / (num_shards * options.block_rows))


def _scan_shards(
    index: _IvfIndex, routed: DataFrame, k: int, options: SearchOptions
) -> DataFrame:
    """Return each query's top ``k`` candidates from every shard it is routed to."""
    dimension = index.centroids.value.shape[1]
    random_matrix = np.random.default_rng(options.seed).normal(
        size=(dimension, dimension)
    )
    rotation = routed.sparkSession.sparkContext.broadcast(
        np.linalg.qr(random_matrix).Q.astype(np.float32)
    )
    scanner = options.scan

    def scan_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        top_k = TopKCandidates(len(query_block), k)
        if len(query_block) and len(shard):
            shard = shard.sort_by([("list", "ascending"), ("id", "ascending")])
            queries, vectors = (
                scanner.rotate(
                    table["id"].to_numpy(), as_matrix(table["vector"]), rotation.value
                )
                for table in (query_block, shard)
            )
            bits = np.frombuffer(b"".join(query_block["lists"].to_pylist()), np.uint8)
            probe_mask = np.unpackbits(bits.reshape(len(query_block), -1), axis=1)
            list_ids, starts = np.unique(shard["list"].to_numpy(), return_index=True)
            for list_id, start, end in zip(list_ids, starts, [*starts[1:], len(shard)]):
                query_indices = np.flatnonzero(probe_mask[:, list_id])
                for offset in range(start, end, _STRIP_ROWS):
                    scanner.scan(
                        queries,
                        query_indices,
                        vectors,
                        slice(offset, min(offset + _STRIP_ROWS, end)),
                        top_k,
                    )
        return pa.table(top_k.found(query_block["id"].to_numpy()))

    shard_queries = routed.select(
        "id", "vector", "lists", F.explode("shards").alias("shard")
    )
    num_blocks = F.ceil(F.count("*") / options.block_rows).alias("blocks")
    blocks_per_shard = broadcast_if_small(
        shard_queries.groupBy("shard").agg(num_blocks)
    )
    query_blocks = lookup_join(
        shard_queries, blocks_per_shard, "shard", "inner"
    ).select(
        "shard",
        hash_bucket(F.col("blocks"), "id").alias("block"),
        "id",
        "vector",
        "lists",
    )
    replicated_shards = lookup_join(
        index.rows, blocks_per_shard, "shard", "inner"
    ).selectExpr(
        "shard", "explode(sequence(0L, blocks - 1)) AS block", "id", "vector", "list"
    )
    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        replicated_shards.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(scan_shard, _CANDIDATES_SCHEMA)
