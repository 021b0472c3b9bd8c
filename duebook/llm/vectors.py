"""Embedding validation and numerical helpers shared by the vector operators."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.frames import hash_bucket, settled

# Above this fraction of a block's pairs, one matrix product is cheaper than gathering rows.
_DENSITY_THRESHOLD = 1 / 32
_MAX_BLOCK_VALUES = 1 << 19


@dataclass(frozen=True)
class Vectors:
    """``count`` checkpointed ``rows``: a unique ``id`` and a ``vector`` of length ``dimension``."""

    rows: DataFrame
    count: int
    dimension: int

    def sample(self, max_rows: int, seed: int) -> pa.Table:
        """Sample up to ``max_rows`` rows, in a random order determined by the ids and the seed."""
        # Pre-filter with slight oversampling so that each task does not return ``max_rows`` rows.
        sampled = self.rows.filter(
            hash_bucket(F.lit(max(self.count, 1)), F.lit(seed), "id") < max_rows + 64
        )
        return (
            sampled.orderBy(F.xxhash64("id", F.lit(seed)), "id")
            .limit(max_rows)
            .toArrow()
        )


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> Vectors:
    """Filter rows of vec_id and embedding to valid vectors of the same dimension.

    Drops rows with a null id, and vectors that are null, zero or contain a null or non-finite
    component. The remaining rows are deduplicated by id, keeping the vector that sorts first. That
    row is also dropped if its length is not ``dimension``, which defaults to the most common length.
    """
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    deduplicated = settled(
        embeddings.selectExpr("CAST(vec_id AS long) AS id", "embedding AS vector")
        .filter(
            F.col("id").isNotNull() & ~F.exists("vector", lambda value: value.isNull())
        )
        # NaN sorts above infinity.
        .filter((min_value > float("-inf")) & (max_value < float("inf")))
        .filter((min_value != 0) | (max_value != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    lengths = deduplicated.groupBy(F.size("vector").alias("length")).count()
    if dimension is not None:
        lengths = lengths.filter(F.col("length") == dimension)
    dimension, count = lengths.orderBy(F.desc("count"), "length").first() or (
        dimension or 0,
        0,
    )
    return Vectors(deduplicated.filter(F.size("vector") == dimension), count, dimension)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length as float32, which suffices for candidate search."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def row_blocks(num_rows: int, width: int) -> list[slice]:
    """Return row slices that split a matrix of ``width`` columns into blocks of a few megabytes."""
    block_size = max(1, _MAX_BLOCK_VALUES // max(width, 1))
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]


def deterministic_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute each left[rows[i]] @ right[columns[i]]. Equal vectors give bit-identical results."""
    products = np.empty(len(rows), left.dtype)
    for block in row_blocks(len(rows), left.shape[1]):
        products[block] = (left[rows[block]] * right[columns[block]]).sum(axis=1)
    return products


def fast_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Like ``deterministic_dot_products`` up to rounding, but use a matrix product when faster."""
    if len(rows) > _DENSITY_THRESHOLD * len(left) * len(right):
        return (left @ right.T).take(rows * len(right) + columns)
    return deterministic_dot_products(left, right, rows, columns)
