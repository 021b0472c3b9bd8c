"""Scan nearest-neighbour candidates in blocks of dimensions, pruning distant ones early.

The test is from Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with
Reliable and Efficient Distance Comparison Operations" (2023). After a random rotation, the first d
of D dimensions account for about d / D of a squared distance. A candidate is pruned when its
partial distance significantly exceeds that fraction of the distance threshold.
"""

from dataclasses import dataclass

import numpy as np

from duebook.llm.vectors import (
    normalize_vectors,
    fast_dot_products,
    deterministic_dot_products,
)

# Allows for rounding error in single-precision distances, so that ties are not pruned.
_ROUNDING_TOLERANCE = 1e-4
_NO_ID = np.iinfo(np.int64).max


class TopKCandidates:
    """The running top ``k`` candidates for each query; ties go to the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.full((n_queries, k), _NO_ID)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        affected_queries = np.flatnonzero(np.bincount(query_idx))
        query_idx = np.concatenate([np.repeat(affected_queries, k), query_idx])
        ids = np.concatenate([self.ids[affected_queries].ravel(), ids])
        scores = np.concatenate([self.scores[affected_queries].ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], affected_queries)[:, None] + np.arange(k)
        ]
        self.ids[affected_queries], self.scores[affected_queries] = (
            ids[top_idx],
            scores[top_idx],
        )

    def found(self, query_ids: np.ndarray) -> dict[str, np.ndarray]:
        """Return the current candidates as query_id, vec_id and score columns."""
        query_idx, ranks = np.nonzero(self.scores > -np.inf)
        return {
            "query_id": query_ids[query_idx],
            "vec_id": self.ids[query_idx, ranks],
            "score": self.scores[query_idx, ranks],
        }


@dataclass(frozen=True)
class RotatedVectors:
    """The original vectors, and their rotated unit vectors split into column blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]


@dataclass(frozen=True)
class DimensionScan:
    """A blockwise distance scan with early pruning.

    ``significance`` is in standard deviations: 3 prunes fewer than 1% of borderline candidates.
    """

    block_width: int = 16
    significance: float = 3.0

    def rotate(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray
    ) -> RotatedVectors:
        splits = range(self.block_width, len(rotation), self.block_width)
        blocks = [
            block.copy()
            for block in np.hsplit(normalize_vectors(vectors) @ rotation, splits)
        ]
        return RotatedVectors(ids, vectors, np.linalg.norm(vectors, axis=1), blocks)

    def largest_share(self, scanned_dims: int, total_dims: int) -> float:
        """Return an upper confidence bound on the squared distance fraction in ``scanned_dims``."""
        mean = scanned_dims / total_dims
        stddev = np.sqrt(2 * mean * (1 - mean) / (total_dims + 2))
        return min(1.0, mean + self.significance * stddev)

    def survivors(
        self,
        query_blocks: list[np.ndarray],
        candidate_blocks: list[np.ndarray],
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) indices not pruned by the squared distance ``thresholds``."""
        total_dims = sum(block.shape[1] for block in query_blocks)
        rows, columns = (axis.ravel() for axis in np.indices(thresholds.shape))
        thresholds, sq_dist, scanned_dims = thresholds.ravel(), np.float32(0), 0
        for query_block, candidate_block in zip(query_blocks, candidate_blocks):
            sq_dist = sq_dist - 2 * fast_dot_products(
                query_block, candidate_block, rows, columns
            )
            sq_dist += (
                np.square(query_block).sum(axis=1)[rows]
                + np.square(candidate_block).sum(axis=1)[columns]
            )
            scanned_dims += query_block.shape[1]
            bound = (
                thresholds * np.float32(self.largest_share(scanned_dims, total_dims))
                + _ROUNDING_TOLERANCE
            )
            active_idx = np.flatnonzero(sq_dist <= bound)
            rows, columns, thresholds, sq_dist = (
                x[active_idx] for x in (rows, columns, thresholds, sq_dist)
            )
        return rows, columns

    def scan(
        self,
        queries: RotatedVectors,
        query_idx: np.ndarray,
        candidates: RotatedVectors,
        candidate_slice: slice,
        top_k: TopKCandidates,
    ) -> None:
        """Update ``top_k`` for ``query_idx`` with the unpruned candidates in ``candidate_slice``.

        A dot product reaches a query's k-th best score s if the unit vectors' squared distance is
        at most 2 - 2s / (|query| |candidate|). Unpruned pairs are scored on the original vectors.
        """
        min_cosine = (
            top_k.scores[query_idx, -1:]
            / queries.norms[query_idx, None]
            / candidates.norms[candidate_slice]
        )
        rows, columns = self.survivors(
            [block[query_idx] for block in queries.blocks],
            [block[candidate_slice] for block in candidates.blocks],
            np.where(min_cosine > -1, 2 - 2 * np.minimum(min_cosine, 2), np.inf).astype(
                np.float32
            ),
        )
        rows = query_idx[rows]
        columns = columns + candidate_slice.start
        not_self_match = queries.ids[rows] != candidates.ids[columns]
        rows = rows[not_self_match]
        columns = columns[not_self_match]
        scores = deterministic_dot_products(
            queries.vectors, candidates.vectors, rows, columns
        )
        top_k.offer(rows, candidates.ids[columns], scores)
