"""Shingle sets, Jaccard similarity and prefix filtering for set-similarity joins."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import as_lists, slice_batches, make_text_udf
from duebook.llm.forest import connected_component_ids
from duebook.llm.frames import aggregate_arrays
from duebook.llm.words import Words, distinct_sorted

# Prefixes are long enough that matching sets share two tokens, plus one per fixed number of
# shingles. Pairs that share a few phrases by chance are then pruned without a full comparison.
_MIN_SHARED_TOKENS = 2
_SHINGLES_PER_EXTRA_TOKEN = 32
# A token stores its shingle's frequency rank in this many high bits, then the top bits of its hash.
_RANK_BITS = 16
_MAX_INCIDENCE_CELLS = 1 << 22

Amount = np.ndarray | Column


@dataclass(frozen=True)
class Similarity:
    """Sets of ``width``-word shingles match if their Jaccard similarity is at least ``threshold``.

    The threshold must be above 0.5. All comparisons against it use integer arithmetic.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0.5 and up to 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(self, overlap: Amount, size: Amount, other_size: Amount) -> Amount:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        numerator, denominator = self._ratio
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def smallest_partner(self, size: Column) -> Column:
        numerator, denominator = self._ratio
        return F.call_function(
            "div", size * numerator + (denominator - 1), F.lit(denominator)
        )

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        max_unmatched = sizes * (denominator - numerator) // denominator
        return np.minimum(
            sizes,
            max_unmatched + _MIN_SHARED_TOKENS + sizes // _SHINGLES_PER_EXTRA_TOKEN,
        )


def min_prefix_overlap(smaller_size: Column) -> Column:
    """Return the minimum number of prefix tokens shared by two distinct matching sets."""
    return _MIN_SHARED_TOKENS + F.floor(smaller_size / _SHINGLES_PER_EXTRA_TOKEN)


def compute_frequency_ranks(
    docs: DataFrame, width: int, num_counters: int
) -> np.ndarray:
    """Count the shingles of all documents in ``num_counters`` hash buckets and rank the counts.

    Hash collisions make the ranks approximate. That is sufficient: the join is exact under any
    consistent ordering, and frequency order only serves to keep common passages out of prefixes.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        counts = np.zeros(num_counters, np.int32)
        for batch in slice_batches(batches):
            shingles = np.concatenate(Words(batch["text"]).shingle_sets(width))
            np.add.at(counts, _counter_index(shingles, num_counters), np.int32(1))
        return {"counts": counts} if counts.any() else {}

    counts = aggregate_arrays(docs.select("text"), count_shingles).get(
        "counts", np.zeros(1, np.int64)
    )
    distinct_counts = distinct_sorted(counts)
    ranks = np.searchsorted(distinct_counts, counts)
    ranks >>= max(0, len(distinct_counts).bit_length() - _RANK_BITS)
    return ranks.astype(np.uint16)


def _counter_index(shingles: np.ndarray, num_counters: int) -> np.ndarray:
    return ((shingles & 0xFFFFFFFF) * num_counters >> 32).view(np.int64)


def build_shingle_profiles(
    docs: DataFrame, similarity: Similarity, ranks: np.ndarray
) -> DataFrame:
    """Compute the shingle set's ``size``, 128-bit ``fingerprint`` and ``prefix`` per (id, text) row.

    The prefix contains the sorted tokens of the set's rarest shingles.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_table = broadcast_ranks.value
        for batch in slice_batches(batches):
            shingle_sets = Words(batch["text"]).shingle_sets(similarity.width)
            shingles, sizes = np.concatenate(shingle_sets), np.array(
                [len(hashes) for hashes in shingle_sets]
            )
            rank_bits = rank_table[_counter_index(shingles, len(rank_table))].astype(
                np.uint64
            ) << (64 - _RANK_BITS)
            tokens = np.split(rank_bits | (shingles >> _RANK_BITS), np.cumsum(sizes))
            prefixes = [
                np.sort(doc_tokens)[:length].view(np.int64)
                for doc_tokens, length in zip(tokens, similarity.prefix_lengths(sizes))
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "prefix": as_lists(prefixes),
                }
            )

    return docs.mapInArrow(
        profile, "id long, size long, fingerprint binary, prefix array<long>"
    )


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the hashes of the distinct shingles in the full text."""

    def shingles(texts: pa.Array) -> pa.Array:
        return as_lists(
            [hashes.view(np.int64) for hashes in Words(texts).shingle_sets(width)]
        )

    return make_text_udf(shingles, "array<long>")(text)


def compute_overlap_matrix(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of exact overlaps between different sets concatenated in ``shingles``.

    Overlaps are dot products of the sets' incidence vectors over shingles that occur more than once.
    """
    order = np.argsort(shingles)
    equals_previous = np.zeros(len(shingles) + 1, bool)
    equals_previous[1:-1] = np.diff(shingles[order]) == 0
    is_repeated = equals_previous[:-1] | equals_previous[1:]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_repeated]]
    columns = np.cumsum(~equals_previous[:-1][is_repeated]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_size = max(1, _MAX_INCIDENCE_CELLS // len(sizes))
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def find_verified_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Map each ``id`` in (id, shingles) rows to its component's ``lowest`` id, omitting roots."""
    ids = tile["id"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    overlaps = compute_overlap_matrix(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes
    )
    adjacency = np.triu(
        similarity.links(overlaps, sizes[:, None], sizes) & (overlaps > 0), 1
    )
    component_ids = connected_component_ids(ids, *np.nonzero(adjacency))
    return pa.table(
        {"id": ids[component_ids < ids], "lowest": component_ids[component_ids < ids]}
    )
