"""Bloom filter cascades for exact membership tests over a known universe, in a few bits per key.

The method is from Larisch et al., "CRLite" (2017). The first level holds the member keys. Each
further level holds the false positives of the previous one, alternating between non-members and
members until none remain. A key is a member if it passes an odd number of levels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import as_bytes, lengths_to_offsets, splitmix64_mix
from duebook.llm.frames import aggregate_arrays
from duebook.sources.workspace import materialize

# With fewer bits per key than this, the levels would hardly shrink.
_MIN_BITS_PER_KEY = 2


@dataclass(frozen=True)
class _BloomLayout:
    """Hash layout of one level, mapping each key to ``probes`` positions among ``size`` bits."""

    depth: int
    size: int
    probes: int

    def places(self, digests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the byte indices and bit masks of all keys, once per probe."""
        for probe in range(self.probes):
            salted = splitmix64_mix(digests[:, 0] + (self.depth << 32 | probe))
            bit_idx = splitmix64_mix(salted ^ digests[:, 1]) % self.size
            yield bit_idx >> 3, (1 << (bit_idx & 7)).astype(np.uint8)


def _hash_keys(keys: pa.Array) -> np.ndarray:
    digest_bytes = b"".join(map(xxhash.xxh3_128_digest, as_bytes(keys)))
    return np.frombuffer(digest_bytes, np.uint64).reshape(-1, 2)


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade, stored as a layout and a broadcast bit array per level."""

    levels: tuple[tuple[_BloomLayout, Broadcast], ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean membership mask. The result is exact for keys in the universe."""
        digests = _hash_keys(keys)
        is_member, active_idx = np.zeros(len(keys), bool), np.arange(len(keys))
        for layout, bits in self.levels:
            probes = [
                bits.value[byte_idx] & mask
                for byte_idx, mask in layout.places(digests[active_idx])
            ]
            active_idx = active_idx[np.all(probes, axis=0)]
            is_member[active_idx] ^= True
        return is_member

    def members(self, keys: Column) -> Column:
        """Filter an array column to its member keys, preserving order."""

        def filter_members(arrays: pa.Array) -> pa.Array:
            flat_keys = arrays.flatten()
            encoded = flat_keys.dictionary_encode()
            is_member = self.contains(encoded.dictionary)[encoded.indices.to_numpy()]
            input_offsets = lengths_to_offsets(
                arrays.value_lengths().fill_null(0).to_numpy()
            )
            output_offsets = lengths_to_offsets(is_member)[input_offsets].astype(
                np.int32
            )
            return pa.ListArray.from_arrays(output_offsets, flat_keys.filter(is_member))

        return F.arrow_udf(filter_members, "array<string>")(keys)


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    *,
    bits_per_key: int = 16,
    max_bytes: int = 256 << 20,
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

    ``members`` has one column of keys, and ``universe`` one column of arrays of non-null keys; both
    may contain duplicates. The universe is scanned once, and only its keys that pass the first
    level are shuffled. The total size never exceeds ``max_bytes``: a large key set gets fewer bits
    per key, and therefore more levels. Raises ``ValueError`` if even two bits per key do not fit.
    """
    members = materialize(members.toDF("key").dropna().distinct())
    included = members
    excluded = universe.toDF("keys")
    levels, remaining_bytes = [], max_bytes
    while n_keys := included.count():
        n_bytes = min(math.ceil(n_keys * bits_per_key / 8), remaining_bytes // 2)
        if 8 * n_bytes < _MIN_BITS_PER_KEY * n_keys:
            raise ValueError(f"the cascade does not fit into {max_bytes} bytes")
        level = _build_level(
            included,
            _BloomLayout(
                len(levels), 8 * n_bytes, round(8 * n_bytes / n_keys * math.log(2))
            ),
        )
        positives = excluded.select(
            F.explode(BloomCascade((level,)).members(F.col("keys"))).alias("key")
        )
        false_positives = (
            positives if levels else _get_unlisted_keys(positives, members)
        )
        included, excluded = materialize(false_positives), included.select(
            F.array("key").alias("keys")
        )
        levels.append(level)
        remaining_bytes -= n_bytes
    return BloomCascade(tuple(levels))


def _get_unlisted_keys(keys: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``members``. Each task shuffles even a hot key only once."""
    flagged = keys.withColumn("listed", F.lit(False)).union(
        members.withColumn("listed", F.lit(True))
    )
    return (
        flagged.groupBy("key")
        .agg(F.max("listed").alias("any"))
        .filter("NOT any")
        .select("key")
    )


def _build_level(
    keys: DataFrame, layout: _BloomLayout
) -> tuple[_BloomLayout, Broadcast]:
    def build_partition_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> dict[str, np.ndarray]:
        bits = np.zeros(layout.size // 8, np.uint8)
        for batch in batches:
            for byte_idx, mask in layout.places(_hash_keys(batch["key"])):
                np.bitwise_or.at(bits, byte_idx, mask)
        return {"bits": bits} if bits.any() else {}

    bits = aggregate_arrays(keys, build_partition_bits, np.bitwise_or, np.uint8)["bits"]
    return layout, keys.sparkSession.sparkContext.broadcast(bits)
