"""Vectorised word splitting and shingling for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from duebook.llm.batches import as_bytes, lengths_to_offsets, splitmix64_mix

# Words up to this many bytes are hashed in bulk, eight bytes at a time; longer ones individually.
_MAX_COMMON_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are ASCII letters or part of a non-ASCII character."""
    return ((codes | 0x20) - ord("a") < 26) | (codes >= 0x80)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


class Words:
    """The words in a batch of texts, split on ASCII whitespace. A null text has no words.

    ``starts`` and ``ends`` are word boundaries in ``codes``, the texts' concatenated bytes. The
    words of text i are those from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        contents = as_bytes(texts)
        # Pad with spaces so that an eight-byte read from anywhere in a word stays in bounds.
        self._joined = b" ".join([b"", *contents, b" " * 8])
        self.codes = np.frombuffer(self._joined, np.uint8)
        is_whitespace = (self.codes == 0x20) | (self.codes - 0x09 < 5)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets(
            [len(content) + 1 for content in contents]
        )
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each ASCII-lowercased word."""
        lowercased = self._joined.lower()
        uint64_view = np.ndarray(len(lowercased) - 7, "<u8", lowercased, strides=(1,))
        hashes = self.lengths.view(np.uint64) * 0x9E3779B97F4A7C15
        for offset in range(0, _MAX_COMMON_WORD_BYTES, 8):
            word_indices = (
                np.flatnonzero(self.lengths > offset) if offset else slice(None)
            )
            mask = _LOW_BYTE_MASKS.take(
                self.lengths[word_indices] - offset, mode="clip"
            )
            chunk = uint64_view[self.starts[word_indices] + offset] & mask
            hashes[word_indices] = splitmix64_mix(hashes[word_indices] ^ chunk)
        for i in np.flatnonzero(self.lengths > _MAX_COMMON_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                lowercased[self.starts[i] : self.ends[i]]
            )
        return hashes

    def repeats(self) -> np.ndarray:
        """Return a mask of the words that equal the previous word in the same text."""
        is_repeat = np.zeros(len(self.starts) + 1, bool)
        is_repeat[1:-1] = self.hashes[1:] == self.hashes[:-1]
        is_repeat[self.offsets] = False
        return is_repeat[:-1]

    def sum_words(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of each text selected by a mask over ``codes``."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self._text_starts))

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted distinct 64-bit hashes of each text's ``width``-word shingles.

        A text with fewer words yields a single shingle; a text with no words yields none.
        """
        # Zero padding stops shingles from spanning texts and completes a short text's shingle.
        padding = np.arange(len(self.counts)) * width
        padded = np.zeros(len(self.starts) + (len(self.counts) + 1) * width, np.uint64)
        padded[np.arange(len(self.starts)) + np.repeat(padding, self.counts)] = (
            self.hashes
        )
        shingles = padded[:-width].copy()
        for offset in range(1, width):
            shingles *= 0xD6E8FEB86659FD93
            shingles += padded[offset : offset - width]
        starts = self.offsets[:-1] + padding
        ends = starts + np.maximum(self.counts - width + 1, self.counts > 0)
        return [
            distinct_sorted(shingles[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ]
