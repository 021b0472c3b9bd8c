"""Tokenising documents and splitting them into pieces that fit a training sequence.

Token ids are serialised as little-endian unsigned 32-bit integers (``TOKEN_TYPE``).
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duebook.llm.batches import (
    as_strings,
    limit_arrow_batch_size,
    lengths_to_offsets,
    slice_batches,
)

TOKEN_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

# Number of words to deduplicate and encode together. Each buffered word takes about ten bytes.
_WORDS_PER_GROUP = 6_000_000
_WORDS_PER_CALL = 256
# A sentinel that rarely occurs in text. Its token marks the end of each word's ids.
_SEPARATOR = "\x01"
# Covers all ASCII whitespace, next to uppercase letters, digits, combining marks and punctuation.
_PROBE_TEXT = " It's  a\tsmall-ish TEST,\r\n12 3\x0b\N{COMBINING ACUTE ACCENT}e (of\x0cword) ends .\n\n "
# Common trailing punctuation, and the letters after which it may be split off as a separate word.
_PUNCTUATION = ".,;:!?"
_LETTERS = string.ascii_letters + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)


@dataclass(frozen=True)
class EncodedBatch:
    """The concatenated token ids of a batch of documents. Document i starts at ``offsets[i]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class _WordBatch:
    """The concatenated, dictionary-encoded words of a batch of documents."""

    doc_ids: pa.Array
    words: pa.DictionaryArray
    offsets: np.ndarray


class Encoder:
    """Encodes text to the same ids as the wrapped tokenizer, without adding special tokens.

    A tokenizer that drops whitespace encodes each word independently. Most words in a corpus are
    duplicates, so in that case each distinct word is encoded once per large group of documents.
    If it also ignores case and splits off punctuation, "The", "the" and "the," count as one word.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider, text_ids, *word_ids = self._ids(
            [_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self.drops_white_space = text_ids == [
            token for ids in word_ids for token in ids
        ]
        self.merges_variants = _normalizes_word_variants(self._tokenizer)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode batches of doc_id and text, preserving order."""
        if self.drops_white_space:
            for group in _group_word_batches(map(_split_words, batches)):
                yield from self._encode_group(group)
        else:
            for batch in batches:
                ids, lengths = self._encode_each(as_strings(batch["text"]))
                yield EncodedBatch(batch["doc_id"], ids, lengths_to_offsets(lengths))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        ids = [np.array(text_ids, TOKEN_TYPE) for text_ids in self._ids(texts)]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, but encode one joined text if the separator is unambiguous."""
        if len(self._divider) == 1:
            word_list = pa.ListArray.from_arrays([0, len(words)], words)
            (text,) = as_strings(
                pc.binary_join(word_list, pa.scalar(f" {_SEPARATOR} ", words.type))
            )
            ids, _ = self._encode_each([f"{text} {_SEPARATOR}"])
            word_ends = np.flatnonzero(ids == self._divider[0])
            if len(word_ends) == len(words):
                return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        return self._encode_each(as_strings(words))

    def _word_table(self, words: pa.Array) -> pa.LargeListArray:
        """Build a lookup table of each word's token ids."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, lengths = zip(
            *(self._encode_words(words.slice(i, _WORDS_PER_CALL)) for i in starts)
        )
        offsets = lengths_to_offsets(np.concatenate(lengths))
        return pa.LargeListArray.from_arrays(offsets, np.concatenate(ids))

    def _variant_table(self, words: pa.Array) -> pa.LargeListArray:
        """Like ``_word_table``, but encode case and trailing-punctuation variants only once."""
        spaced = pc.replace_substring_regex(
            words, f"([{_LETTERS}])([{_PUNCTUATION}])$", r"\1 \2"
        )
        split = pc.split_pattern(spaced, " ")
        parts = split.values
        # Next to an accent or inside a special token, the case of a letter can change the ids.
        normalized = pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts)
        dict_encoded = normalized.dictionary_encode()
        part_ids = self._word_table(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            part_ids.offsets.take(split.offsets), part_ids.values
        )

    def _encode_group(self, group: list[_WordBatch]) -> Iterator[EncodedBatch]:
        vocab = pa.concat_arrays(
            [batch.words.dictionary for batch in group]
        ).dictionary_encode()
        build_table = self._variant_table if self.merges_variants else self._word_table
        table = build_table(vocab.dictionary)
        vocab_offsets = lengths_to_offsets(
            [len(batch.words.dictionary) for batch in group]
        )
        for batch, vocab_offset in zip(group, vocab_offsets):
            word_ids = table.take(
                vocab.indices[vocab_offset:].take(batch.words.indices)
            )
            offsets = word_ids.offsets.to_numpy()[batch.offsets]
            yield EncodedBatch(batch.doc_ids, word_ids.values.to_numpy(), offsets)


def _normalizes_word_variants(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer always lowercases words and splits off trailing punctuation."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if normalizer is None or pre_tokenizer is None:
        return False
    if any(token.isalpha() or set(token) & set(_PUNCTUATION) for token in added_tokens):
        return False

    def pre_tokenize(words: Iterable[str]) -> list[str]:
        text = normalizer.normalize_str(" ".join(words))
        return [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]

    variants = [(2 * letter, punct) for letter in _LETTERS for punct in _PUNCTUATION]
    normalized = (f"{word.lower()} {punct}" for word, punct in variants)
    return pre_tokenize(map("".join, variants)) == pre_tokenize(normalized)


def _split_words(batch: pa.RecordBatch) -> _WordBatch:
    words = pc.ascii_split_whitespace(batch["text"].fill_null(""))
    # Copy the ids, because a view would keep the whole batch in memory, including its texts.
    doc_ids = batch["doc_id"].take(np.arange(len(batch)))
    return _WordBatch(
        doc_ids, words.values.dictionary_encode(), words.offsets.to_numpy()
    )


def _group_word_batches(batches: Iterable[_WordBatch]) -> Iterator[list[_WordBatch]]:
    group, word_count = [], 0
    for batch in batches:
        group.append(batch)
        word_count += len(batch.words)
        if word_count >= _WORDS_PER_GROUP:
            yield group
            group, word_count = [], 0
    if group:
        yield group


def _split_into_pieces(
    encoded: EncodedBatch, capacity: int, end_token: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(encoded.offsets) + 1
    ids = np.insert(encoded.ids, encoded.offsets[1:], end_token).astype(
        TOKEN_TYPE, copy=False
    )
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    )
    lengths = np.minimum(doc_lengths[doc_index] - piece_index * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * TOKEN_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(piece_index), buffers)
    return pa.record_batch(
        {
            "doc_id": encoded.doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": lengths,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_token: int = 0
) -> DataFrame:
    """Tokenise ``text``, append ``end_token`` and split into pieces of up to ``capacity`` tokens.

    The output schema is ``PIECES_SCHEMA``; ``start`` is the piece's token offset in its document.
    Only documents that exceed ``capacity`` are split, and only their last piece may be short. The
    tokenizer file is read on the driver and broadcast to the executors.

    A null or blank text yields only the end token. Rows with a null or duplicate ``doc_id`` are
    processed like any other. Other columns are dropped.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in Encoder(tokenizer_broadcast.value).encode(
            slice_batches(batches)
        ):
            yield _split_into_pieces(encoded, capacity, end_token)
        # The worker outlives the task, and Arrow would otherwise retain the word tables' memory.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )
