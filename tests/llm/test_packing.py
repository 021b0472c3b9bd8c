"""Tests for tokenization and sequence packing: exact round trips and packing plan bounds."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm import jobs
from duebook.llm.pack_plan import (
    PieceInventory,
    best_fit_decreasing,
    plan_packing,
    sequence_count,
)
from duebook.llm.packing import pack, sequences
from duebook.llm.tokens import TOKEN_TYPE, Encoder, tokenize_documents
from tests import support
from tests.llm.support import (
    MULTI_TASK_SETTINGS,
    create_documents_df,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=12)


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            piece = np.array(token_ids[start : start + capacity], TOKEN_TYPE)
            yield doc_id, start // capacity, start, len(piece), piece.tobytes()


def assert_gapless_and_full(rows, capacity):
    by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        by_sequence[row.sequence_id].append(row)
    for pieces in by_sequence.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= capacity
    assert len(by_sequence) <= sum(row.length for row in rows) / capacity + 2
    return by_sequence


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_tokenizer_ids(name, by_word):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json").read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.drops_white_space == by_word
    fragments = (
        st.sampled_from([*" \n\t'\x01\x1c\x85\xa0\u0301ΣİsE7", "<|endoftext|>"])
        | st.text()
    )

    @settings(deadline=None)
    @given(st.lists(st.none() | st.lists(fragments).map("".join), min_size=1))
    def assert_ids_match(texts):
        columns = {"doc_id": range(len(texts) + 1), "text": ["left out", *texts]}
        (encoded,) = encoder.encode([pa.record_batch(columns)[1:]])
        actual = [
            token_ids.tolist()
            for token_ids in np.split(encoded.ids, encoded.offsets[1:-1])
        ]
        assert actual == [
            tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts
        ]

    assert_ids_match()


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_packs_every_piece_and_is_no_worse_than_best_fit_decreasing(counts):
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=30)
        if gap < 30:
            gaps.remove(gap)
        gaps.append(gap - length)
    assert sequence_count(best_fit_decreasing(counts, 30)) == len(gaps)

    patterns = plan_packing(counts, 30)
    packed = [
        list(pattern.pieces.elements())
        for pattern in patterns
        for _ in range(pattern.sequences)
    ]
    assert Counter(length for lengths in packed for length in lengths) == counts
    assert all(sum(lengths) <= 30 for lengths in packed) and len(packed) <= len(gaps)


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(1, 30))
def test_inventory_finds_exact_complement_when_one_exists(counts, gap):
    inventory = PieceInventory(counts, 30)
    for length in list(counts)[::3]:
        inventory.take(length, counts.pop(length))
    candidates = [
        lengths
        for num_pieces in (1, 2, 3)
        for lengths in product(counts, repeat=num_pieces)
    ]
    exact_fits = [
        lengths
        for lengths in candidates
        if sum(lengths) == gap and Counter(lengths) <= Counter(counts)
    ]
    assert inventory.complement(gap, Counter()) in (exact_fits or [()])


def test_exact_complements_outperform_best_fit_at_scale():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert sequence_count(best_fit_decreasing(counts, 100)) == 11 * 10**9
    assert sequence_count(plan_packing(counts, 100)) == 9 * 10**9


def test_edge_case_documents_round_trip_through_packing(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_prose(rng, rng.randint(1, 9))) for n in range(200)
    ] + edge_case_documents()
    rows += [(n, "the same few words") for n in range(200, 300)] + [(300, "a " * 127)]
    with support.settings(spark, MULTI_TASK_SETTINGS):
        pieces_df = tokenize_documents(
            create_documents_df(spark, rows),
            jobs.default_tokenizer_file(),
            capacity=128,
        )
        packed_df = pack(with_conflicting_columns(pieces_df), capacity=128)
        piece_rows = packed_df.collect()
        sequence_rows = sequences(packed_df).collect()
    assert Counter(tuple(row[:5]) for row in piece_rows) == Counter(
        reference_pieces(rows, 128)
    )
    by_sequence = assert_gapless_and_full(piece_rows, 128)
    assert {row.sequence_id: (row.token_ids, row.doc_ids) for row in sequence_rows} == {
        sequence_id: (
            b"".join(piece.token_ids for piece in pieces),
            [piece.doc_id for piece in pieces],
        )
        for sequence_id, pieces in by_sequence.items()
    }


def test_packed_corpus_matches_reference_checksums(spark, small_sample_dir):
    docs = jobs.read_corpus_table(spark, small_sample_dir, "documents").collect()
    actual = jobs.packed_pieces(spark, small_sample_dir).collect()
    expected = [
        (*piece, crc32(token_bytes))
        for *piece, token_bytes in reference_pieces(docs, 2048)
    ]
    assert sorted(tuple(row[:5]) for row in actual) == sorted(expected)
    assert_gapless_and_full(actual, 2048)


def test_pieces_with_invalid_length_are_not_assigned_to_a_sequence(spark):
    packed_df = pack(
        create_df(spark, [(None,), (0,), (4,), (5,)], "length long"), capacity=4
    )
    assert collect_rows(packed_df) == [
        (None, None, None),
        (0, None, None),
        (4, 0, 0),
        (5, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize_documents(
                create_documents_df(spark, []), jobs.default_tokenizer_file()
            )
        ).collect()
        == []
    )


def test_word_is_encoded_once_regardless_of_case_and_trailing_punctuation(monkeypatch):
    tokenizer_json = Path(jobs.default_tokenizer_file()).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    recorded_texts, encode_ids = [], encoder._ids
    monkeypatch.setattr(
        encoder, "_ids", lambda texts: recorded_texts.extend(texts) or encode_ids(texts)
    )
    # Synthetic inputs where case or punctuation does change the token IDs.
    edge_cases = (
        "J̌. <|ENDOFTEXT|> <|endoftext|>. IT'S, a.. a'. İ. ΑΣ. café! É? 1. , ß:"
    )
    text = f"ledger Ledger LEDGER ledger, Ledger. {edge_cases}"
    (encoded,) = encoder.encode([pa.record_batch({"doc_id": [1], "text": [text]})])
    assert encoded.ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert "".join(recorded_texts).lower().count("ledger") == 1
