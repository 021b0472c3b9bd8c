"""Tests for vectorized word splitting and shingling against pure Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.batches import iter_text_slices
from duebook.llm.forest import connected_component_ids
from duebook.llm.words import Words
from tests.llm.support import reference_components

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    "\x1c",
    "\xa0",
    "abcdefgh",
    "z" * 31,
    *" \t\n\x0b\x0c\r",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_overlaps_match_python_reference(texts, width):
    words = Words(pa.array(texts, pa.string()))
    token_lists = [(text or "").encode().lower().split() for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in token_lists]
    repeat_counts = [
        sum(a == b for a, b in zip(tokens, tokens[1:])) for tokens in token_lists
    ]
    assert words.sum_words(words.repeats()).tolist() == repeat_counts

    def count_overlaps(sets):
        return [[len(left & right) for right in sets] for left in sets]

    expected = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    assert count_overlaps(
        [set(shingles) for shingles in words.shingle_sets(width)]
    ) == count_overlaps(expected)


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["a", None, "b" * 2_000_000, "c", ""])
    assert list(iter_text_slices(texts)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


@settings(deadline=None)
@given(
    st.permutations(range(-6, 6)),
    st.lists(st.tuples(*[st.integers(0, 11)] * 2), max_size=14),
)
def test_component_id_is_minimum_member_id(ids, edges):
    expected = reference_components(ids, [(ids[src], ids[dst]) for src, dst in edges])
    src_indices, dst_indices = np.array(edges, int).reshape(-1, 2).T
    assert connected_component_ids(
        np.array(ids), src_indices, dst_indices
    ).tolist() == [expected[node_id] for node_id in ids]
