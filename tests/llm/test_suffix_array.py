import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.corpus import make_corpus_with_duplicates


def assert_matches_naive_sort(data: bytes):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    text = np.frombuffer(data, np.uint8)
    suffixes = suffix_array(text)
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[left:], data[right:]]))
        for left, right in zip(expected, expected[1:])
    ]
    assert (
        permuted_lcp_array(text, suffixes)[suffixes].tolist()
        == [0] * bool(data) + expected_lcp
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abaab" * 9]), max_size=40
    ).map(b"".join)
)
def test_matches_naive_sort_on_repetitive_text(data):
    assert_matches_naive_sort(data)


@pytest.mark.parametrize(
    "data", [b"", b"x", b"\0" * 700, b"mississippi", bytes(range(256)) * 3]
)
def test_edge_cases(data):
    assert_matches_naive_sort(data)


def test_large_alphabet_in_recursive_step():
    assert_matches_naive_sort(
        " ".join(text for _, text in make_corpus_with_duplicates(1, 12, 3)).encode()
    )
