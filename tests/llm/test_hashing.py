"""Test hashing of string arrays."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tillbook.llm.hashing import hash_strings


def compute_hashes(strings):
    return hash_strings(pa.array(strings, pa.string())).tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.text(max_size=30), max_size=8))
def test_hash_is_independent_of_other_array_elements(strings):
    individual_hashes = [compute_hashes([string])[0] for string in strings]
    assert compute_hashes(strings) == individual_hashes
    assert (
        hash_strings(pa.array(["before", *strings, "after"])[1:-1]).tolist()
        == individual_hashes
    )


def test_hash_is_sensitive_to_content_order_and_length():
    strings = {"a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "x" * 100_000, "x" * 99_999 + "y"}
    strings |= {"\0" * length for length in range(40)}
    strings |= {
        "a" * i + "b" + "a" * (length - i)
        for length in range(40)
        for i in range(length + 1)
    }
    assert len(set(compute_hashes(list(strings)))) == len(strings)


def test_sample_word_hashes_are_distinct_with_unbiased_bits(sample_texts):
    words = sorted({word for text in sample_texts.values() for word in words_of(text)})
    hashes = hash_strings(pa.array(words))
    assert len(np.unique(hashes)) == len(words)
    bit_frequencies = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).mean(axis=0)
    assert np.abs(bit_frequencies - 0.5).max() < 2.5 / np.sqrt(len(words))
