"""Test byte-level BPE against tiktoken and with round trips."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import settings

from tests.llm.corpus import documents
from tillbook.llm import columns
from tillbook.llm.vocabulary import Vocabulary

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_slices_respect_byte_limit_without_splitting_long_texts(monkeypatch):
    monkeypatch.setattr(columns, "SLICE_BYTES", 50)
    texts = pa.array(["short"] * 30 + ["long" * 100] + ["short"] * 30)
    chunks = [texts[row_slice] for row_slice in columns.iter_bounded_slices(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert all(chunk.nbytes < 100 or len(chunk) == 1 for chunk in chunks)
