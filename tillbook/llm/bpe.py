"""Byte-level BPE encoding and decoding of text columns, row by row and without a shuffle."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import sanitize_text, with_arrow_columns
from tillbook.llm.ragged import lengths_to_offsets, pack_lists
from tillbook.llm.vocabulary import Vocabulary


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids``, without special tokens, and ``ids_sha256``, their checksum as little-endian 32-bit integers.

    With ``round_trip``, also decode the ids into ``decoded`` in the same pass. Null or empty text produces no ids.
    Texts and pre-tokens are never truncated, and duplicate rows are encoded independently.
    """

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids, offsets = vocabulary.encode(texts)
        columns = {
            "token_ids": pack_lists(ids, offsets),
            "ids_sha256": _compute_checksums(ids, offsets),
        }
        return (
            columns | {"decoded": vocabulary.decode(ids, offsets)}
            if round_trip
            else columns
        )

    schema = "token_ids array<int>, ids_sha256 string" + (
        ", decoded binary" if round_trip else ""
    )
    return with_arrow_columns(docs, encode_batch, schema, sanitize_text(text))


def decode(
    rows: DataFrame, vocabulary: Vocabulary, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. A truncated id sequence may end mid-character.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """

    def decode_batch(id_lists: pa.Array) -> dict[str, pa.Array]:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return {
            "decoded": vocabulary.decode(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )
        }

    return with_arrow_columns(rows, decode_batch, "decoded binary", F.col(token_ids))


def _compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    packed = ids.astype("<u4")
    return pa.array(
        [
            hashlib.sha256(packed[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )
