"""Fixtures for the corpus tests."""

import base64
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from tillbook.llm.vocabulary import SPLIT_PATTERN, resolve_tokenizer_file


@pytest.fixture(scope="session")
def library_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(sample_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
