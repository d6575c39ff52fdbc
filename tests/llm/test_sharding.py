"""Test that the Feistel shuffle is a permutation, balances shards and is independent of input partitioning."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tillbook.llm.sharding import assign_shards, permute, write_shards


def collect_permutation(spark, count, seed):
    return (
        spark.range(count)
        .select(permute(F.col("id"), count, seed))
        .toArrow()[0]
        .to_numpy()
    )


@pytest.mark.parametrize("count", [1, 2, 3, 5, 10, 16, 17, 26, 10_001])
def test_permutation_contains_each_index_once(spark, count):
    assert sorted(collect_permutation(spark, count, seed=count)) == list(range(count))


def test_different_seeds_produce_uncorrelated_permutations(spark):
    permutations = [
        np.arange(5000),
        collect_permutation(spark, 5000, 0),
        collect_permutation(spark, 5000, 1),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.06
    assert abs(np.corrcoef(permutations[1][:-1], permutations[1][1:])[0, 1]) < 0.06


def test_shard_assignment_is_independent_of_partitioning_with_null_and_skewed_ids(
    spark, request
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
        *map(str, range(300)),
    ]
    ids = [None] * len(EDGE_CASE_TEXTS) * 2 + [7] * 101 + list(range(-100, 100))
    docs_df = with_conflicting_columns(documents(spark, texts, ids))

    def collect_assignments(df):
        sharded_df = assign_shards(df, 5, seed=3)
        return sorted(
            sharded_df.select(
                "shard", "slot", "row_number", "doc_id", "text", "tie"
            ).collect()
        )

    baseline = collect_assignments(docs_df)
    request.getfixturevalue("small_slices")
    assert collect_assignments(docs_df.repartition(7, "text")) == baseline
    assert sorted(row.slot * 5 + row.shard for row in baseline) == list(
        range(len(texts))
    )
    assert Counter((row.doc_id, row.text) for row in baseline) == Counter(
        zip(ids, texts)
    )
    assert {row.tie for row in baseline} == {"extra"}
    ordered_ids = [
        row.doc_id for row in sorted(baseline, key=lambda row: row.row_number)
    ]
    assert ordered_ids == sorted(
        ids, key=lambda doc_id: -1000 if doc_id is None else doc_id
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, map(str, range(100))), 4),
        str(tmp_path / "shards"),
    )
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(25))
