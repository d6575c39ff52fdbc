"""Test that the bucketed shuffle preserves all rows and co-locates rows with the same key."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillbook.llm import buckets
from tillbook.llm.buckets import BucketedRows, find_run_offsets
from tillbook.session import temporary_settings


@pytest.mark.parametrize("parcels_per_batch", [1, 7, 10_000])
def test_rows_with_same_key_are_in_one_batch(spark, monkeypatch, parcels_per_batch):
    def group_names_by_key(batches):
        for batch in batches:
            offsets = find_run_offsets(batch["key"].to_numpy())
            names = pa.ListArray.from_arrays(offsets.astype(np.int32), batch["name"])
            yield pa.RecordBatch.from_pydict(
                {"key": batch["key"].take(offsets[:-1]), "names": names}
            )

    monkeypatch.setattr(buckets, "ROWS_PER_STEP", 100)
    df = spark.range(0, 900, 1, 2).select(
        (F.col("id") % 300 - 150).alias("key"), F.expr("string(id) AS name")
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(parcels_per_batch)}
    ):
        bucketed = BucketedRows(
            df,
            iter,
            "key long, name string",
            lambda batch: batch["key"].to_numpy(),
            900,
        )
        groups = bucketed.map_by_key(
            group_names_by_key, "key long, names array<string>"
        ).collect()
    actual = sorted((row.key, sorted(map(int, row.names))) for row in groups)
    assert actual == [(i - 150, [i, i + 300, i + 600]) for i in range(300)]


def test_packing_reduces_shuffled_rows_and_bucket_count_scales_with_row_count(spark):
    def count_packed_rows(estimated_rows):
        df = spark.range(0, 50_000, 1, 1)
        return BucketedRows(
            df, iter, "id long", lambda batch: batch["id"].to_numpy(), estimated_rows
        ).packed.count()

    assert count_packed_rows(50_000) < 500
    assert count_packed_rows(1000 * buckets.ROWS_PER_BUCKET) == 1000
