"""Tests for the warehouse's surrogate keys and dimension attributes across loads."""

from datetime import datetime

import pytest

from tests.support import add_parquet_file, make_df, transaction, collect_sorted_tuples
from tillbook.operators import ranking
from tillbook.schema import RECORDS, TRANSACTIONS
from tillbook.sinks.parquet import ParquetStore
from tillbook.sinks.warehouse import PRODUCTS, DanglingKeyError, Warehouse

EARLIER = datetime(2024, 1, 1)


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path))


def load(store, *transactions):
    warehouse = Warehouse(store)
    warehouse.load(make_df(store.spark, transactions, TRANSACTIONS))
    warehouse.describe()
    return collect_sorted_tuples(
        warehouse.read(), "product_key", "product_id", "product_name", "customer_since"
    )


def write_warehouse_fixture(directory, stored_transactions, records):
    add_parquet_file(
        directory / "stored_transactions.parquet", TRANSACTIONS, stored_transactions
    )
    add_parquet_file(directory / "transaction_records.parquet", RECORDS, records)
    return str(directory)


def test_reload_preserves_surrogate_keys_and_updates_dimension_attributes(store):
    first_batch = [
        transaction(1, product_id="m"),
        transaction(2, product_id="z", transaction_date=EARLIER),
    ]
    assert load(store, *first_batch) == [
        (1, "m", "copper kettle", EARLIER),
        (2, "z", "copper kettle", EARLIER),
    ]

    since = transaction()["transaction_date"]
    second_batch = [
        transaction(1, product_id="m", product_name=None),
        transaction(2, product_id="a"),
    ]
    second_batch.append(transaction(3, product_id=None, customer_id=None))
    assert load(store, *second_batch) == [
        (0, None, None, None),
        (1, "m", None, since),
        (3, "a", "copper kettle", since),
    ]
    assert (2, "z") in collect_sorted_tuples(
        store.table(PRODUCTS.spec).read(), "product_key", "product_id"
    )


def test_fact_with_missing_dimension_row_raises(spark, store):
    load(store, transaction(1))
    store.table(PRODUCTS.spec).delete(spark.range(1, 2).toDF("product_key"))
    with pytest.raises(DanglingKeyError, match="product_key 1"):
        Warehouse(store).describe()


def test_deduplication_shuffles_only_overwritten_facts_once(
    spark, store, monkeypatch, capsys
):
    warehouse = Warehouse(store)
    shuffled_row_counts = []
    latest_per_key = ranking.latest_per_key

    def latest_per_key_spy(rows, keys, order):
        shuffled_row_counts.append(rows.count())
        return latest_per_key(rows, keys, order)

    monkeypatch.setattr(ranking, "latest_per_key", latest_per_key_spy)
    for numbers, name in [(range(1, 6), "old name"), ([5], "new name")]:
        warehouse.load(
            make_df(
                spark,
                [transaction(number, product_name=name) for number in numbers],
                TRANSACTIONS,
            )
        )
        warehouse.describe()
        result = warehouse.read()
        assert (
            collect_sorted_tuples(result, "product_key", "product_name")
            == [(1, name)] * 5
        )
    result.explain()
    assert "hashpartitioning(transaction_id" not in capsys.readouterr().out
    assert shuffled_row_counts == [2]


@pytest.mark.parametrize("bitmap_words", [1, 2**19])
def test_latest_per_key_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(ranking, "_BITMAP_WORDS", bitmap_words)
    rows = [(str(i % 160) if i % 50 else None, i) for i in range(200)]
    df = spark.createDataFrame([*rows, rows[90]], "key string, arrival int")
    latest = ranking.materialize_latest_per_key(df, ["key"], ["arrival"]).collect()
    assert sorted(map(tuple, latest), key=str) == sorted(dict(rows).items(), key=str)
