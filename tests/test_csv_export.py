"""Tests for the monthly CSV export."""

import csv
import random
from datetime import datetime

from tests.support import collect_dicts, make_df, transaction, collect_sorted_tuples
from tillbook.schema import FIELDS, TEXT_FIELDS, TRANSACTIONS
from tillbook.sinks.csv_export import CsvExport


def make_edge_case_transactions(count):
    """Build transactions with random text fields that exercise CSV quoting, escaping and null handling."""
    rng = random.Random(9)
    tokens = [*"\",\\\n\r \t#'aé🎁\x00﻿ \x85", "\r\n", '""', "null", "\\N"]

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        )

    return [
        transaction(
            number,
            **{name: generate_text() for name in TEXT_FIELDS[1:]},
            total_sales=rng.uniform(-1, 1) * 10 ** rng.randint(-20, 8),
            transaction_date=datetime(
                2025, 3, 30, 2, 30, 0, rng.choice([0, 1, 999999])
            ),
        )
        for number in range(count)
    ]


def test_round_trip_preserves_all_values(spark, tmp_path):
    rows = make_edge_case_transactions(5000)
    export = CsvExport(spark, str(tmp_path))
    export.write(make_df(spark, rows, TRANSACTIONS))
    assert collect_dicts(export.read().orderBy("transaction_id")) == [
        row | {"year": 2025, "month": 3} for row in rows
    ]


def test_writes_standard_csv_with_header(spark, tmp_path):
    rows = make_edge_case_transactions(500)
    CsvExport(spark, str(tmp_path)).write(make_df(spark, rows, TRANSACTIONS))
    (path,) = tmp_path.glob("export-*/year=2025/month=3/*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        reader = csv.DictReader(file)
        product_names = {row["transaction_id"]: row["product_name"] for row in reader}
    assert reader.fieldnames == list(FIELDS)
    assert product_names == {
        row["transaction_id"]: row["product_name"] or "" for row in rows
    }


def test_reexport_overwrites_only_affected_month_partitions(spark, tmp_path):
    def make_sales_df(*months_and_amounts):
        rows = [
            transaction(
                number, transaction_date=datetime(2025, month, 1), total_sales=amount
            )
            for number, (month, amount) in enumerate(months_and_amounts)
        ]
        return make_df(spark, rows, TRANSACTIONS)

    export = CsvExport(spark, str(tmp_path))
    export.write(make_sales_df((1, 1.0), (2, 2.0), (2, 3.0)))
    export.write(make_sales_df((2, 4.0), (3, 5.0)))
    assert collect_sorted_tuples(export.read(), "month", "total_sales") == [
        (1, 1.0),
        (2, 4.0),
        (3, 5.0),
    ]
