"""Generate a small synthetic shop dataset covering the edge cases that the input contract allows.

The data is skewed: a third of the rows share one id, category, customer and product. Timestamps include ties,
times in the daylight saving gap and dates before 1970. Amounts include half cents, offsetting and very large
values. Strings include null, empty, padded and oversized values, and characters that are hard to serialize.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import add_parquet_file, as_json, make_message, transaction
from tillbook.schema import (
    CHECKOUTS,
    FIELDS,
    MESSAGES,
    RECORDS,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
)
from tillbook.sources import tables

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "toys ",
        "Toys",
        " toys",
        "caf\u00e9 tea",
        "cafe\u0301 tea",
        "\uff5e",
        "🎁",
        "🎁" * 255,
    ],
    *[
        'a "b", c',
        "back\\slash\\",
        "line\nbreak\r\n",
        "\ttab\r",
        "null",
        "[1]",
        ":1:",
        "#",
        "\u2028",
    ],
]
_EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 30, 1, 45),
    datetime(2025, 3, 30, 2, 30),
    datetime(2024, 10, 27, 2, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 31),
    datetime(2024, 12, 31, 23, 30),
]
_GAP_SECONDS = [
    0,
    0,
    1e-6,
    0.25,
    60,
    60.000001,
    900,
    1800,
    1800.000001,
    3600,
    86400,
    40 * 86400,
]
_AMOUNTS = [
    0.0,
    -0.0,
    0.005,
    -0.005,
    1.005,
    -0.125,
    50.0,
    -50.0,
    -0.01,
    59.970000000000006,
    999_999_999.995,
]
_MESSAGE_CORRUPTIONS = [
    lambda text: text[: len(text) // 2],
    lambda text: f" \n{text} trailing",
    lambda text: f"[{text}]",
    lambda text: text.replace('"', "'"),
    lambda text: text.replace("productId", "ProductId"),
    lambda text: text[:-1] + ', "totalSales": "1.5e1", "productQuantity": -2.9}',
    lambda text: text[:-1]
    + ', "customerId": 1.50, "currency": true, "productPrice": null}',
    lambda text: text[:-1] + ', "productBrand": {"name": ["a", ":1"]}}',
    lambda text: text[:-1] + ', "totalSales": NaN}',
    lambda text: text[:-1] + ', "productQuantity": 2147483648}',
    lambda text: text[:-1] + ', "transactionDate": "2025-03-30T02:15Z"}',
    lambda text: text[:-1] + ', "transactionDate": "2025-02-30T00:00:00"}',
    lambda text: " \t",
    lambda text: None,
]
_DOCUMENT_CORRUPTIONS = [
    lambda text: text[: len(text) // 2],
    lambda text: f"[{text}]",
    lambda text: f"{text} trailing",
    lambda text: f"\n{text}\n",
    lambda text: text.replace("totalSales", "TotalSales"),
    lambda text: text.replace('"productPrice": ', '"productPrice": "1", "listPrice": '),
    lambda text: text.replace('"transactionDate": "2', '"transactionDate": "x2'),
    lambda text: text.replace('"currency": "EUR"', '"currency": "eur"'),
]


def write(output_dir: Path, rows: int, seed: int = 7) -> str:
    """Write each input table as three Parquet files totalling about ``rows`` rows, and return the directory."""
    generator = _ShopDataGenerator(random.Random(seed), rows)
    stored_sales = [
        generator.sale(index) for index in range(rows // 2, rows + rows // 2)
    ]
    revenue = {"total_sales": 10.005}
    table_data = [
        (MESSAGES, generator.messages()),
        (RECORDS, generator.records()),
        (CHECKOUTS, generator.deliveries()),
        (tables.STORED_TRANSACTIONS, stored_sales),
        (
            tables.STORED_DOCUMENTS,
            generator.documents(
                stored_sales[20:] + [generator.sale(n) for n in range(rows // 50)]
            ),
        ),
        (
            tables.STORED_CATEGORY_TOTALS,
            [revenue | {"category": key} for key in ("toys", "toys ", "gone")],
        ),
        (
            tables.STORED_DAY_TOTALS,
            [revenue | {"transaction_date": date(y, 3, 30)} for y in (1900, 2025)],
        ),
        (
            tables.STORED_MONTH_TOTALS,
            [revenue | {"sales_year": y, "sales_month": 3} for y in (1900, 2025)],
        ),
        (
            tables.PARTNER_MESSAGES,
            _ShopDataGenerator(random.Random(seed + 1), rows // 4).messages(),
        ),
    ]
    for spec, records in table_data:
        generator.random.shuffle(records)
        for part in range(3):
            add_parquet_file(
                output_dir / f"{spec.name}.parquet",
                spec,
                records[part::3] if rows else [],
            )
    return str(output_dir)


class _ShopDataGenerator:
    def __init__(self, rng: random.Random, rows: int):
        self.random = rng
        self.rows = rows

    def sale(self, transaction_number: int) -> dict:
        choice = self.random.choice
        price = choice([0.0, 2.49, 2.5, 9.99, 10.0, 10.0, 40.0, 40.01])
        quantity = choice([-1, 0, 1, 1, 1, 2, 3])
        return transaction(
            transaction_number,
            product_id=self.text("sku-0", [f"sku-{product}" for product in range(60)]),
            product_name=self.text(
                "Folding LAMP", ["travel kettle", "kettles", "CAFÉ-tea", "lamp"]
            ),
            product_category=self.text("toys", ["garden", "luggage", "tools"]),
            product_price=price,
            product_quantity=quantity,
            total_sales=choice(
                [price * quantity, price * quantity, price * 0.95, choice(_AMOUNTS)]
            ),
            product_brand=self.text("Hearth", [f"brand-{brand}" for brand in range(8)]),
            currency=self.text("EUR", ["GBP", None]),
            customer_id=self.text(
                "shared-account", [f"customer-{customer}" for customer in range(25)]
            ),
            transaction_date=choice(_EDGE_CASE_TIMESTAMPS)
            + timedelta(seconds=choice(_GAP_SECONDS) * choice([-1, 1, 2])),
            payment_method=self.text("card", ["wallet"]),
        )

    def text(self, hot_value: str, other_values: list) -> str | None:
        candidates = [
            hot_value,
            self.random.choice(other_values),
            self.random.choice(EDGE_CASE_TEXTS),
            None,
        ]
        return self.random.choices(candidates, weights=[35, 52, 9, 4])[0]

    def deliveries(self) -> list[dict]:
        events = []
        for _ in range(self.rows):
            fields = self.sale(
                0 if self.random.random() < 1 / 3 else self.random.randrange(self.rows)
            )
            random_draw = self.random.random()
            if random_draw < 0.25 and events:
                changed_fields = self.random.sample(
                    FIELDS[1:], self.random.choice([0, 0, 1, 2])
                )
                fields = self.random.choice(events[-3:]) | {
                    name: fields[name] for name in changed_fields
                }
            elif random_draw < 0.29:
                fields[self.random.choice(REQUIRED_FIELDS)] = None
            elif random_draw < 0.32:
                fields[self.random.choice(TEXT_FIELDS)] = "é" * 256
            elif random_draw < 0.35:
                fields["transaction_date"] = datetime(1970, 1, 1) + timedelta(
                    minutes=self.random.randint(-50, 50)
                )
            events.append(fields)
        return events

    def records(self) -> list[dict]:
        return [
            {
                "arrival_seq": 3 * position - 100,
                "received_at": self.sale(0)["transaction_date"],
                **fields,
            }
            for position, fields in enumerate(self.deliveries())
        ]

    def messages(self) -> list[dict]:
        offsets, messages = [0, 0, 0, 2**40], []
        for fields in self.deliveries():
            partition = self.random.choice([0, 0, 1, 2, 3])
            offsets[partition] += self.random.choice([1, 1, 1, 2, 9])
            message = make_message(offsets[partition], fields, partition)
            if self.random.random() < 0.15:
                message["message_value"] = self.random.choice(_MESSAGE_CORRUPTIONS)(
                    message["message_value"]
                )
            if self.random.random() < 0.05:
                message["message_key"] = self.random.choice([None, "other"])
            messages.append(message | {"broker_time": self.sale(0)["transaction_date"]})
        return messages

    def documents(self, transactions: list[dict]) -> list[dict]:
        def make_json(fields: dict) -> str:
            should_corrupt = self.random.random() < 0.15
            return (
                self.random.choice(_DOCUMENT_CORRUPTIONS)(as_json(fields))
                if should_corrupt
                else as_json(fields)
            )

        return [
            {"document_id": row["transaction_id"], "document_json": make_json(row)}
            for row in transactions
        ]
