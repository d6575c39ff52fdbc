"""Schemas for the transaction record, the input feeds and the serving tables."""

from __future__ import annotations

from dataclasses import dataclass

TOPIC_NAME = "financial_transaction"
INDEX_NAME = "transactions"

# Maximum string length in a serving table, in code points.
MAX_TEXT_LENGTH = 255

# The twelve transaction fields, in table order, with their Spark SQL types.
FIELD_TYPES = {
    "transaction_id": "string",
    "product_id": "string",
    "product_name": "string",
    "product_category": "string",
    "product_price": "double",
    "product_quantity": "int",
    "total_sales": "double",
    "product_brand": "string",
    "currency": "string",
    "customer_id": "string",
    "transaction_date": "timestamp_ntz",
    "payment_method": "string",
}
FIELDS = tuple(FIELD_TYPES)
TEXT_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == "string")
NUMERIC_FIELDS = tuple(
    name for name in FIELDS if FIELD_TYPES[name] in ("double", "int")
)
REQUIRED_FIELDS = ("transaction_id", "product_category", "transaction_date")


def to_json_key(field: str) -> str:
    """Convert a field name to the camelCase key used in messages and documents."""
    first, *rest = field.split("_")
    return first + "".join(word.capitalize() for word in rest)


JSON_KEYS = tuple(to_json_key(field) for field in FIELDS)


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, columns with their Spark SQL types, and optional primary key."""

    name: str
    columns: dict[str, str]
    keys: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


MESSAGES = TableSpec(
    "transaction_messages",
    {
        "topic_partition": "bigint",
        "topic_offset": "bigint",
        "broker_time": "timestamp_ntz",
        "message_key": "string",
        "message_value": "string",
    },
    keys=("topic_partition", "topic_offset"),
)
RECORDS = TableSpec(
    "transaction_records",
    {"arrival_seq": "bigint", "received_at": "timestamp_ntz", **FIELD_TYPES},
    keys=("arrival_seq",),
)
CHECKOUTS = TableSpec(
    "pending_transactions",
    {
        name: data_type
        for name, data_type in FIELD_TYPES.items()
        if name != "total_sales"
    },
)

TRANSACTIONS = TableSpec("transactions", FIELD_TYPES, keys=("transaction_id",))
DOCUMENTS = TableSpec(
    INDEX_NAME,
    {"document_id": "string", "document_json": "string"},
    keys=("document_id",),
)
SALES_PER_CATEGORY = TableSpec(
    "sales_per_category",
    {"category": "string", "total_sales": "double"},
    keys=("category",),
)
SALES_PER_DAY = TableSpec(
    "sales_per_day",
    {"transaction_date": "date", "total_sales": "double"},
    keys=("transaction_date",),
)
SALES_PER_MONTH = TableSpec(
    "sales_per_month",
    {"year": "int", "month": "int", "total_sales": "double"},
    keys=("year", "month"),
)
SERVING_TABLES = (TRANSACTIONS, SALES_PER_CATEGORY, SALES_PER_DAY, SALES_PER_MONTH)

QUARANTINED_MESSAGES = TableSpec(
    "quarantined_messages", {**MESSAGES.columns, "reason": "string"}, keys=MESSAGES.keys
)
QUARANTINED_RECORDS = TableSpec(
    "quarantined_records",
    {
        **RECORDS.columns,
        "faults": "array<struct<column_name: string, problem: string, text_length: int>>",
    },
    keys=RECORDS.keys,
)
