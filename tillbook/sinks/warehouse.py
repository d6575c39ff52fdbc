"""A star schema for dashboards: sales facts that reference products and customers by stable surrogate keys.

New keys are written before the facts that reference them, and dimension rows are never deleted, so an interrupted
load is safe to retry. Surrogate key 0 is the unknown member, used for null ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookups import LookupTable
from tillbook.operators.ordered import RowNumber, over_groups
from tillbook.schema import FIELD_TYPES, TableSpec
from tillbook.session import run_concurrently
from tillbook.sinks.parquet import ParquetStore
from tillbook.sinks.table import Batch
from tillbook.storage import materialize

_FACT_FIELDS = ("transaction_id", "transaction_date", "product_quantity", "total_sales")
# Stored on each fact as of the sale, so the product dimension can be recomputed after corrections.
_PRODUCT_ATTRIBUTES = ("product_name", "product_category", "product_brand")
SALES_FACTS = TableSpec(
    "sales_facts",
    {name: FIELD_TYPES[name] for name in _FACT_FIELDS + _PRODUCT_ATTRIBUTES}
    | {"product_key": "bigint", "customer_key": "bigint"},
    keys=("transaction_id",),
)


class DanglingKeyError(RuntimeError):
    """Raised when a fact references a surrogate key that is missing from its dimension."""


@dataclass(frozen=True)
class Dimension:
    """A dimension that maps each ``<name>_id`` to a surrogate key and to attributes aggregated from its facts."""

    name: str
    attributes: dict[str, str]
    describe: Callable[[str], Column]

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    @property
    def natural_key(self) -> str:
        """The name of the transaction column used as the natural key."""
        return f"{self.name}_id"

    @property
    def spec(self) -> TableSpec:
        """The spec of the dimension table."""
        columns = {self.key: "bigint", self.natural_key: "string", **self.attributes}
        return TableSpec(f"{self.name}s", columns, keys=(self.key,))


def _latest_non_null(name: str) -> Column:
    return F.max_by(
        name, F.when(F.isnotnull(name), F.struct("transaction_date", "transaction_id"))
    )


PRODUCTS = Dimension(
    "product", dict.fromkeys(_PRODUCT_ATTRIBUTES, "string"), _latest_non_null
)
CUSTOMERS = Dimension(
    "customer", {"customer_since": "timestamp_ntz"}, lambda _: F.min("transaction_date")
)
# This join order minimizes shuffling of the long customer ids and the product attributes.
DIMENSIONS = (CUSTOMERS, PRODUCTS)
# Transaction columns required by a load.
LOADED_FIELDS = (
    *_FACT_FIELDS,
    *_PRODUCT_ATTRIBUTES,
    *(dimension.natural_key for dimension in DIMENSIONS),
)


class Warehouse:
    """Manages the ``sales_facts``, ``products`` and ``customers`` tables in a store."""

    def __init__(self, store: ParquetStore):
        self._store = store
        self._facts = store.table(SALES_FACTS)
        self._resolved: tuple[int, DataFrame] | None = None

    def load(self, transactions: DataFrame, batch: Batch | None = None) -> None:
        """Upsert transactions with unique ids as facts, unless ``batch`` is committed. Call ``describe`` afterwards."""
        if batch is not None and self._facts.has(batch):
            return
        new_ids = self._new_ids(transactions)
        run_concurrently(
            self._store.spark,
            *(partial(self._give_keys, dim, new_ids) for dim in DIMENSIONS),
        )
        facts = transactions
        for dimension in DIMENSIONS:
            key_lookup = LookupTable(
                self._store.table(dimension.spec)
                .read()
                .select(dimension.natural_key, dimension.key)
            )
            joined_df = key_lookup.join(
                facts,
                [dimension.natural_key],
                "left",
                salt="transaction_id",
                like=transactions,
            )
            facts = joined_df.withColumn(
                dimension.key, F.nvl2(dimension.natural_key, dimension.key, F.lit(0))
            )
        self._facts.upsert(facts, batch)

    def load_latest(self, versions_df: DataFrame, order: Sequence[str]) -> None:
        """Load the latest version of each transaction by ``order``, resolving unchanged facts in the same pass."""
        if not versions_df.take(1):
            self.load(versions_df)
            return
        latest_df = self._facts.read_settled(versions_df, order)
        self.load(latest_df.where("is_arriving").select(*versions_df.columns))
        unchanged_df = latest_df.where("NOT is_arriving").select(*SALES_FACTS.columns)
        self._resolved = self._facts.version, unchanged_df.union(
            self._facts.last_written()
        )

    def describe(self) -> None:
        """Recompute dimension attributes from the facts. Raise ``DanglingKeyError`` if a dimension key is missing."""
        facts = self._current_facts()
        run_concurrently(
            self._store.spark,
            *(partial(self._describe, dimension, facts) for dimension in DIMENSIONS),
        )

    def read(self) -> DataFrame:
        """Return the facts joined to the product and customer dimensions."""
        joined_df = facts = self._current_facts().drop(*_PRODUCT_ATTRIBUTES)
        for dimension in DIMENSIONS:
            dimension_lookup = LookupTable(self._store.table(dimension.spec).read())
            joined_df = dimension_lookup.join(
                joined_df, [dimension.key], salt="transaction_id", like=facts
            )
        return joined_df.select(
            *_FACT_FIELDS, *PRODUCTS.spec.columns, *CUSTOMERS.spec.columns
        )

    def _current_facts(self) -> DataFrame:
        """Return the deduplicated facts, cached until the table version changes."""
        version = self._facts.version
        if self._resolved is None or self._resolved[0] != version:
            self._resolved = version, self._facts.read_settled()
        return self._resolved[1]

    def _new_ids(self, transactions: DataFrame) -> DataFrame:
        """Find all ids without a surrogate key in one pass. Return one id per row, with one column per dimension."""
        id_columns = [dimension.natural_key for dimension in DIMENSIONS]
        ids = transactions.select(*id_columns, F.lit(False).alias("is_known"))
        for dimension in DIMENSIONS:
            existing_ids = (
                self._store.table(dimension.spec).read().select(dimension.natural_key)
            )
            ids = ids.unionByName(
                existing_ids.withColumn("is_known", F.lit(True)),
                allowMissingColumns=True,
            )
        distinct_ids = ids.groupingSets(
            [[column] for column in id_columns], *id_columns
        ).agg(F.bool_or("is_known").alias("is_known"))
        return materialize(distinct_ids.where("NOT is_known").select(*id_columns))

    def _give_keys(self, dimension: Dimension, new_ids: DataFrame) -> None:
        table = self._store.table(dimension.spec)
        natural_key = dimension.natural_key
        null_attributes = dict.fromkeys(dimension.attributes, F.lit(None))
        dimension_ids = new_ids.select(natural_key).dropna()
        max_key = table.read().agg(F.max(dimension.key)).first()[0]
        numbered_df = over_groups(dimension_ids, [], [natural_key], number=RowNumber())
        new_members = numbered_df.select(
            (F.col("number") + (max_key or 0)).alias(dimension.key), natural_key
        )
        if max_key is None:
            new_members = new_members.union(
                self._store.spark.range(1).withColumn(natural_key, F.lit(None))
            )
        table.upsert(new_members.withColumns(null_attributes))

    def _describe(self, dimension: Dimension, facts: DataFrame) -> None:
        table = self._store.table(dimension.spec)
        key = F.col(dimension.key)
        attribute_aggs = F.struct(
            *(
                F.when(key != 0, dimension.describe(name)).alias(name)
                for name in dimension.attributes
            )
        )
        aggregated_df = facts.groupBy(dimension.key).agg(
            attribute_aggs.alias("current")
        )
        joined_df = (
            table.read()
            .withColumn("is_member", F.lit(True))
            .join(aggregated_df, dimension.key, "full")
        )
        new_attributes = {
            name: F.col("current")[name].alias(name) for name in dimension.attributes
        }
        is_stale = F.struct(*new_attributes.values()) != F.struct(*dimension.attributes)
        updates_df = materialize(
            joined_df.where(is_stale | F.isnull("is_member")).withColumns(
                new_attributes
            )
        )
        if dangling_row := updates_df.where(F.isnull("is_member")).first():
            raise DanglingKeyError(
                f"a fact has the {dimension.key} {dangling_row[dimension.key]}, which is unknown"
            )
        table.upsert(updates_df)
