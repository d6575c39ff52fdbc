"""Revenue breakdowns by dashboard filter dimensions. Currencies are never converted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, from_cents, revenue
from tillbook.functions.wallclock import truncate_to_day, year_and_month
from tillbook.operators.lookups import LookupTable
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.shaping import get_parallelism
from tillbook.storage import materialize

CUBE_DIMENSIONS = ("product_category", "product_brand", "currency", "payment_method")
# Bounds task memory, since each transaction expands to up to 16 cube cells. Larger inputs use more tasks.
CUBE_ROWS_PER_TASK = 100_000


def build_revenue_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions, units, exact distinct customers and revenue for every subset of the dimensions.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first dimension as the most significant bit.
    It distinguishes a rolled-up column from a null in the source data.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("transaction_count", "units", "cents")
    ]
    base_totals = transactions.groupBy("customer_id", *CUBE_DIMENSIONS).agg(
        F.count("*").alias("transaction_count"),
        F.sum("product_quantity").alias("units"),
        F.sum(to_cents()).alias("cents"),
    )
    # The built-in cube would shuffle 16 copies of these rows to count distinct customers. Repartitioning by customer
    # first keeps the copies task-local. Even a skewed customer id has only one row per dimension combination.
    # Set the partition count explicitly, as Spark would size partitions by shuffle bytes, which exclude the copies.
    num_partitions = max(
        get_parallelism(transactions), transactions.count() // CUBE_ROWS_PER_TASK + 1
    )
    exploded = base_totals.repartition(num_partitions, "customer_id").withColumn(
        "rolled_up", F.explode(F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
    )
    masked_dimensions = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    group_cols = ("rolled_up", *CUBE_DIMENSIONS)
    per_customer = (
        exploded.withColumns(masked_dimensions)
        .groupBy("customer_id", *group_cols)
        .agg(*sum_exprs)
    )
    cube = per_customer.groupBy(*group_cols).agg(
        *sum_exprs, F.count("customer_id").alias("customer_count")
    )
    return cube.select(
        *group_cols,
        "transaction_count",
        "units",
        "customer_count",
        from_cents("cents").alias("revenue"),
    )


def get_top_products(transactions: DataFrame, places: int = 10) -> DataFrame:
    """Return each category's top products by revenue with their latest name, breaking ties by product id."""
    keys = ["product_category", "product_id"]
    sales = transactions.dropna(subset=keys)
    name_timestamp = F.when(F.isnotnull("product_name"), F.col("transaction_date"))
    # A string aggregation buffer makes Spark sort the whole input, so look up names only for the top products.
    totals = sales.groupBy(*keys).agg(
        F.max(name_timestamp).alias("named_at"),
        F.sum("product_quantity").alias("units"),
        revenue().alias("revenue"),
    )
    top_products = LookupTable(
        top_n_per_group(
            totals, keys[:1], [F.desc("revenue"), "product_id"], places, "sales_rank"
        )
    )
    latest_names = (
        top_products.join(
            sales.withColumn("named_at", name_timestamp),
            [*keys, "named_at"],
            "left_semi",
            salt="transaction_id",
        )
        .groupBy(*keys)
        .agg(F.max_by("product_name", "transaction_id").alias("product_name"))
    )
    return top_products.rows.join(latest_names, keys, "left").select(
        "product_category",
        "sales_rank",
        "product_id",
        "product_name",
        "units",
        "revenue",
    )


def compute_brand_shares(transactions: DataFrame, places: int = 5) -> DataFrame:
    """Return revenue shares for each month's top brands, plus a null-brand row for all other transactions."""
    month_keys = ["year", "month"]
    brand_totals = materialize(
        transactions.groupBy(*year_and_month(), "product_brand").agg(
            F.count("*").alias("rows"), F.sum(to_cents()).alias("cents")
        )
    )
    known_brands = brand_totals.where("product_brand IS NOT NULL")
    top_brands = top_n_per_group(
        known_brands, month_keys, [F.desc("cents"), "product_brand"], places, "place"
    )
    ranked = brand_totals.join(
        top_brands.drop("rows", "cents"), [*month_keys, "product_brand"], "left"
    )
    shares = ranked.groupBy(
        *month_keys,
        F.coalesce("place", F.lit(places + 1)).alias("brand_rank"),
        F.when(F.isnotnull("place"), F.col("product_brand")).alias("product_brand"),
    ).agg(F.sum("rows").alias("transaction_count"), F.sum("cents").alias("cents"))
    month_cents = F.sum("cents").over(Window.partitionBy(*month_keys))
    return shares.withColumns(
        {
            "revenue": from_cents("cents"),
            "revenue_share": F.try_divide("cents", month_cents),
        }
    ).drop("cents")


def compute_payment_mix(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions, refunds and revenue by week (starting Monday), currency and payment method."""
    mix = transactions.groupBy(
        F.trunc(truncate_to_day(), "week").alias("week_start"),
        "currency",
        "payment_method",
    ).agg(
        F.count("*").alias("transaction_count"),
        F.count_if(F.col("total_sales") < 0).alias("refund_count"),
        revenue().alias("revenue"),
    )
    weekly_count = F.sum("transaction_count").over(
        Window.partitionBy("week_start", "currency")
    )
    return mix.withColumn(
        "transaction_share", F.col("transaction_count") / weekly_count
    )
