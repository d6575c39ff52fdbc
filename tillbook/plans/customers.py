"""Customer and product affinity reports over ``stored_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import affinity, customers
from tillbook.plans.outputs import OutputFolder
from tillbook.sources.tables import InputReader


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime revenue and compute their cumulative revenue share."""
    return customers.rank_by_lifetime_value(InputReader(spark, data_dir).transactions())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(
        InputReader(spark, data_dir).transactions()
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily customer sketches and use them to estimate distinct customers per day, per month and overall."""
    sketch_table = OutputFolder(spark, output_dir).tables.table(
        customers.CUSTOMER_SKETCHES
    )
    sketch_table.upsert(
        customers.build_daily_sketches(InputReader(spark, data_dir).transactions())
    )
    return customers.estimate_distinct_customers(sketch_table.read())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with same-day co-purchases by at least two customers."""
    return affinity.find_co_purchased_products(
        InputReader(spark, data_dir).transactions()
    )


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components, linked by consecutive purchases."""
    return affinity.find_product_components(InputReader(spark, data_dir).transactions())
