"""Tests comparing lookup joins on skewed keys with Spark's built-in join."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted_tuples
from tillbook.operators.lookups import LookupTable
from tillbook.session import temporary_settings


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one join key and another third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(0, 4000).selectExpr("id DIV 2 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin_join(rows, table, salted_joins, how):
    assert collect_sorted_tuples(
        LookupTable(table).join(rows, ["key"], how, salt="id")
    ) == collect_sorted_tuples(rows.join(table, "key", how))


def test_salted_join_avoids_partition_skew_from_hot_and_null_keys(
    spark, rows, table, salted_joins
):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_conf):
        joined_df = LookupTable(table).join(rows, ["key"], "left", salt="id")
        partition_sizes = [
            size
            for (size,) in collect_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_broadcasts_small_lookup_table_to_avoid_shuffle(spark, rows, table):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in get_physical_plan(
            LookupTable(table).join(rows, ["key"], salt="id")
        )
