"""Tests for the revenue cube on inputs that exceed the per-task row target."""

from pyspark.sql import functions as F

from tests.support import make_df, transaction
from tillbook.analytics import breakdowns
from tillbook.schema import TRANSACTIONS


def test_cube_scales_tasks_with_input_size_and_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(breakdowns, "CUBE_ROWS_PER_TASK", 10, raising=False)
    customers = [
        None,
        "guest",
        "guest",
        *(f"customer {number}" for number in range(50)),
    ]
    brands = [None, "a", "b"]
    rows = [
        transaction(i, customer_id=customers[i % 53], product_brand=brands[i % 3])
        for i in range(400)
    ]
    transactions_df = make_df(spark, rows, TRANSACTIONS)
    cube_df = breakdowns.build_revenue_cube(transactions_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "cube")
    try:
        actual = cube_df.select(
            *breakdowns.CUBE_DIMENSIONS,
            "rolled_up",
            "transaction_count",
            "customer_count",
        ).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup("cube")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        >= 40
    )
    agg_exprs = F.grouping_id(), F.count("*"), F.count_distinct("customer_id")
    expected = (
        transactions_df.cube(*breakdowns.CUBE_DIMENSIONS).agg(*agg_exprs).collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(map(tuple, expected), key=str)
