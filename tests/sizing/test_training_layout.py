"""Tests for the partitioning of training rows, which affects the model's feature bins."""

from pyspark.sql.functions import expr, xxhash64

from clickodds.model.boosting import repartition_deterministically
from tests.helpers import get_executed_plan


def test_repartition_groups_only_duplicates_and_preserves_row_placement(spark):
    df = spark.range(9000).selectExpr("id % 8000 AS x", "nullif(id % 2, 0) AS y")
    row_hash = xxhash64("x", "y")
    expected = df.repartition(3, row_hash, expr("if(x < 1000, 2L, 1L)"))
    repartitioned_df = repartition_deterministically(df, parallelism=3)
    assert (
        repartitioned_df.collect() == expected.sortWithinPartitions(row_hash).collect()
    )
    assert "LeftSemi" in get_executed_plan(repartitioned_df)
