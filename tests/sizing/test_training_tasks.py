"""Tests for the size of training partitions."""

import pytest

from clickodds.model import boosting
from tests.sizing.helpers import get_max_task_rows


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_training_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, count
):
    monkeypatch.setattr(boosting, "MAX_PARTITION_VALUES", 20_000)
    df = spark.range(count).selectExpr(*(f"id + {n} AS x{n}" for n in range(10)))
    assert (
        get_max_task_rows(boosting.repartition_deterministically(df, parallelism=2))
        < 2200
    )
