"""Tests for partition sizes and shuffle volume when computing and aggregating daily counts."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from clickodds.functions.keys import distinct_key_columns
from clickodds.operators.key_totals import daily_counts, totals_from_daily_counts
from clickodds.operators.prepare import add_local_date
from clickodds.operators.skew import MIN_HEAVY_ROWS_SETTING
from clickodds.presets import HISTORY_KEYS, SEQUENCE_KEYS, FeatureSpec
from tests.helpers import (
    assert_same_rows,
    make_click,
    get_executed_plan,
    create_df,
    generate_messy_clicks,
    session_settings,
)
from tests.sizing.helpers import get_max_task_rows, get_shuffle_stats


def test_counts_and_totals_are_aggregated_in_bounded_partitions(clicks, small_tasks):
    spec = FeatureSpec(history_keys=(("user_id",), ("user_id", "item_id")))
    dated_df = clicks.withColumn("local_date", lit(date(2024, 2, 7)))
    daily_df = daily_counts(dated_df, spec.history_keys)
    totals_df = totals_from_daily_counts(daily_df, date(2024, 2, 8), spec)
    assert get_max_task_rows(totals_df) < 1600
    assert totals_df.agg(F.sum("query_7")).first()[0] == 20_000


def test_large_input_split_is_repartitioned_before_aggregation(clicks, small_tasks):
    daily_df = daily_counts(clicks.withColumn("local_date", lit(date(2024, 2, 7))))
    assert "RoundRobinPartitioning(54)" in get_executed_plan(daily_df)


def test_clicks_are_not_shuffled_once_per_key_set(clicks):
    item_attributes = {
        "shop_id": col("item_id") % 211,
        "item_brand_id": col("item_id") % 101,
    }
    dated_df = add_local_date(clicks.withColumns(item_attributes), utc_offset_hours=0)
    assert (
        sum(row_count for _, row_count in get_shuffle_stats(daily_counts(dated_df)))
        < 15_000
    )


def test_hot_user_counts_are_distributed_across_partitions(
    spark, clicks, split_hot_keys
):
    skewed_user_id = when(col("instance_id") % 2 == 0, 7).otherwise(col("user_id"))
    dated_df = add_local_date(
        clicks.repartition(4).withColumn("user_id", skewed_user_id), utc_offset_hours=0
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        daily_rows = (
            daily_counts(dated_df).withColumn("task", spark_partition_id()).collect()
        )
    rows_per_partition = Counter(row.task for row in daily_rows if row.user_id == 7)
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


@pytest.mark.parametrize("min_heavy_rows", [2, 1000])
@pytest.mark.parametrize(
    "key_sets",
    [
        HISTORY_KEYS,
        SEQUENCE_KEYS,
        (("shop_id",), ("item_id", "shop_id"), ("user_id", "item_id")),
    ],
)
def test_counts_match_reference_with_null_keys_duplicates_and_null_dates(
    spark, key_sets, min_heavy_rows
):
    edge_cases = [
        make_click(1, context_timestamp=2**62),
        *[make_click(2, user_id=None), make_click(3, user_id=9)] * 60,
    ]
    log_df = add_local_date(
        create_df(spark, [*generate_messy_clicks(300, seed=7), *edge_cases])
    )
    click_counts = Counter()
    conversion_counts = Counter()
    for row in log_df.collect():
        for keys in key_sets:
            if all(row[name] is not None for name in keys):
                ids = (
                    row[name] if name in keys else None
                    for name in distinct_key_columns(key_sets)
                )
                group = ("+".join(keys), *ids, row.local_date)
                click_counts[group] += 1
                conversion_counts[group] += row.is_trade == 1
    with session_settings(spark, {MIN_HEAVY_ROWS_SETTING: min_heavy_rows}):
        assert_same_rows(
            daily_counts(log_df, key_sets),
            [(*g, n, conversion_counts[g]) for g, n in click_counts.items()],
        )
        assert daily_counts(log_df.limit(0), key_sets).isEmpty()
