"""Tests for partitioning and shuffles when building lookback features."""

import pytest
from pyspark.sql.functions import col, when
from clickodds.operators.history import add_history_counts
from clickodds.operators.skew import MIN_HEAVY_ROWS_SETTING
from clickodds.presets import HISTORY_KEYS, ITEM_SIDE_KEYS, FeatureSpec
from clickodds.queries.inputs import read_keyed_log
from tests.helpers import assert_same_rows, get_executed_plan, session_settings
from tests.sizing.helpers import get_shuffle_stats


def test_history_window_partition_count_scales_with_log_size(clicks, small_tasks):
    spec = FeatureSpec(history_keys=(("user_id",), ("user_id", "item_id")))
    assert ", 13), REPARTITION_BY_NUM" in get_executed_plan(
        add_history_counts(clicks, clicks, spec)
    )


def test_log_and_target_clicks_are_each_shuffled_once(
    spark, messy_tables, no_automatic_broadcasts, plans_run
):
    log_df = read_keyed_log(spark, messy_tables)
    result = add_history_counts(log_df.filter("day = 7"), log_df)
    assert "hashpartitioning(user_id" not in "".join(plans_run)
    shuffle_columns = [set(columns) for columns, _ in get_shuffle_stats(result)]
    assert sum({"user_id", "query"} <= columns for columns in shuffle_columns) == 1
    assert sum("instance_id" in columns for columns in shuffle_columns) == 1


def test_user_history_is_salted_for_hot_product(
    clicks, no_automatic_broadcasts, split_hot_keys
):
    is_hot = col("instance_id") % 3 == 0
    product_keys = ("item_id", "shop_id", "item_brand_id")
    log_df = clicks.withColumns(
        {name: when(is_hot, 7).otherwise(col(name)) for name in product_keys}
    )
    spec = FeatureSpec(history_keys=(("user_id",), product_keys))
    shuffle_columns = [
        set(columns)
        for columns, _ in get_shuffle_stats(add_history_counts(log_df, log_df, spec))
    ]
    assert any({"user_id_7_query", "_salt"} <= columns for columns in shuffle_columns)


def reference_history_features(click, log_rows, spec):
    for days in spec.lookbacks:
        for keys in spec.history_keys:
            labels = [
                row.is_trade == 1
                for row in log_rows
                if 1 <= click.day - row.day <= days
                and all(
                    click[name] is not None and row[name] == click[name]
                    for name in keys
                )
            ]
            yield from (len(labels), sum(labels)) if labels else (None, None)


@pytest.mark.parametrize(
    ("tables", "key_sets", "min_heavy_rows"),
    [
        ("messy_tables", HISTORY_KEYS, 1000),
        ("messy_tables", HISTORY_KEYS, 2),
        ("messy_tables", HISTORY_KEYS[::-1], 1000),
        ("messy_tables", ITEM_SIDE_KEYS, 1000),
        ("messy_tables", (("shop_id",), ("item_id", "user_id"), ("user_id",)), 2),
        ("messy_tables", (), 1000),
        ("empty_tables", HISTORY_KEYS, 2),
    ],
)
def test_null_key_does_not_affect_history_of_other_keys(
    spark, request, tables, key_sets, min_heavy_rows
):
    log_df = read_keyed_log(spark, request.getfixturevalue(tables))
    spec = FeatureSpec((5, 7), history_keys=key_sets)
    targets_df = log_df.filter("day IN (5, 7)")
    log_rows = log_df.collect()
    expected = [
        (*click, *reference_history_features(click, log_rows, spec))
        for click in targets_df.collect()
    ]
    with session_settings(spark, {MIN_HEAVY_ROWS_SETTING: min_heavy_rows}):
        assert_same_rows(add_history_counts(targets_df, log_df, spec), expected)
