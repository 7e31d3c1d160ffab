"""Scalability tests for query plans: partition skew, shuffle count and column pruning."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    isnull,
    lit,
    nullif,
    rand,
    spark_partition_id,
    when,
)

from clickodds.operators.history import add_history_counts
from clickodds.operators.joins import (
    MAX_BROADCAST_ROWS_SETTING,
    join_scores_to_requests,
    broadcast_if_small,
    join_lookup,
    lookup_batch,
    lookup_each,
    semi_join_keys,
    anti_join_keys,
)
from clickodds.operators.ordering import with_position
from clickodds.operators.quality import find_duplicate_ids
from clickodds.operators.sequences import add_sequence_features
from clickodds.operators.skew import add_deterministic_row_id, find_skewed_keys
from clickodds.presets import SEQUENCE_KEYS
from clickodds.queries.lookback import history_counts
from clickodds.queries.same_day import group_nunique, time_to_next_event
from clickodds.sources.scratch import checkpoint
from tests.helpers import (
    assert_same_rows,
    make_click,
    get_data_dir,
    get_executed_plan,
    create_df,
    session_settings,
)

NUM_ROWS = 90_000

# Without skew handling, a hot key would put over 40% of the rows in one of the eight partitions.
MAX_PARTITION_SHARE = 0.25

SKEW_SCENARIOS = {
    "one user": {"user_id": 7},
    "no user": {"user_id": None},
    "one second": {"user_id": 7, "context_timestamp": 5},
    "copies of one row": dict.fromkeys(
        [
            "instance_id",
            "context_timestamp",
            "user_id",
            "item_id",
            "shop_id",
            "item_brand_id",
        ],
        7,
    ),
}


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        yield


def clicks(spark, skewed_values=None):
    """Generate uniformly distributed clicks, overriding every third row with `skewed_values`."""
    row_id = col("id")
    columns = {
        "instance_id": row_id,
        "context_timestamp": row_id * 7919 % 86400,
        "user_id": row_id % 5003,
        "item_id": row_id % 1009,
        "shop_id": row_id % 211,
        "item_brand_id": row_id % 101,
        "day": lit(7),
        "is_trade": lit(0),
    }
    for name, value in (skewed_values or {}).items():
        columns[name] = when(row_id % 3 == 0, lit(value).cast("long")).otherwise(
            columns[name]
        )
    return spark.range(NUM_ROWS, numPartitions=32).withColumns(columns).drop("id")


def get_max_partition_share(df):
    sizes = df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    assert sum(sizes.field("counts").to_pylist()) == NUM_ROWS
    return max(sizes.field("counts").to_pylist()) / NUM_ROWS


parametrize_skew_scenarios = pytest.mark.parametrize(
    "hot_third", SKEW_SCENARIOS.values(), ids=list(SKEW_SCENARIOS)
)


@parametrize_skew_scenarios
def test_sequence_features_split_skewed_groups(spark, large_tables, hot_third):
    features_df = add_sequence_features(clicks(spark, hot_third), SEQUENCE_KEYS[:2])
    assert get_max_partition_share(features_df) < MAX_PARTITION_SHARE


@parametrize_skew_scenarios
def test_lookup_joins_salt_skewed_keys(spark, large_tables, hot_third):
    df = clicks(spark, hot_third)
    joined_df = lookup_each(df, {("user_id",): df.groupBy("user_id").count()})
    assert get_max_partition_share(joined_df) < MAX_PARTITION_SHARE
    assert joined_df.filter(isnull("count") != isnull("user_id")).isEmpty()


@parametrize_skew_scenarios
def test_with_position_splits_tied_rows_across_partitions(
    spark, large_tables, hot_third
):
    numbered_df = with_position(clicks(spark, hot_third), ["user_id"], "position")
    assert get_max_partition_share(numbered_df) < MAX_PARTITION_SHARE
    assert numbered_df.toArrow()["position"].to_pylist() == list(range(NUM_ROWS))


@pytest.mark.parametrize(
    "hot_third", [{"item_brand_id": -1}, SKEW_SCENARIOS["copies of one row"]]
)
def test_history_joins_keep_partitions_balanced(spark, large_tables, hot_third):
    log_df = clicks(spark, hot_third).coalesce(1)
    assert (
        get_max_partition_share(add_history_counts(log_df, log_df))
        < MAX_PARTITION_SHARE
    )


def test_deterministic_row_ids_are_independent_of_input_order(spark):
    df = spark.range(50, numPartitions=1).select(
        (col("id") % 3).alias("key"), create_map(lit("n"), col("id") % 2).alias("notes")
    )
    reordered_df = checkpoint(df.sortWithinPartitions(rand(1)))
    assert_same_rows(
        add_deterministic_row_id(df, "serial"),
        add_deterministic_row_id(reordered_df, "serial"),
    )


def test_find_skewed_keys_returns_only_skewed_key_sets(spark):
    df = clicks(spark, {"user_id": 7})
    skewed_keys = find_skewed_keys(
        df, [("user_id",), ("item_id",), ("user_id", "item_id")]
    )
    assert list(skewed_keys) == [("user_id",)]
    assert df.filter(
        (col("user_id") == 7) & ~skewed_keys[("user_id",)].contains
    ).isEmpty()


def test_skewed_join_key_matches_across_integer_types(spark):
    df = clicks(spark, {"user_id": 7})
    int_lookup_df = spark.range(5003).selectExpr("int(id) AS user_id", "1 AS x")
    assert lookup_each(df, {("user_id",): int_lookup_df}).filter(isnull("x")).isEmpty()


def test_aqe_skew_join_applies_to_unsalted_lookup_against_aggregate(
    spark, large_tables
):
    df = clicks(spark, {"user_id": 7})
    skew_join_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with session_settings(spark, skew_join_settings):
        joined_df = join_lookup(df, df.groupBy("user_id").count(), ["user_id"])
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("limit", [2, 3])
def test_broadcast_limit_changes_plan_but_not_results(spark, large_tables, limit):
    df = spark.range(6).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key < 3")
    log_df = create_df(spark, [make_click(n) for n in (1, 1, 2, 2, 3, 3, 4, 5)])
    with session_settings(spark, {MAX_BROADCAST_ROWS_SETTING: limit}):
        for joined_df in (
            df.join(broadcast_if_small(keys_df), "key"),
            semi_join_keys(df, keys_df),
        ):
            assert ("Broadcast" in get_executed_plan(joined_df)) == (limit == 3)
        assert_same_rows(
            semi_join_keys(df, keys_df.union(keys_df)), [(None,), (1,), (2,)]
        )
        assert_same_rows(anti_join_keys(df, keys_df), [(3,), (4,), (5,)])
        assert_same_rows(
            find_duplicate_ids({"train": log_df}), [(n, 2, 1) for n in (1, 2, 3)]
        )


def test_anti_join_without_broadcast_salts_skewed_keys(
    spark, large_tables, no_broadcasts
):
    df = clicks(spark, SKEW_SCENARIOS["copies of one row"])
    assert (
        get_max_partition_share(
            anti_join_keys(df, spark.range(-9, 0).toDF("instance_id"))
        )
        < MAX_PARTITION_SHARE
    )


def test_large_batch_with_few_distinct_keys_prefilters_lookup_tables(
    spark, large_tables
):
    tables = {
        (name,): spark.range(9999).toDF(name) for name in ("shop_id", "item_brand_id")
    }
    tables = {
        keys: table.withColumn(f"of_{keys[0]}", lit(1))
        for keys, table in tables.items()
    }
    with session_settings(spark, {MAX_BROADCAST_ROWS_SETTING: 300}):
        plan = get_executed_plan(lookup_batch(clicks(spark).limit(2000), tables))
    assert len(re.findall("BroadcastHashJoin .* LeftSemi", plan)) == 2


def test_score_join_splits_key_with_high_fanout(spark):
    scores_df = spark.range(0, 300, 1, 1).selectExpr(
        "7L AS instance_id", "id AS predicted_score"
    )
    assert (
        get_max_partition_share(
            join_scores_to_requests(scores_df.select("instance_id"), scores_df)
        )
        < MAX_PARTITION_SHARE
    )


def test_sequence_features_use_one_shuffle_and_prune_columns(spark):
    plan = get_executed_plan(time_to_next_event(spark, get_data_dir("sf0.001")))
    assert plan.count("Exchange ") == 1
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scanned_columns.split(",")) == 6


@pytest.mark.parametrize(("query", "scans"), [(history_counts, 2), (group_nunique, 1)])
def test_skew_handling_adds_no_extra_file_scans(
    spark, monkeypatch, split_hot_keys, query, scans
):
    df_class, plans = type(spark.range(0)), []

    def record_plans(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    for name in ("collect", "count", "checkpoint"):
        monkeypatch.setattr(df_class, name, record_plans(getattr(df_class, name)))
    query(spark, get_data_dir("sf0.001")).collect()
    assert "".join(plans).count("FileScan") == scans
