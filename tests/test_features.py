"""Tests for feature operators against hand-computed cases and a pure-Python reference."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, create_map, lit, when, zeroifnull
from pyspark.sql.types import FloatType, IntegerType, ShortType
from clickodds.operators.features import add_features, feature_columns
from clickodds.operators.history import add_trailing_counts
from clickodds.operators.joins import join_scores_to_requests, join_feature_blocks
from clickodds.operators.narrowing import downcast_columns
from clickodds.operators.sequences import SequenceMeasure, add_sequence_features
from clickodds.operators.skew import MIN_HEAVY_ROWS_SETTING
from clickodds.presets import STANDARD_FEATURES, FeatureSpec
from clickodds.sources.literals import create_local_df
from tests.helpers import SECONDS_PER_DAY, assert_same_rows, session_settings

COLUMNS = (
    "instance_id long, user_id long, item_id long, shop_id long, item_brand_id long, "
    "day int, second int, item_price_level int, is_trade int"
)
NAMES = [column.split()[0] for column in COLUMNS.split(", ")]

# Within day 7, click 5 is first in file order but last by timestamp; clicks 7 and 8 tie on timestamp.
WORKED_EXAMPLE = [
    (1, 1, 10, 100, 5, 0, 3600, 2, 1),
    (2, 1, 10, 100, 5, 4, 3600, 4, 0),
    (3, 1, 11, 100, 5, 5, 0, 9, 1),
    (4, 2, 12, 101, -1, 6, 86399, 3, None),
    (5, 3, 12, 101, -1, 7, 50000, 7, None),
    (6, 1, 10, 100, 5, 7, 36000, 6, 1),
    (7, 1, 10, 100, 5, 7, 100, 2, 0),
    (8, 1, 11, 100, 5, 7, 100, 4, 0),
    (9, 2, 12, 101, -1, 7, 35999, 3, 0),
]


def create_click_log_df(spark, rows):
    timestamp = col("day").cast("long") * SECONDS_PER_DAY + col("second")
    return create_local_df(spark, rows, COLUMNS).withColumn(
        "context_timestamp", timestamp
    )


@pytest.fixture(scope="module")
def log(spark):
    return create_click_log_df(spark, WORKED_EXAMPLE)


def collect_feature_columns(df, *columns):
    sorted_table = df.orderBy("instance_id").select(*columns).toArrow()
    return sorted_table.to_pydict()


def test_standard_features_match_worked_example(log):
    expected = {
        "user_id_nextquery": [None, None, 0, 35900, None],
        "user_id_prevquery": [None, 35900, None, 0, None],
        "user_id_item_id_nextquery": [None, None, 35900, None, None],
        "user_id_by_context_timestamp_cumcount": [0, 2, 0, 1, 0],
        "user_idcount": [1, 3, 3, 3, 1],
        "user_id_2_query": [None, 1, 1, 1, 1],
        "user_id_2_conver": [None, 1, 1, 1, 0],
        "user_id_7_query": [None, 3, 3, 3, 1],
        "user_id_7_conver": [None, 2, 2, 2, 0],
        "user_id_item_id_2_query": [None, None, None, 1, 1],
        "user_id_item_id_7_query": [None, 2, 2, 1, 1],
        "item_brand_id_7_query": [1, 3, 3, 3, 1],
    }
    features_df = add_features(log)
    assert features_df.columns == log.columns + feature_columns()
    assert len(feature_columns()) == 56
    assert collect_feature_columns(features_df, *expected) == expected


def test_target_day_labels_do_not_leak_into_features(log):
    flipped_label = when(col("day") == 7, 1 - zeroifnull("is_trade")).otherwise(
        log.is_trade
    )
    assert_same_rows(
        add_features(log.withColumn("is_trade", flipped_label)).drop("is_trade"),
        add_features(log).drop("is_trade"),
    )


def reference_features(rows, spec):
    clicks = [dict(zip(NAMES, row, strict=True)) for row in rows]
    sort_columns = ["day", "second", *NAMES]
    clicks.sort(
        key=lambda click: [
            (click[name] is not None, click[name]) for name in sort_columns
        ]
    )
    for click in (click for click in clicks if click["day"] in spec.target_days):
        features = {}
        for keys in {*spec.sequence_keys, *spec.history_keys}:
            if any(click[key] is None for key in keys):
                continue
            name = "_".join(keys)
            group = [
                other
                for other in clicks
                if all(other[key] == click[key] for key in keys)
            ]
            same_day = [other for other in group if other["day"] == click["day"]]
            position = next(
                index for index, other in enumerate(same_day) if other is click
            )
            features[f"{name}_by_context_timestamp_cumcount"] = position
            features[f"{name}count"] = len(same_day)
            if position > 0:
                features[f"{name}_prevquery"] = (
                    click["second"] - same_day[position - 1]["second"]
                )
            if position + 1 < len(same_day):
                features[f"{name}_nextquery"] = (
                    same_day[position + 1]["second"] - click["second"]
                )
            for days in spec.lookbacks:
                labels = [
                    o["is_trade"] for o in group if 1 <= click["day"] - o["day"] <= days
                ]
                if labels:
                    features[f"{name}_{days}_query"] = len(labels)
                    features[f"{name}_{days}_conver"] = labels.count(1)
        yield (*click.values(), *(features.get(name) for name in feature_columns(spec)))


key_strategy = st.sampled_from([None, -1, -1, 1, 2])
click_strategy = st.tuples(
    st.integers(0, 2),
    *[key_strategy] * 4,
    st.sampled_from([2, 3, 5, 6, 7, 7, 7]),
    st.sampled_from([0, 1, 60, SECONDS_PER_DAY - 1]),
    st.just(1),
    st.sampled_from([None, 0, 1]),
)
click_log_strategy = st.lists(
    st.tuples(click_strategy, st.integers(1, 4)), min_size=25, max_size=60
)


@pytest.mark.parametrize("min_heavy_rows", [1, 1000])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(repeated_clicks=click_log_strategy)
def test_features_match_reference_implementation(
    spark, min_heavy_rows, repeated_clicks
):
    rows = [row for row, num_copies in repeated_clicks for _ in range(num_copies)]
    key_sets = (("user_id",), ("user_id", "item_id"), ("shop_id", "item_brand_id"))
    spec = FeatureSpec((5, 7), (1, 3), sequence_keys=key_sets, history_keys=key_sets)
    with session_settings(spark, {MIN_HEAVY_ROWS_SETTING: min_heavy_rows}):
        features_df = add_features(create_click_log_df(spark, rows), spec).drop(
            "context_timestamp"
        )
    assert_same_rows(features_df, reference_features(rows, spec))


def test_exact_duplicates_are_ordered_consistently_across_key_sets(
    spark, split_hot_keys
):
    duplicates_df = create_click_log_df(spark, [WORKED_EXAMPLE[5]] * 50)
    key_sets = [("user_id",), ("item_id",), ("shop_id",)]
    result = add_sequence_features(duplicates_df, key_sets, [SequenceMeasure.POSITION])
    assert_same_rows(
        result.drop(*duplicates_df.columns), [(n, n, n) for n in range(50)]
    )


def test_extra_columns_of_any_type_are_passed_through(log):
    extended_df = log.withColumn("notes", create_map(lit("id"), "instance_id"))
    features_df = add_features(extended_df, replace(STANDARD_FEATURES, history_keys=()))
    assert collect_feature_columns(features_df, col("notes")["id"].alias("id")) == {
        "id": [5, 6, 7, 8, 9]
    }


def test_trailing_window_includes_start_and_excludes_current_second(spark):
    events = [
        (0, 1),
        (0, 0),
        (1, None),
        (3599, 0),
        (3600, 1),
        (3601, 0),
        (7202, 0),
        (7202, 1),
    ]
    rows = [
        (n, 1, 1, 1, 1, 0, second, 1, label) for n, (second, label) in enumerate(events)
    ]
    result = add_trailing_counts(
        create_click_log_df(spark, rows), lit(True), [("user_id",)], hours=1
    )
    assert collect_feature_columns(result, "user_id_1h_query", "user_id_1h_conver") == {
        "user_id_1h_query": [None, None, 2, 3, 4, 3, None, None],
        "user_id_1h_conver": [None, None, 1, 1, 1, 1, None, None],
    }


def test_downcast_overflows_become_null_and_are_counted(spark):
    df = create_local_df(
        spark,
        [(32767, 2**31 - 1, 2.0**24 + 1), (32768, 2**31, 1e39), (None, None, None)],
        "a long, b long, c double",
    )
    downcast_df = downcast_columns(
        df, {"a": ShortType(), "b": IntegerType(), "c": FloatType()}
    )
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "smallint",
        "int",
        "float",
        "int",
    ]
    assert_same_rows(
        downcast_df,
        [(32767, 2**31 - 1, 2.0**24, 0), (None, None, None, 3), (None, None, None, 0)],
    )


def test_feature_blocks_are_joined_by_key_not_row_order(spark):
    left_df = create_local_df(spark, [(1, "a"), (2, "b")], "row long, x string")
    right_df = create_local_df(spark, [(3, 30), (2, 20)], "row long, y int")
    joined_df = join_feature_blocks([left_df, right_df], ["row"])
    assert_same_rows(joined_df, [(1, "a", None), (2, "b", 20), (3, None, 30)])
    with pytest.raises(ValueError, match="share columns"):
        join_feature_blocks([left_df, left_df], ["row"])


def test_score_join_keeps_all_requests_and_fans_out_on_duplicate_ids(spark):
    requests_df = create_local_df(spark, [(1,), (2,), (2,)], "instance_id long")
    scores_df = create_local_df(
        spark,
        [(2, 0.1), (2, 0.2), (3, 0.3)],
        "instance_id long, predicted_score double",
    )
    assert_same_rows(
        join_scores_to_requests(requests_df, scores_df),
        [(1, None), *[(2, 0.1), (2, 0.2)] * 2],
    )
