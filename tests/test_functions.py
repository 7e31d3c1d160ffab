from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from clickodds.functions.levels import decode_level
from clickodds.functions.local_time import (
    day_number,
    epoch_day,
    local_date,
    local_day,
    local_hour,
    local_timestamp,
    within_dates,
)
from clickodds.functions.outcomes import log_loss
from clickodds.sources.literals import create_local_df
from tests.helpers import get_executed_plan, session_settings


def evaluate_expression(spark, expression, values, data_type):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_decode_level_strips_first_two_digits(spark):
    levels = {
        -1: -1,
        100: 0,
        305: 5,
        1003: 3,
        4999: 99,
        5000: 0,
        12345: 345,
        2**31 - 1: 47483647,
    }
    assert evaluate_expression(spark, decode_level(col("x")), levels, "int") == list(
        levels.values()
    )


def test_decode_level_returns_null_for_invalid_codes(spark):
    codes = [None, 0, 7, 42, 99, -2, -1003]
    assert evaluate_expression(spark, decode_level(col("x")), codes, "int") == [
        None
    ] * len(codes)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/Los_Angeles"])
def test_local_time_ignores_session_time_zone(spark, zone):
    day = day_number(local_day("x"))
    time_parts = struct(local_timestamp("x"), local_date("x"), day, local_hour("x"))
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate_expression(
            spark, time_parts, [1706716799, 1706716800, -28801], "long"
        )
    assert [tuple(row) for row in actual] == [
        (datetime(2024, 1, 31, 23, 59, 59), date(2024, 1, 31), 0, 23),
        (datetime(2024, 2, 1, 0, 0, 0), date(2024, 2, 1), 1, 0),
        (datetime(1969, 12, 31, 23, 59, 59), date(1969, 12, 31), 0, 23),
    ]


def test_supports_negative_and_fractional_utc_offsets(spark):
    assert evaluate_expression(spark, local_hour("x", -3.5), [0, 1800], "long") == [
        20,
        21,
    ]


@pytest.mark.parametrize("offset", [8, -3.5])
def test_date_range_filter_ends_at_local_midnight_and_is_pushed_down(
    spark, tmp_path, offset
):
    spark.range(-300_000, 300_000).toDF("x").write.parquet(f"{tmp_path}/times")
    timestamps_df = spark.read.parquet(f"{tmp_path}/times")
    start_date = date(1969, 12, 31)
    end_date = date(1970, 1, 2)
    pushdown_df = timestamps_df.filter(
        within_dates("x", epoch_day(start_date), epoch_day(end_date), offset)
    )
    expected_df = timestamps_df.filter(
        local_date("x", offset).between(start_date, end_date)
    )
    aggregates = [F.min("x"), F.max("x"), count("x")]
    assert pushdown_df.agg(*aggregates).first() == expected_df.agg(*aggregates).first()
    assert "PushedFilters: [IsNotNull(x), GreaterThanOrEqual(x," in get_executed_plan(
        pushdown_df
    )


def test_local_day_returns_null_for_out_of_range_timestamps(spark):
    assert evaluate_expression(
        spark, local_day("x"), [2**63 - 1, 10**17], "long"
    ) == [None, None]


def test_log_loss_is_finite_for_confident_wrong_predictions(spark):
    losses = evaluate_expression(
        spark, log_loss(lit(True), col("x")), [0.8, 0.0, 1.0, None], "double"
    )
    assert losses == pytest.approx([0.2231435513, 34.5387764, 0, None])
