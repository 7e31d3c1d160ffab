"""Tests that incrementally maintained tables match the result of a full recomputation."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, dayofmonth

from clickodds.model.matrix import input_columns
from clickodds.operators.days import number_days
from clickodds.operators.key_totals import (
    compute_total_corrections,
    daily_counts,
    totals_from_daily_counts,
    window_totals,
)
from clickodds.operators.prepare import add_day_and_hour, add_local_date
from clickodds.plans.exports import export_in_time_order, export_training_matrix
from clickodds.plans.features import backfill
from clickodds.plans.history_store import HistoryTotals, write_daily_counts
from clickodds.plans.late_rows import TrainingLog
from clickodds.presets import FeatureSpec
from clickodds.schema import DELIVERY_SCHEMA
from clickodds.sources.stored import StoredTable
from tests.helpers import (
    SECONDS_PER_DAY,
    DAY_ZERO_TIMESTAMP,
    add_delivery_metadata,
    assert_same_rows,
    make_click,
    get_executed_plan,
    create_df,
    generate_messy_clicks,
    count_rows_on_disk,
    session_settings,
    crash_before_commit,
)

USER_FEATURES = FeatureSpec(sequence_keys=(("user_id",),), history_keys=(("user_id",),))


@pytest.fixture(scope="module")
def clicks(spark):
    in_first_ten_days = col("context_timestamp").between(
        DAY_ZERO_TIMESTAMP, DAY_ZERO_TIMESTAMP + 10 * SECONDS_PER_DAY
    )
    return create_df(spark, generate_messy_clicks(200, seed=11)).filter(
        in_first_ten_days
    )


@pytest.fixture(scope="module")
def numbered(clicks):
    return number_days(add_day_and_hour(clicks))


@pytest.fixture(scope="module")
def deliveries(spark):
    return create_df(
        spark,
        add_delivery_metadata(generate_messy_clicks(260, seed=12)[::4]),
        DELIVERY_SCHEMA,
    )


@pytest.fixture
def log(spark, tmp_path, clicks):
    training_log = TrainingLog(spark, f"{tmp_path}/log")
    training_log.replace(clicks)
    return training_log


def test_merge_is_order_independent_and_idempotent(
    spark, tmp_path, log, clicks, deliveries
):
    incremental_log = TrainingLog(spark, f"{tmp_path}/piecewise")
    incremental_log.replace(clicks)
    incremental_log.merge(deliveries.filter("delivery_id > 90"))
    incremental_log.merge(deliveries.filter("delivery_id <= 120"))
    version = incremental_log.table.version

    assert_same_rows(incremental_log.merge(deliveries), log.merge(deliveries))
    assert incremental_log.table.version == version


def test_merge_metadata_is_excluded_from_model_inputs(log, clicks):
    assert input_columns(log.read()) == input_columns(clicks)


def test_interrupted_merge_preserves_data_and_writes_only_changed_rows(spark, tmp_path):
    log = TrainingLog(spark, str(tmp_path))
    before_df = log.replace(
        create_df(
            spark, [make_click(1, day=1), make_click(1, day=2), make_click(2, day=3)]
        )
    )
    [unchanged_partition] = [
        folder for folder in log.table.folders() if folder.endswith("day=3")
    ]
    update_df = create_df(
        spark,
        add_delivery_metadata([make_click(1, day=5, user_id=None)]),
        DELIVERY_SCHEMA,
    )

    with crash_before_commit(str(tmp_path)):
        log.merge(update_df)
    log = TrainingLog(spark, str(tmp_path))
    assert_same_rows(log.read(), before_df)

    after_df = log.merge(update_df).select(
        "instance_id", "day", "user_id", "delivery_id"
    )
    assert_same_rows(after_df, [(1, 5, None, 0), (2, 3, 1, None)])
    # The failed merge and the retry each wrote one row.
    assert (
        unchanged_partition in log.table.folders()
        and count_rows_on_disk(tmp_path) == 3 + 2
    )


def test_refresh_does_not_shuffle_or_rewrite_unchanged_totals(spark, tmp_path):
    log = TrainingLog(spark, f"{tmp_path}/log")
    totals = HistoryTotals(spark, f"{tmp_path}/totals")
    log.replace(create_df(spark, [make_click(n, day=6, user_id=n) for n in range(50)]))
    old_totals_df = totals.follow(log, 7, USER_FEATURES)
    late_rows = [make_click(1, day=6, user_id=2), make_click(3, day=6, user_id=3)]
    log.merge(create_df(spark, add_delivery_metadata(late_rows), DELIVERY_SCHEMA))

    plan = get_executed_plan(
        compute_total_corrections(
            old_totals_df, *log.changes_since(1), 7, USER_FEATURES
        )
    )
    assert (
        "LeftSemi"
        in plan[: plan.index("FileScan")].rpartition("Exchange hashpartitioning")[2]
    )
    expected_changes = [("user_id", 1, 1, 0, None, None), ("user_id", 2, 1, 0, 2, 0)]
    assert_same_rows(totals.refresh(log), expected_changes)
    assert count_rows_on_disk(tmp_path / "totals") == 50 + 2
    assert_same_rows(totals.read(), window_totals(log.read(), 7, USER_FEATURES))


def test_advanced_totals_match_full_recomputation(spark, tmp_path, numbered):
    totals = HistoryTotals(spark, str(tmp_path))
    totals.replace(numbered, 6)
    for day in (7, 7, 12, 30):
        assert_same_rows(totals.advance(numbered, day), window_totals(numbered, day))
    assert totals.table.version == 4
    with pytest.raises(ValueError, match="already at day 30"):
        totals.advance(numbered, 8)


def test_totals_catch_up_after_multiple_merges(spark, tmp_path, log, deliveries):
    path = f"{tmp_path}/totals"
    HistoryTotals(spark, path).catch_up(log, 7)
    log.merge(deliveries.filter("delivery_id < 60"))
    assert not HistoryTotals(spark, path).refresh(log).isEmpty()

    log.merge(deliveries.filter("delivery_id < 120"))
    log.merge(deliveries)
    with crash_before_commit("/totals", after=1):
        HistoryTotals(spark, path).catch_up(log, 8)
    totals = HistoryTotals(spark, path)
    assert_same_rows(totals.catch_up(log, 8), window_totals(number_days(log.read()), 8))

    log.merge(deliveries)
    assert totals.refresh(log).isEmpty()


def test_refresh_rejects_replaced_log(spark, tmp_path, log, clicks):
    totals = HistoryTotals(spark, f"{tmp_path}/totals")
    totals.follow(log, 7)
    log.replace(clicks.limit(3))
    with pytest.raises(ValueError, match="started afresh"):
        totals.refresh(log)


def test_totals_from_daily_counts_match_window_totals(clicks, numbered):
    totals_df = totals_from_daily_counts(
        daily_counts(add_local_date(clicks)), date(2024, 2, 7)
    )
    assert_same_rows(totals_df, window_totals(numbered, 7))


def test_rerunning_a_date_overwrites_its_daily_counts(spark, tmp_path):
    def write_counts(days, dates=None):
        clicks_df = create_df(spark, [make_click(n, day) for n, day in enumerate(days)])
        counts_df = write_daily_counts(
            clicks_df, str(tmp_path), dates, USER_FEATURES.history_keys
        )
        return counts_df.select(dayofmonth("local_date"), "query_count")

    write_counts([1, 2, 3])
    assert_same_rows(write_counts([2, 2]), [(1, 1), (2, 2), (3, 1)])
    assert_same_rows(
        write_counts([1, 1, 2], [date(2024, 2, 1), date(2024, 2, 3)]), [(1, 2), (2, 2)]
    )


def test_interrupted_backfill_resumes_from_uncommitted_dates(spark, tmp_path, clicks):
    expected_df = backfill(clicks, f"{tmp_path}/whole", USER_FEATURES)
    path = f"{tmp_path}/resumed"
    with crash_before_commit("/resumed", after=1):
        backfill(clicks, path, USER_FEATURES)
    committed_partitions = StoredTable(spark, path).folders()
    assert len(committed_partitions) == 7

    assert_same_rows(backfill(clicks, path, USER_FEATURES), expected_df)
    assert set(committed_partitions) < set(StoredTable(spark, path).folders())


def test_backfill_crosses_month_boundary_and_recomputes_only_requested_dates(
    spark, tmp_path
):
    def run_backfill(days, recompute_dates=()):
        clicks_df = create_df(spark, [make_click(n, day) for n, day in enumerate(days)])
        features_df = backfill(clicks_df, str(tmp_path), USER_FEATURES, recompute_dates)
        return features_df.select("local_date", "user_id_2_query")

    leap_day = date(2024, 2, 29)
    march_first = date(2024, 3, 1)
    assert_same_rows(run_backfill([29, 30]), [(leap_day, None), (march_first, 1)])
    assert_same_rows(
        run_backfill([29, 29, 30], recompute_dates=[march_first]),
        [(leap_day, None), (march_first, 2)],
    )


def test_backfill_quarantines_undated_clicks(spark, tmp_path, caplog):
    clicks_df = create_df(
        spark, [make_click(1), make_click(2, context_timestamp=2**62)]
    )
    assert backfill(clicks_df, str(tmp_path), USER_FEATURES).count() == 1
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/undated").read(),
        clicks_df.filter("instance_id = 2"),
    )
    assert "1 clicks have no calendar date" in caplog.text


def test_backfill_rejects_resuming_with_different_feature_spec(spark, tmp_path):
    clicks_df = create_df(spark, [make_click(1)])
    backfill(clicks_df, str(tmp_path), USER_FEATURES)
    with pytest.raises(ValueError, match="other features or another UTC offset"):
        backfill(clicks_df, str(tmp_path))


def test_export_preserves_all_columns_and_sorts_by_time_across_files(
    spark, tmp_path, clicks
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        exported_df = export_in_time_order(clicks, str(tmp_path))
    assert_same_rows(exported_df.drop("day_position"), clicks)

    part_files = sorted(
        Path(StoredTable(spark, str(tmp_path)).folders()[0]).glob("part-*")
    )
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    sort_keys = [(row["context_timestamp"], row["instance_id"]) for row in rows]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)
    assert [row["day_position"] for row in rows] == list(range(len(rows)))


def test_exported_matrix_records_input_columns_and_distinguishes_null_from_unknown(
    spark, tmp_path
):
    rows = [
        make_click(1, second=35999, user_id=None, shop_score_service=-1.0),
        make_click(2, second=36000, shop_score_service=float("nan"), is_trade=1),
        make_click(3, is_trade=None),
    ]
    columns = [
        "instance_id",
        "context_timestamp",
        "shop_score_service",
        "user_id",
        "is_trade",
    ]
    matrix_df = export_training_matrix(
        add_day_and_hour(create_df(spark, rows).select(columns)), str(tmp_path)
    )

    assert StoredTable(spark, str(tmp_path)).marks["inputs"] == [
        "shop_score_service",
        "user_id",
    ]
    assert_same_rows(
        matrix_df.drop("context_timestamp"),
        [
            (1, "train", 0.0, [-1, -999]),
            (2, "validation", 1.0, [-999, 1]),
            (3, "score", None, [1, 1]),
        ],
    )
