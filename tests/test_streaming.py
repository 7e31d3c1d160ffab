"""Streaming tests covering out-of-order data, multiple micro-batches and crash recovery."""

from functools import partial

import pytest
from pyspark.sql.functions import avg, col, lit

from clickodds.model.boosting import BoostingSettings
from clickodds.plans.history_store import HistoryTotals
from clickodds.queries import streams, streams_sql
from clickodds.queries.inputs import with_day_numbers
from clickodds.queries.inputs_sql import with_date_columns
from clickodds.schema import (
    CLICK_SCHEMA,
    DELIVERY_SCHEMA,
    ENTITY_COLUMNS,
    UNLABELLED_SCHEMA,
)
from clickodds.sources.stored import StoredTable, read_table
from clickodds.streaming import clicks, requests
from clickodds.streaming.runtime import read_parquet_stream
from clickodds.streaming.text_files import start_text_ingest
from tests.helpers import (
    add_delivery_metadata,
    to_text_lines,
    assert_matches_sql,
    assert_same_rows,
    make_click,
    get_data_dir,
    create_df,
    generate_messy_clicks,
    count_rows_on_disk,
    run_sql,
    crash_after_commit,
    crash_before_commit,
    write_parquet,
    write_tables,
    write_text,
)

CLICKS = generate_messy_clicks(240, seed=21)
REQUESTS = generate_messy_clicks(45, seed=22)


def run_with_crashes(
    spark, tmp_path, rows, schema, start_query, between_runs=lambda: None
):
    """Stream `rows` as three files, crashing once after a commit and once before one."""

    def run_stream():
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/in", schema, files_per_batch=1
        )
        start_query(stream_df, table_path=f"{tmp_path}/out").awaitTermination()

    write_parquet(tmp_path / "in/0.parquet", rows[1::3], schema)
    with crash_after_commit("/out"):
        run_stream()
    between_runs()
    write_parquet(tmp_path / "in/1.parquet", rows[2::3], schema)
    write_parquet(tmp_path / "in/2.parquet", rows[0::3], schema)
    with crash_before_commit("/out", after=1):
        run_stream()
    run_stream()
    return read_table(spark, f"{tmp_path}/out")


def test_daily_counts_include_late_clicks(spark, tmp_path):
    counts_df = run_with_crashes(
        spark, tmp_path, CLICKS, CLICK_SCHEMA, clicks.start_daily_counts
    )
    assert_matches_sql(
        counts_df, streams_sql.DAILY_COUNTS, write_tables(tmp_path, train=CLICKS)
    )


def test_late_clicks_update_sequence_features_of_subsequent_clicks(
    spark, tmp_path, split_hot_keys
):
    features_df = run_with_crashes(
        spark, tmp_path, CLICKS, CLICK_SCHEMA, clicks.start_sequence_features
    )
    data_dir = write_tables(tmp_path, train=CLICKS)
    assert_matches_sql(
        features_df.drop(*ENTITY_COLUMNS),
        streams_sql.BACKWARD_LOOKING_FEATURES,
        data_dir,
    )


def test_upsert_never_overwrites_newer_version_with_older(spark, tmp_path):
    deliveries = add_delivery_metadata(CLICKS)
    latest_df = run_with_crashes(
        spark, tmp_path, deliveries, DELIVERY_SCHEMA, clicks.start_upserting
    )
    assert_matches_sql(
        latest_df,
        streams_sql.LATEST_VERSIONS,
        write_tables(tmp_path, late_rows=deliveries),
    )


def test_late_click_rewrites_only_rows_at_or_after_its_timestamp(spark, tmp_path):
    def process_batch(name, rows):
        write_parquet(tmp_path / f"in/{name}.parquet", rows)
        stream_df = read_parquet_stream(spark, f"{tmp_path}/in", CLICK_SCHEMA)
        clicks.start_sequence_features(stream_df, f"{tmp_path}/out").awaitTermination()

    process_batch("first", [make_click(n, second=10 * n) for n in range(40)])
    process_batch("late", [make_click(99, second=383)])
    assert count_rows_on_disk(tmp_path / "out") == 40 + 2
    tail_df = read_table(spark, f"{tmp_path}/out").filter("instance_id >= 38")
    assert_same_rows(
        tail_df.select(
            "instance_id", "user_id_prevquery", "user_id_by_context_timestamp_cumcount"
        ),
        [(38, 10, 38), (99, 3, 39), (39, 7, 40)],
    )


@pytest.mark.parametrize(
    ("start", "most_rows"),
    [
        (clicks.start_upserting, 100),
        (clicks.start_daily_counts, 4 * 100),
        (clicks.start_sequence_features, 3 * 100),
    ],
)
def test_sparse_update_batch_writes_only_changed_rows(
    spark, tmp_path, start, most_rows
):
    def process_batch(ids_df):
        row_id = col("id")
        template = add_delivery_metadata([make_click(0)])[0]
        columns = {field.name: lit(template[field.name]) for field in DELIVERY_SCHEMA}
        columns |= {
            "instance_id": row_id,
            "user_id": row_id % 50_000,
            "item_id": row_id,
        }
        batch_df = ids_df.withColumns(columns).to(DELIVERY_SCHEMA)
        batch_df.write.mode("append").parquet(f"{tmp_path}/in")
        stream_df = read_parquet_stream(spark, f"{tmp_path}/in", DELIVERY_SCHEMA)
        start(stream_df, f"{tmp_path}/out").awaitTermination()
        return count_rows_on_disk(tmp_path / "out")

    initial_count = process_batch(spark.range(100_000))
    assert (
        100_000
        <= initial_count
        < process_batch(spark.range(0, 100_000, 1001))
        <= initial_count + most_rows
    )


def test_query_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream_df = read_parquet_stream(spark, f"{tmp_path}/in", DELIVERY_SCHEMA)
    query = clicks.start_upserting(
        stream_df, f"{tmp_path}/out", every="100 milliseconds"
    )
    try:
        for i, row in enumerate(
            add_delivery_metadata([make_click(1), make_click(1, is_trade=1)])
        ):
            write_parquet(tmp_path / "unfinished.parquet", [row], DELIVERY_SCHEMA)
            (tmp_path / "unfinished.parquet").rename(tmp_path / f"in/{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out").select("is_trade", "versions"), [(1, 2)]
    )


def test_daily_counts_are_correct_without_broadcast_joins(
    spark, tmp_path, no_broadcasts
):
    counts_df = run_with_crashes(
        spark, tmp_path, CLICKS, CLICK_SCHEMA, clicks.start_daily_counts
    )
    assert_matches_sql(
        counts_df, streams_sql.DAILY_COUNTS, write_tables(tmp_path, train=CLICKS)
    )


def test_restart_with_missing_checkpoint_raises(spark, tmp_path):
    write_parquet(tmp_path / "in/0.parquet", CLICKS)
    StoredTable(spark, f"{tmp_path}/out").replace(spark.range(1), {"stream_batch": 0})
    stream_df = read_parquet_stream(spark, f"{tmp_path}/in", CLICK_SCHEMA)
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        clicks.start_daily_counts(stream_df, f"{tmp_path}/out")


def test_cleaned_clicks_are_appended_exactly_once(spark, tmp_path):
    for part in range(2):
        write_parquet(tmp_path / f"train/{part}.parquet", CLICKS[part::2])
        write_parquet(
            tmp_path / f"test/{part}.parquet", REQUESTS[part::2], UNLABELLED_SCHEMA
        )
        log_streams = [
            read_parquet_stream(spark, f"{tmp_path}/train", CLICK_SCHEMA),
            read_parquet_stream(spark, f"{tmp_path}/test", UNLABELLED_SCHEMA),
        ]
        clicks.start_click_cleaning(log_streams, f"{tmp_path}/out").awaitTermination()
    data_dir = write_tables(tmp_path, train=CLICKS, test_b=REQUESTS)
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/out"), streams_sql.CLEANED_CLICKS, data_dir
    )


def test_history_lookup_stays_pinned_to_initial_snapshot(spark, tmp_path):
    history_df = with_day_numbers(create_df(spark, CLICKS))
    totals = HistoryTotals(spark, f"{tmp_path}/totals")
    totals.replace(history_df, 7)
    start_query = partial(
        requests.start_history_lookup, totals_path=f"{tmp_path}/totals"
    )
    advance_totals = partial(totals.advance, history_df, 8)
    enriched_df = run_with_crashes(
        spark, tmp_path, REQUESTS, UNLABELLED_SCHEMA, start_query, advance_totals
    )
    data_dir = write_tables(tmp_path, train=CLICKS, test_b=REQUESTS)
    assert_matches_sql(
        enriched_df.drop(*ENTITY_COLUMNS), streams_sql.REQUESTS_WITH_HISTORY, data_dir
    )


def test_scores_are_unaffected_by_batching_or_republished_model(spark, tmp_path):
    def publish_model(train_rows):
        settings = BoostingSettings(rounds=2, min_leaf_rows=3)
        requests.publish_scorer(
            create_df(spark, train_rows), f"{tmp_path}/scorer", settings
        )

    publish_model(CLICKS)
    start_query = partial(requests.start_scoring, scorer_path=f"{tmp_path}/scorer")
    write_parquet(tmp_path / "all/0.parquet", REQUESTS, UNLABELLED_SCHEMA)
    single_batch_df = read_parquet_stream(spark, f"{tmp_path}/all", UNLABELLED_SCHEMA)
    start_query(single_batch_df, table_path=f"{tmp_path}/expected").awaitTermination()

    republish_model = partial(publish_model, REQUESTS)
    scores_df = run_with_crashes(
        spark, tmp_path, REQUESTS, UNLABELLED_SCHEMA, start_query, republish_model
    )
    assert_same_rows(scores_df, read_table(spark, f"{tmp_path}/expected"))
    assert scores_df.count() == len(REQUESTS)
    assert scores_df.select("predicted_score").distinct().count() > 3


def test_mean_streaming_score_is_close_to_conversion_rate(spark):
    data_dir = get_data_dir("sf0.01")
    scores_df = streams.stream_score_requests(spark, data_dir)
    expected_requests = run_sql(
        "SELECT instance_id, context_timestamp FROM ad_test_b", data_dir
    )
    assert_same_rows(scores_df.dropna().drop("predicted_score"), expected_requests)
    rate = run_sql(
        f"SELECT avg(is_trade) FROM {with_date_columns('ad_train')} WHERE day = 7",
        data_dir,
    )[0][0]
    assert scores_df.agg(avg("predicted_score")).first()[0] == pytest.approx(
        rate.as_py(), rel=0.5
    )


def test_text_files_are_ingested_exactly_once_when_parts_span_batches(spark, tmp_path):
    def run_ingest():
        start_text_ingest(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", 2
        ).awaitTermination()

    train_rows = [
        make_click(1, is_trade=1),
        make_click(1, is_trade=1),
        make_click(2),
        make_click(3, is_trade=None),
    ]
    # The last two lines are synthetic: one blank and one malformed.
    lines = [*to_text_lines(train_rows, CLICK_SCHEMA.names), "\r", "cut short"]
    for part in range(3):
        write_text(tmp_path / f"in/train/[mon] day*/{part}", lines[3 * part :][:3])
    with crash_before_commit("/ledger"):
        run_ingest()
    write_text(
        tmp_path / "in/test_b/b.txt",
        to_text_lines([make_click(4)], UNLABELLED_SCHEMA.names[::-1]),
    )
    write_text(tmp_path / "in/test_a/header.txt", lines[:1])
    with crash_after_commit("/ledger"):
        run_ingest()
    run_ingest()

    assert_same_rows(
        read_table(spark, f"{tmp_path}/out/ledger"),
        [
            ("train", "[mon] day*", 4, 1, 1, 3, 2),
            ("test_b", "b.txt", 1, 0, 0, 0, 0),
            ("test_a", "header.txt", 0, 0, 0, 0, 0),
        ],
    )
    ingested_df = read_table(spark, f"{tmp_path}/out/clicks").select(
        *CLICK_SCHEMA.names
    )
    assert_same_rows(
        ingested_df, create_df(spark, [*train_rows, make_click(4, is_trade=None)])
    )
    quarantined_df = read_table(spark, f"{tmp_path}/out/quarantine").select(
        "line_no", "line_text"
    )
    assert_same_rows(quarantined_df, [(7, "cut short")])
