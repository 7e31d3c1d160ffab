"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickodds.operators.prepare import clean_clicks
from clickodds.plans.history_store import HistoryTotals
from clickodds.presets import TARGET_DAY
from clickodds.queries.inputs import (
    LATE_ROWS,
    LOG_TABLES,
    TEST_B,
    TRAIN,
    read_input,
    stream_input,
    with_day_numbers,
)
from clickodds.queries.modelling import query_settings
from clickodds.schema import ENTITY_COLUMNS
from clickodds.sources.scratch import new_scratch_path
from clickodds.sources.stored import StoredTable
from clickodds.streaming import clicks, requests


def _run_and_read_table(
    spark: SparkSession, query: StreamingQuery, table_path: str
) -> DataFrame:
    query.awaitTermination()
    return StoredTable(spark, table_path).read()


def stream_prepare_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the three raw logs into a cleaned click table and return it."""
    logs = [stream_input(spark, sf_dir, name) for name in LOG_TABLES]
    path = new_scratch_path(spark, "clicks")
    clicks.start_click_cleaning(logs, path).awaitTermination()
    return spark.read.schema(clean_clicks(logs[0]).schema).parquet(path)


def stream_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate streamed clicks into daily click and conversion counts per user, item, shop and brand."""
    path = new_scratch_path(spark, "daily-counts")
    query = clicks.start_daily_counts(stream_input(spark, sf_dir, TRAIN), path)
    return _run_and_read_table(spark, query, path)


def stream_sequence_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each streamed click's time since the previous click and its position within the day."""
    path = new_scratch_path(spark, "sequences")
    query = clicks.start_sequence_features(stream_input(spark, sf_dir, TRAIN), path)
    return _run_and_read_table(spark, query, path).drop(*ENTITY_COLUMNS)


def stream_upsert_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert a stream of late-arriving rows and return the latest version of each click."""
    path = new_scratch_path(spark, "late-rows")
    query = clicks.start_upserting(stream_input(spark, sf_dir, LATE_ROWS), path)
    return _run_and_read_table(spark, query, path)


def stream_history_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich streamed requests with the 36 history counts precomputed from the training log."""
    totals_path = new_scratch_path(spark, "totals")
    output_path = new_scratch_path(spark, "enriched-requests")
    history = with_day_numbers(read_input(spark, sf_dir, TRAIN))
    HistoryTotals(spark, totals_path).replace(history, TARGET_DAY)
    query = requests.start_history_lookup(
        stream_input(spark, sf_dir, TEST_B), totals_path, output_path
    )
    return _run_and_read_table(spark, query, output_path).drop(*ENTITY_COLUMNS)


def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score streamed requests with a model that uses only features available at click time."""
    scorer_path = new_scratch_path(spark, "scorer")
    output_path = new_scratch_path(spark, "scores")
    requests.publish_scorer(
        read_input(spark, sf_dir, TRAIN), scorer_path, query_settings(spark)
    )
    query = requests.start_scoring(
        stream_input(spark, sf_dir, TEST_B), scorer_path, output_path
    )
    return _run_and_read_table(spark, query, output_path)
