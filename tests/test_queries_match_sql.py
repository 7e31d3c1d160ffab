"""Compare every query that has an exact expected result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickodds.operators.joins import MAX_BROADCAST_ROWS_SETTING
from clickodds.operators.skew import MIN_HEAVY_ROWS_SETTING
from clickodds.queries import (
    checks,
    checks_sql,
    feature_table,
    feature_table_sql,
    lookback,
    lookback_sql,
    modelling,
    modelling_sql,
    same_day,
    same_day_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql, session_settings

REFERENCE_SQL_BY_QUERY = {
    checks.text_line_quarantine: checks_sql.QUARANTINED_LINES,
    checks.text_column_types: checks_sql.TEXT_COLUMN_TYPES,
    checks.log_column_profile: checks_sql.COLUMN_PROFILE,
    checks.repeated_instance_ids: checks_sql.DUPLICATE_IDS,
    checks.request_coverage_check: checks_sql.INVALID_REQUESTS,
    checks.level_code_check: checks_sql.LEVEL_CODES,
    checks.hourly_conversions: checks_sql.HOURLY_CONVERSIONS,
    same_day.time_to_next_event: same_day_sql.NEXT_GAPS,
    same_day.time_since_prev_event: same_day_sql.PREVIOUS_GAPS,
    same_day.occurrence_index: same_day_sql.POSITIONS,
    same_day.group_count: same_day_sql.GROUP_SIZES,
    same_day.group_nunique: same_day_sql.GROUP_DISTINCT_COUNTS,
    same_day.group_mean: same_day_sql.GROUP_MEANS,
    same_day.group_variance: same_day_sql.GROUP_VARIANCES,
    same_day.item_side_sequences: same_day_sql.ITEM_SIDE_SEQUENCES,
    same_day.user_gaps_across_days: same_day_sql.GAPS_ACROSS_DAYS,
    same_day.conversion_by_position: same_day_sql.CONVERSIONS_BY_POSITION,
    lookback.history_counts: lookback_sql.HISTORY_COUNTS,
    lookback.history_mean: lookback_sql.HISTORY_MEANS,
    lookback.history_variance: lookback_sql.HISTORY_VARIANCES,
    lookback.history_nunique: lookback_sql.HISTORY_DISTINCT_COUNTS,
    lookback.trailing_history: lookback_sql.TRAILING_COUNTS,
    lookback.history_coverage: lookback_sql.HISTORY_COVERAGE,
    lookback.daily_key_counts: lookback_sql.DAILY_KEY_COUNTS,
    lookback.history_from_daily_counts: lookback_sql.TOTALS_AFTER_BUSIEST_DATE,
    lookback.roll_history_forward: lookback_sql.NEXT_DAY_TOTALS,
    lookback.refresh_history_after_late_rows: lookback_sql.TOTALS_CHANGED_BY_LATE_ROWS,
    feature_table.build_features: feature_table_sql.FEATURE_TABLE,
    feature_table.add_history_stats_block: feature_table_sql.FEATURE_TABLE_WITH_STATISTICS,
    feature_table.backfill_features: feature_table_sql.FEATURES_OF_EVERY_DATE,
    feature_table.feature_max: feature_table_sql.FEATURE_MAXIMA,
    feature_table.cast_features: feature_table_sql.DOWNCAST_FEATURES,
    feature_table.training_matrix: feature_table_sql.TRAINING_MATRIX,
    feature_table.feature_profile_by_split: feature_table_sql.INPUT_PROFILE_BY_SPLIT,
    modelling.baseline_score_file: modelling_sql.FALLBACK_SCORES,
    modelling.baseline_log_loss: modelling_sql.RATE_PREDICTOR_LOSSES,
    streams.stream_prepare_log: streams_sql.CLEANED_CLICKS,
    streams.stream_daily_counts: streams_sql.DAILY_COUNTS,
    streams.stream_sequence_features: streams_sql.BACKWARD_LOOKING_FEATURES,
    streams.stream_history_lookup: streams_sql.REQUESTS_WITH_HISTORY,
    streams.stream_upsert_late_rows: streams_sql.LATEST_VERSIONS,
    steps.union_by_name: steps_sql.UNIONED_LOGS,
    steps.drop_columns: steps_sql.LOG_WITHOUT_LISTS,
    steps.decode_level: steps_sql.DECODED_LEVELS,
    steps.epoch_to_local_time: steps_sql.LOCAL_TIMES,
    steps.extract_day_hour: steps_sql.DAYS_AND_HOURS,
    steps.recode_day: steps_sql.DAY_NUMBERS,
    steps.label_encode: steps_sql.ENCODED_IDS,
    steps.label_encode_keep_missing: steps_sql.ENCODED_BRANDS,
    steps.filter_target_day: steps_sql.TARGET_DAY_CLICKS,
    steps.filter_lookback: steps_sql.LOOKBACK_CLICKS,
    steps.split_by_label: steps_sql.CLICKS_BY_LABEL,
    steps.split_by_hour: steps_sql.CLICKS_BY_HOUR,
    steps.select_features: steps_sql.INPUTS_AND_LABEL,
    steps.history_event_count: steps_sql.TWO_DAY_CLICKS,
    steps.history_conversion_count: steps_sql.WEEKLY_CONVERSIONS,
    steps.attach_aggregate: steps_sql.REQUESTS_WITH_SHOP_TOTALS,
    steps.combine_feature_blocks: steps_sql.USER_GAPS_AND_HISTORY,
    steps.align_scores: steps_sql.REQUESTS_WITH_SHOP_RATES,
}

LARGE_SCALE_CONF = {
    MIN_HEAVY_ROWS_SETTING: 2,
    MAX_BROADCAST_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(
    scope="module", params=["sample_tables", "messy_tables", "empty_tables"]
)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, using large-scale settings for messy tables."""
    data_dir = request.getfixturevalue(request.param)
    settings = LARGE_SCALE_CONF if request.param == "messy_tables" else {}
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_sql(query):
        assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir
        )

    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(compare_with_sql, query) for query in selected_queries
        }


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
