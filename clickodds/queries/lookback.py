"""Queries for lookback features and the persisted aggregates that back them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, mode

from clickodds.operators.days import in_lookback, filter_to_day
from clickodds.operators.group_stats import (
    HISTORY_STATISTICS,
    Statistic,
    add_history_stats,
)
from clickodds.operators.history import add_history_counts, add_trailing_counts
from clickodds.operators.key_totals import totals_from_daily_counts
from clickodds.operators.prepare import add_local_date, decode_levels
from clickodds.operators.reports import measure_history_coverage
from clickodds.plans.history_store import HistoryTotals, write_daily_counts
from clickodds.plans.late_rows import TrainingLog
from clickodds.presets import TARGET_DAY, FeatureSpec
from clickodds.queries.inputs import (
    LATE_ROWS,
    TRAIN,
    select_added_columns,
    read_input,
    read_keyed_log,
    read_log,
    with_day_numbers,
)
from clickodds.schema import DAY, ENTITY_COLUMNS, LOCAL_DATE
from clickodds.sources.scratch import new_scratch_path

DAYS_PER_WEEK = 7
TRAILING_DAYS = 2

TARGET_DATE_SETTING = "spark.clickodds.queryDate"


def _compute_weekly_statistic(
    spark: SparkSession, sf_dir: str, statistic: Statistic
) -> DataFrame:
    log_df = decode_levels(with_day_numbers(read_log(spark, sf_dir)))
    stats_spec = {statistic: HISTORY_STATISTICS[statistic]}
    stats_df = add_history_stats(
        filter_to_day(log_df, TARGET_DAY), log_df, TARGET_DAY, DAYS_PER_WEEK, stats_spec
    )
    return select_added_columns(stats_df, log_df)


def history_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 2- and 7-day click and conversion counts for each target-day click's nine key sets."""
    log_df = read_keyed_log(spark, sf_dir)
    return select_added_columns(
        add_history_counts(filter_to_day(log_df, TARGET_DAY), log_df), log_df
    )


def history_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return previous-week means describing user preferences and item, shop and brand audiences."""
    return _compute_weekly_statistic(spark, sf_dir, Statistic.MEAN)


def history_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return previous-week sample variances of the same columns as `history_mean`."""
    return _compute_weekly_statistic(spark, sf_dir, Statistic.VARIANCE)


def history_nunique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct items, shops and brands that the user clicked in the previous week."""
    return _compute_weekly_statistic(spark, sf_dir, Statistic.DISTINCT)


def trailing_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clicks and conversions by user, item, shop and brand in the 48 hours before each click."""
    is_target = col(DAY) == TARGET_DAY
    log_df = read_keyed_log(spark, sf_dir).filter(
        is_target | in_lookback(TARGET_DAY, TRAILING_DAYS)
    )
    key_sets = [(name,) for name in ENTITY_COLUMNS]
    return select_added_columns(
        add_trailing_counts(log_df, is_target, key_sets, 24 * TRAILING_DAYS), log_df
    )


def history_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure cold start via the share of target-day clicks with history, per key set and window."""
    return measure_history_coverage(read_keyed_log(spark, sf_dir), TARGET_DAY)


def daily_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return daily click and conversion counts per key, which roll up to any window."""
    return write_daily_counts(
        read_log(spark, sf_dir), new_scratch_path(spark, "daily-counts")
    )


def history_from_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the stored daily counts into per-key lookback totals for a target date.

    The date comes from `TARGET_DATE_SETTING` and defaults to the day after the log's busiest date.
    """
    if configured_date := spark.conf.get(TARGET_DATE_SETTING, None):
        target_date = date.fromisoformat(configured_date)
    else:
        busiest_date = (
            add_local_date(read_log(spark, sf_dir))
            .agg(mode(LOCAL_DATE, True))
            .first()[0]
        )
        target_date = (busiest_date or date.today()) + timedelta(days=1)
    return totals_from_daily_counts(daily_key_counts(spark, sf_dir), target_date)


def roll_history_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the target day's totals, advance them by one day and return the result."""
    log_df = read_keyed_log(spark, sf_dir)
    totals = HistoryTotals(spark, new_scratch_path(spark, "totals"))
    totals.replace(log_df, TARGET_DAY)
    return totals.advance(log_df, TARGET_DAY + 1)


def refresh_history_after_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge late clicks and label corrections, and return the keys whose weekly totals changed."""
    training_log = TrainingLog(spark, new_scratch_path(spark, "training-log"))
    training_log.replace(read_input(spark, sf_dir, TRAIN))
    totals = HistoryTotals(spark, new_scratch_path(spark, "totals"))
    totals.follow(training_log, TARGET_DAY, FeatureSpec(lookbacks=(DAYS_PER_WEEK,)))
    training_log.merge(read_input(spark, sf_dir, LATE_ROWS))
    return totals.refresh(training_log)
