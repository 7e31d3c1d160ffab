"""Jobs that build feature tables for the snapshot's target day or for every date in a longer log."""

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_date

from clickodds.concurrency import run_concurrently
from clickodds.functions.local_time import epoch_day, within_dates
from clickodds.model.setups import BASE_SETUP, Setup
from clickodds.operators.days import number_days
from clickodds.operators.encoding import build_dictionaries, encode_ids
from clickodds.operators.features import (
    add_features,
    add_features_and_statistics,
    feature_columns,
)
from clickodds.operators.prepare import add_local_date, clean_clicks
from clickodds.plans.snapshot import Snapshot
from clickodds.presets import STANDARD_FEATURES, UTC_OFFSET_HOURS, FeatureSpec
from clickodds.schema import LOCAL_DATE, TIME
from clickodds.sources.scratch import checkpoint
from clickodds.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# Each batch of dates also reads the lookback days before it. Larger batches reread less data;
# smaller ones lose less work if the job is interrupted.
DATES_PER_PASS = 7

_EPOCH_DAY = "_epoch_day"


def build_snapshot_features(
    spark: SparkSession,
    snapshot_path: str,
    spec: FeatureSpec = STANDARD_FEATURES,
    setup: Setup = BASE_SETUP,
) -> DataFrame:
    """Build the feature table for a stored snapshot, including any rows and columns `setup` adds.

    Only the required days are read.
    """
    if setup.extra_day is not None:
        if setup.extra_day >= min(spec.target_days):
            raise ValueError("the extra day must come before the target day")
        spec = replace(spec, target_days=(setup.extra_day, *spec.target_days))
    log = number_days(Snapshot(spark, snapshot_path).read())
    return (add_features_and_statistics if setup.history_stats else add_features)(
        log, spec
    )


def _build_standard_features(log: DataFrame) -> DataFrame:
    return add_features(log, checkpoint_targets=True)


def build_raw_log_features(
    raw_log: DataFrame,
    build_fn: Callable[[DataFrame], DataFrame] = _build_standard_features,
) -> DataFrame:
    """Build features from a raw log with `build_fn`, without writing a snapshot.

    Id encoding is one-to-one, so raw ids give the same features as a snapshot would. This is cheaper
    for a one-off table: only the output rows are encoded, and the dictionaries are built concurrently.
    """
    log = number_days(clean_clicks(raw_log))
    features_df, dictionaries = run_concurrently(
        log.sparkSession,
        [lambda: checkpoint(build_fn(log)), lambda: build_dictionaries(raw_log)],
    )
    return encode_ids(features_df, dictionaries)


def write_features(
    spark: SparkSession,
    snapshot_path: str,
    features_path: str,
    spec: FeatureSpec = STANDARD_FEATURES,
    setup: Setup = BASE_SETUP,
) -> DataFrame:
    """Overwrite the feature table at `features_path` and return the stored table."""
    features_df = build_snapshot_features(spark, snapshot_path, spec, setup)
    return StoredTable(spark, features_path).replace(features_df)


def backfill(
    log: DataFrame,
    features_path: str,
    spec: FeatureSpec = STANDARD_FEATURES,
    rebuild_dates: Collection[date] = (),
    dates_per_batch: int = DATES_PER_PASS,
    utc_offset_hours: float = UTC_OFFSET_HOURS,
) -> DataFrame:
    """Write features for every local date in `log` and return the stored table.

    Existing date partitions are skipped, so a rerun resumes an interrupted run. Partitions for
    `rebuild_dates` are recomputed and overwritten. Days are numbered from the epoch, so lookback
    windows cross month boundaries; the target days of `spec` are ignored. Clicks whose timestamp
    is outside the valid date range are quarantined in the ``undated`` table, with a warning.
    """
    table = StoredTable(log.sparkSession, features_path, [LOCAL_DATE])
    metadata = {"features": feature_columns(spec), "utc_offset_hours": utc_offset_hours}
    if table.exists and table.marks != metadata:
        raise ValueError(
            f"{features_path} was built with other features or another UTC offset"
        )
    dated_df = add_local_date(log, utc_offset_hours).withColumn(
        _EPOCH_DAY, unix_date(LOCAL_DATE)
    )
    log_dates = (
        dated_df.select(_EPOCH_DAY, col(LOCAL_DATE).cast("string")).distinct().collect()
    )
    if (None, None) in log_dates:
        undated_table = StoredTable(log.sparkSession, f"{features_path}/undated")
        undated_count = undated_table.replace(
            dated_df.filter(isnull(LOCAL_DATE)).select(log.columns)
        ).count()
        logger.warning(
            "%d clicks have no calendar date; they are in %s",
            undated_count,
            undated_table.path,
        )
    missing_dates = {
        (day, date_str)
        for day, date_str in log_dates
        if date_str and not table.has_partition([date_str])
    }
    pending_dates = sorted(
        missing_dates | {(epoch_day(day), str(day)) for day in rebuild_dates}
    )

    batches = list(batched(pending_dates, dates_per_batch))
    if not batches and not table.exists:
        # Create a table with the correct schema even if the log is empty.
        batches = [()]
    for batch in batches:
        days = tuple(day for day, _ in batch)
        first_day = min(days, default=0) - max(spec.lookbacks)
        last_day = max(days, default=0)
        input_df = dated_df.filter(
            within_dates(TIME, first_day, last_day, utc_offset_hours)
        )
        features_df = add_features(
            input_df, replace(spec, target_days=days), _EPOCH_DAY
        )
        table.replace_partitions(
            features_df.drop(_EPOCH_DAY),
            [[date_str] for _, date_str in batch],
            metadata,
        )
    return table.read()
