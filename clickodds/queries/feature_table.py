"""Queries that build, export and profile the full feature table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickodds.model.matrix import SPLIT, add_split, input_columns, split_by_label
from clickodds.operators.features import (
    add_features,
    add_features_and_statistics,
    feature_columns,
)
from clickodds.operators.narrowing import column_maxima
from clickodds.operators.reports import profile_features
from clickodds.operators.sequences import add_sequence_features
from clickodds.plans.exports import export_training_matrix, export_downcast_features
from clickodds.plans.features import backfill, build_raw_log_features
from clickodds.presets import SEQUENCE_KEYS
from clickodds.queries.inputs import read_keyed_log, read_log, read_target_day
from clickodds.schema import DAY, ID, LOCAL_DATE, TIME
from clickodds.sources.scratch import new_scratch_path


def labelled_features(
    spark: SparkSession,
    sf_dir: str,
    feature_fn: Callable[[DataFrame], DataFrame] = add_features,
) -> DataFrame:
    """Return the labelled feature rows. Unlabelled clicks still contribute to the feature values."""
    return build_raw_log_features(
        read_log(spark, sf_dir), lambda log_df: split_by_label(feature_fn(log_df))[0]
    )


def build_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the preprocessed target-day clicks with 20 same-day and 36 history features."""
    return build_raw_log_features(read_log(spark, sf_dir))


def add_history_stats_block(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table with the 41 optional weekly means, variances and distinct counts."""
    return build_raw_log_features(read_log(spark, sf_dir), add_features_and_statistics)


def backfill_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill and return the features for all dates, computed as of each click's own date."""
    backfilled_df = backfill(
        read_keyed_log(spark, sf_dir).drop(DAY), new_scratch_path(spark, "backfill")
    )
    return backfilled_df.select(ID, TIME, LOCAL_DATE, *feature_columns())


def feature_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the maximum of each engineered feature, to check which downcasts are safe."""
    return column_maxima(add_features(read_keyed_log(spark, sf_dir)), feature_columns())


def cast_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return the downcast same-day features. Values that overflow become null."""
    features_df = add_sequence_features(read_target_day(spark, sf_dir), SEQUENCE_KEYS)
    return export_downcast_features(
        features_df, new_scratch_path(spark, "narrow-features")
    )


def training_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return the training, validation and scoring sets: 77 ordered inputs and the label."""
    return export_training_matrix(
        build_features(spark, sf_dir), new_scratch_path(spark, "matrix")
    )


def feature_profile_by_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each model input's distribution in the training, validation and scoring splits."""
    features_df = build_features(spark, sf_dir)
    return profile_features(
        add_split(features_df), input_columns(features_df), by=[SPLIT]
    )
