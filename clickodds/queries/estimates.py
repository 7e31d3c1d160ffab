"""Approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from clickodds.model.boosting import DEFAULT_SETTINGS
from clickodds.model.matrix import input_columns
from clickodds.operators import sketches
from clickodds.operators.prepare import add_local_date
from clickodds.plans.history_store import write_audience_sketches
from clickodds.presets import TARGET_DAY
from clickodds.queries.feature_table import labelled_features
from clickodds.queries.inputs import read_keyed_log, read_log
from clickodds.sources.scratch import new_scratch_path


def approx_id_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality and daily growth of the id dictionaries before building them."""
    return sketches.estimate_id_growth(add_local_date(read_log(spark, sf_dir)))


def approx_history_nunique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users per item, shop and brand in each window from stored daily sketches."""
    sketches_df = write_audience_sketches(
        read_keyed_log(spark, sf_dir), new_scratch_path(spark, "audiences")
    )
    return sketches.estimate_audiences(sketches_df, TARGET_DAY)


def approx_feature_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the edges of 255 equal-frequency bins per model input over the labelled clicks."""
    labelled_df = labelled_features(spark, sf_dir)
    return sketches.estimate_bin_edges(
        labelled_df, input_columns(labelled_df), DEFAULT_SETTINGS.bins
    )


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users, items, shops and brands that account for at least 1% of rows, such as crawlers."""
    return sketches.estimate_hot_keys(read_log(spark, sf_dir))
