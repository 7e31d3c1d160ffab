"""Sequence features and group statistics computed over clicks that share a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickodds.operators.group_stats import Statistic, Wanted, add_group_stats
from clickodds.operators.reports import conversions_by_position
from clickodds.operators.sequences import (
    ALL_MEASURES,
    GAP_MEASURES,
    SequenceMeasure,
    add_sequence_features,
)
from clickodds.presets import ITEM_SIDE_KEYS, SEQUENCE_KEYS
from clickodds.queries.inputs import (
    select_added_columns,
    read_keyed_log,
    read_target_day,
)
from clickodds.schema import BRAND, ENTITY_COLUMNS, ID, ITEM, LABEL, SHOP, TIME, USER

PRICE = "item_price_level"
SALES = "item_sales_level"
SERVICE_RATING = "shop_score_service"

DISTINCT_COLUMNS = {
    (USER,): (ITEM, SHOP, BRAND),
    (USER, SHOP): (ITEM,),
    (ITEM,): (USER,),
    (SHOP,): (USER,),
    (BRAND,): (USER,),
}

MOMENT_COLUMNS = {
    (USER,): (PRICE, SERVICE_RATING),
    (USER, SHOP): (PRICE,),
    (SHOP,): (SALES,),
    (BRAND,): (PRICE,),
}


def _compute_user_sequences(
    clicks: DataFrame, measures: Sequence[SequenceMeasure]
) -> DataFrame:
    return select_added_columns(
        add_sequence_features(clicks, SEQUENCE_KEYS, measures), clicks
    )


def _compute_group_stats(
    spark: SparkSession, sf_dir: str, stats_spec: Wanted
) -> DataFrame:
    clicks = read_target_day(spark, sf_dir, PRICE, SALES, SERVICE_RATING)
    return select_added_columns(add_group_stats(clicks, stats_spec), clicks)


def time_to_next_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute seconds to the user's next same-day click, overall and per item, shop and brand."""
    return _compute_user_sequences(
        read_target_day(spark, sf_dir), [SequenceMeasure.NEXT_GAP]
    )


def time_since_prev_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute seconds since the user's previous same-day click, overall and per item, shop and brand."""
    return _compute_user_sequences(
        read_target_day(spark, sf_dir), [SequenceMeasure.PREVIOUS_GAP]
    )


def occurrence_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the user's earlier same-day clicks, overall and per item, shop and brand."""
    return _compute_user_sequences(
        read_target_day(spark, sf_dir), [SequenceMeasure.POSITION]
    )


def group_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the user's clicks over the whole day, overall and per item, shop and brand."""
    return _compute_user_sequences(
        read_target_day(spark, sf_dir), [SequenceMeasure.SIZE]
    )


def user_gaps_across_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute time gaps between each user's clicks over the full log, across day boundaries."""
    return _compute_user_sequences(read_keyed_log(spark, sf_dir), GAP_MEASURES)


def item_side_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute same-day time gaps, position and click count per item, shop and brand across all users."""
    clicks = read_target_day(spark, sf_dir)
    features = add_sequence_features(
        clicks, ITEM_SIDE_KEYS, tie_breakers=ENTITY_COLUMNS
    )
    feature_columns = [
        measure.column(keys) for keys in ITEM_SIDE_KEYS for measure in ALL_MEASURES
    ]
    return features.select(ID, TIME, *feature_columns)


def conversion_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute conversion rates by position (only, first, middle, last) to assess sequence features."""
    return conversions_by_position(read_target_day(spark, sf_dir, LABEL))


def group_nunique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the day's distinct items, shops and brands per user, and the distinct users of each."""
    return _compute_group_stats(spark, sf_dir, {Statistic.DISTINCT: DISTINCT_COLUMNS})


def group_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the day's mean price, sales level or rating per user, shop or brand."""
    return _compute_group_stats(spark, sf_dir, {Statistic.MEAN: MOMENT_COLUMNS})


def group_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the day's sample variance of price, sales level or rating per user, shop or brand."""
    return _compute_group_stats(spark, sf_dir, {Statistic.VARIANCE: MOMENT_COLUMNS})
