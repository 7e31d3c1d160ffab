"""Individual pipeline steps, exposed as queries so that each one's output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickodds.functions.local_time import day_number, local_day, local_timestamp
from clickodds.model import matrix
from clickodds.model.baselines import score_by_historical_rate
from clickodds.operators import joins
from clickodds.operators.days import filter_to_lookback, filter_to_day
from clickodds.operators.encoding import (
    KEEP_UNKNOWN_COLUMNS,
    build_dictionaries,
    encode_ids,
)
from clickodds.operators.history import (
    CLICKS_SUFFIX,
    CONVERSIONS_SUFFIX,
    add_history_counts,
    history_column,
)
from clickodds.operators.key_totals import attach_totals, window_totals
from clickodds.operators.ordering import with_position
from clickodds.operators.prepare import (
    add_day_and_hour,
    decode_levels,
    drop_text_columns,
    union_logs,
)
from clickodds.operators.sequences import GAP_MEASURES, add_sequence_features
from clickodds.plans.exports import DAY_POSITION
from clickodds.presets import HISTORY_KEYS, LOOKBACK_DAYS, TARGET_DAY, FeatureSpec
from clickodds.queries.feature_table import build_features
from clickodds.queries.inputs import (
    LOG_TABLES,
    TEST_B,
    select_added_columns,
    read_input,
    read_keyed_log,
    read_log,
    read_target_day,
)
from clickodds.schema import (
    BRAND,
    DAY,
    ENTITY_COLUMNS,
    HOUR,
    ID,
    ID_COLUMNS,
    LABEL,
    LEVEL_COLUMNS,
    SHOP,
    TIME,
    USER,
)

SHORT_WINDOW, LONG_WINDOW = LOOKBACK_DAYS


def union_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the three raw logs by column name, with null labels for the test logs."""
    return union_logs([read_input(spark, sf_dir, name) for name in LOG_TABLES])


def drop_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the log's three list columns so that they are pruned from the scan."""
    return drop_text_columns(read_log(spark, sf_dir))


def decode_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip the prefixes from each click's five level codes."""
    return decode_levels(read_log(spark, sf_dir)).select(ID, *LEVEL_COLUMNS)


def epoch_to_local_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each click's epoch timestamp to local time."""
    return read_log(spark, sf_dir).select(
        ID, TIME, local_timestamp(TIME).alias("local_time")
    )


def extract_day_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each click's local day of the month and hour."""
    return add_day_and_hour(read_log(spark, sf_dir)).select(ID, TIME, DAY, HOUR)


def recode_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each click's day of the month to a day number that sorts the 31st before the 1st."""
    return read_log(spark, sf_dir).select(
        ID, TIME, day_number(local_day(TIME)).alias(DAY)
    )


def _read_encoded_log(
    spark: SparkSession, sf_dir: str, columns: list[str]
) -> DataFrame:
    log = read_log(spark, sf_dir).select(ID, *columns)
    return encode_ids(log, build_dictionaries(log, columns), columns)


def label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode by rank the id columns that treat the unknown sentinel as a regular value."""
    return _read_encoded_log(
        spark, sf_dir, [name for name in ID_COLUMNS if name not in KEEP_UNKNOWN_COLUMNS]
    )


def label_encode_keep_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode each click's brand by rank, keeping unknown brands as -1."""
    return _read_encoded_log(spark, sf_dir, list(KEEP_UNKNOWN_COLUMNS))


def filter_target_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the keys and labels of the target day's clicks."""
    return filter_to_day(read_keyed_log(spark, sf_dir), TARGET_DAY)


def filter_lookback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the keys and labels of the clicks in the week before the target day."""
    return filter_to_lookback(read_keyed_log(spark, sf_dir), TARGET_DAY, LONG_WINDOW)


def _union_splits(splits: tuple[DataFrame, DataFrame], *split_names: str) -> DataFrame:
    first_df, second_df = (
        df.select(ID, TIME, LABEL, lit(name).alias(matrix.SPLIT))
        for df, name in zip(splits, split_names, strict=True)
    )
    return first_df.unionByName(second_df)


def split_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the target day's clicks into labelled rows for training and unlabelled rows for scoring."""
    splits = matrix.split_by_label(read_target_day(spark, sf_dir, LABEL))
    return _union_splits(splits, "labelled", "unlabelled")


def split_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the target day's labelled clicks into train and validation sets at the holdout hour."""
    splits = matrix.split_by_hour(read_target_day(spark, sf_dir, LABEL, HOUR))
    return _union_splits(splits, "train", "validation")


def select_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the 77 model input columns and the target column, aliased as ``label``."""
    features = build_features(spark, sf_dir)
    return features.select(*matrix.input_columns(features), col(LABEL).alias("label"))


def _compute_history_metric(
    spark: SparkSession, sf_dir: str, days: int, metric: str
) -> DataFrame:
    log = read_keyed_log(spark, sf_dir)
    features = add_history_counts(
        filter_to_day(log, TARGET_DAY), log, FeatureSpec(lookbacks=(days,))
    )
    return features.select(
        ID, TIME, *(history_column(keys, days, metric) for keys in HISTORY_KEYS)
    )


def history_event_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clicks per key in the two days before the target day."""
    return _compute_history_metric(spark, sf_dir, SHORT_WINDOW, CLICKS_SUFFIX)


def history_conversion_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count conversions per key in the week before the target day."""
    return _compute_history_metric(spark, sf_dir, LONG_WINDOW, CONVERSIONS_SUFFIX)


def attach_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join weekly totals to each request on one-, two- and three-column join keys."""
    key_sets = ((SHOP,), (SHOP, BRAND), (USER, SHOP, BRAND))
    spec = FeatureSpec(lookbacks=(LONG_WINDOW,), history_keys=key_sets)
    totals = window_totals(read_keyed_log(spark, sf_dir), TARGET_DAY, spec)
    requests = read_input(spark, sf_dir, TEST_B)
    return select_added_columns(attach_totals(requests, totals, spec), requests)


def combine_feature_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build user gap and history features separately, then join them on position within the day.

    Click ids are not unique, so the row position is used as the join key.
    """
    sort_columns = [TIME, ID, *ENTITY_COLUMNS]
    clicks = with_position(
        read_target_day(spark, sf_dir, DAY), sort_columns, DAY_POSITION
    )
    gaps = add_sequence_features(
        clicks, [(USER,)], GAP_MEASURES, tie_breakers=[DAY_POSITION]
    )
    spec = FeatureSpec(history_keys=((USER,),))
    history = add_history_counts(clicks, read_keyed_log(spark, sf_dir), spec)
    blocks = [gaps.drop(*ENTITY_COLUMNS, DAY), history.drop(*sort_columns, DAY)]
    return joins.join_feature_blocks(blocks, [DAY_POSITION])


def align_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join scores to requests by id, using the shop's weekly conversion rate as the score."""
    log = read_keyed_log(spark, sf_dir)
    _, unlabelled = matrix.split_by_label(filter_to_day(log, TARGET_DAY))
    scores = score_by_historical_rate(
        unlabelled, filter_to_lookback(log, TARGET_DAY, LONG_WINDOW), (SHOP,)
    )
    return joins.join_scores_to_requests(
        read_input(spark, sf_dir, TEST_B).select(ID), scores
    )
