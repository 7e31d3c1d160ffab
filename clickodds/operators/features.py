"""Build the feature table: target-day clicks with their sequence and history features."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickodds.functions.keys import distinct_key_columns
from clickodds.operators.days import filter_to_day
from clickodds.operators.group_stats import add_history_stats
from clickodds.operators.history import add_history_counts, history_columns
from clickodds.operators.sequences import add_sequence_features, sequence_columns
from clickodds.presets import STANDARD_FEATURES, FeatureSpec
from clickodds.schema import DAY, LABEL, scalar_columns
from clickodds.sources.scratch import checkpoint


def feature_columns(spec: FeatureSpec = STANDARD_FEATURES) -> list[str]:
    """Return the engineered feature names in table order."""
    return [*sequence_columns(spec.sequence_keys), *history_columns(spec)]


def add_features(
    log: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    day_column: str = DAY,
    checkpoint_targets: bool = False,
) -> DataFrame:
    """Return the target-day clicks with their original columns and every feature in `spec`.

    `day_column` is an integer day index. Sequences never cross day boundaries, and history uses
    earlier days only, so no feature leaks labels from the click's own day.

    Sequence features take several passes over the target days. Set `checkpoint_targets` if the log
    is not partitioned by day, as each pass would otherwise scan the full log.
    """
    target_df = log.filter(col(day_column).isin(*spec.target_days))
    if checkpoint_targets:
        target_df = checkpoint(target_df)
    if spec.sequence_keys:
        # Break ties on column values so the result is independent of row order. The label comes
        # last, so it only orders rows that are otherwise identical.
        non_label_columns = [name for name in scalar_columns(log) if name != LABEL]
        target_df = add_sequence_features(
            target_df,
            spec.sequence_keys,
            within=[day_column],
            tie_breakers=[
                *distinct_key_columns(spec.sequence_keys),
                *non_label_columns,
                LABEL,
            ],
        )
    return add_history_counts(target_df, log, spec, day_column)


def add_features_and_statistics(
    log: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Run `add_features`, then add the optional statistics over each day's longest lookback."""
    features_df = checkpoint(add_features(log, spec))
    max_lookback = max(spec.lookbacks)
    daily_dfs = (
        add_history_stats(filter_to_day(features_df, day), log, day, max_lookback)
        for day in spec.target_days
    )
    return reduce(lambda left, right: left.union(right), daily_dfs)
