"""DuckDB reference SQL for the feature table and the results derived from it."""

from clickodds.queries.inputs_sql import (
    ENTITY_COLUMNS,
    LOG,
    RAW_LOG,
    USER_KEYS,
    comma_join,
    column_prefix,
    prepare_log,
)
from clickodds.queries.lookback_sql import (
    WEEKLY_DISTINCT_COUNTS,
    WEEKLY_MEANS,
    WEEKLY_VARIANCES,
    Feature,
    count_features,
    previous_week_clicks,
    with_history,
)
from clickodds.queries.same_day_sql import (
    NEXT_GAP,
    POSITION,
    PREVIOUS_GAP,
    SAME_DAY_FEATURES,
    SIZE,
    with_click_order,
    sequence_features_query,
    sequence_features,
)
from clickodds.schema import CLICK_SCHEMA, TEXT_COLUMNS

_ATTRIBUTE_COLUMNS = [
    name
    for name in CLICK_SCHEMA.names
    if name not in (*TEXT_COLUMNS, "instance_id", "context_timestamp", "is_trade")
]
_SAME_DAY_COLUMNS = [
    column_prefix(keys) + measure for keys, measure in SAME_DAY_FEATURES
]
_ENGINEERED_COLUMNS = _SAME_DAY_COLUMNS + [name for _, name, _ in count_features()]
MODEL_INPUTS = _ATTRIBUTE_COLUMNS + _ENGINEERED_COLUMNS

_SPLIT = "CASE WHEN is_trade IS NULL THEN 'score' WHEN hour < 10 THEN 'train' ELSE 'validation' END"

_MEASURE_TYPES = {
    NEXT_GAP: "FLOAT",
    PREVIOUS_GAP: "FLOAT",
    POSITION: "SMALLINT",
    SIZE: "INT",
}
_DOWNCAST_TYPES = {
    column_prefix(keys) + measure: dtype
    for measure, dtype in _MEASURE_TYPES.items()
    for keys in USER_KEYS
}


def _feature_table_query(*extra_features: Feature) -> str:
    ordered = with_click_order(
        "(FROM log WHERE day = 7)", [*ENTITY_COLUMNS, *_ATTRIBUTE_COLUMNS, "is_trade"]
    )
    clicks = f"(SELECT * EXCLUDE (serial), {sequence_features(SAME_DAY_FEATURES)} FROM {ordered})"
    query = with_history(
        clicks,
        previous_week_clicks("log"),
        [*count_features(), *extra_features],
        kept="c.*",
    )
    return f"WITH log AS MATERIALIZED {prepare_log(RAW_LOG)} FROM ({query})"


FEATURE_TABLE = _feature_table_query()

FEATURE_TABLE_WITH_STATISTICS = _feature_table_query(
    *WEEKLY_MEANS, *WEEKLY_VARIANCES, *WEEKLY_DISTINCT_COUNTS
)

FEATURES_OF_EVERY_DATE = with_history(
    f"(SELECT *, {sequence_features(SAME_DAY_FEATURES, 'local_date')} FROM {with_click_order(LOG)})",
    f"(SELECT * REPLACE (local_date + age::INTEGER AS local_date) FROM {LOG}, range(1, 8) r(age))",
    [(f"{keys}, local_date", name, expr) for keys, name, expr in count_features()],
    kept=comma_join(
        ["instance_id", "context_timestamp", "c.local_date", *_SAME_DAY_COLUMNS]
    ),
)

FEATURE_MAXIMA = f"""
SELECT unnest({_ENGINEERED_COLUMNS}) AS feature,
       unnest([{comma_join(f"max({name})" for name in _ENGINEERED_COLUMNS)}]) AS max_value
FROM ({FEATURE_TABLE})"""

DOWNCAST_FEATURES = f"""
SELECT instance_id, context_timestamp,
       {comma_join(f"TRY_CAST({name} AS {dtype}) AS {name}" for name, dtype in _DOWNCAST_TYPES.items())},
       {" + ".join(
           f"(f.{name} IS NOT NULL AND TRY_CAST(f.{name} AS {dtype}) IS NULL)::INTEGER"
           for name, dtype in _DOWNCAST_TYPES.items()
       )} AS overflowed
FROM ({sequence_features_query(SAME_DAY_FEATURES)}) f"""

TRAINING_MATRIX = f"""
SELECT instance_id, context_timestamp, {_SPLIT} AS split, is_trade::DOUBLE AS label,
       [{comma_join(f"coalesce({name}::DOUBLE, -999)" for name in MODEL_INPUTS)}] AS features
FROM ({FEATURE_TABLE})"""

INPUT_PROFILE_BY_SPLIT = f"""
SELECT split, feature, count(*) AS row_count, count(*) - count(x) AS null_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       var_samp(x) AS sample_variance
FROM (SELECT {_SPLIT} AS split, unnest({MODEL_INPUTS}) AS feature,
             unnest([{comma_join(f"{name}::DOUBLE" for name in MODEL_INPUTS)}]) AS x
      FROM ({FEATURE_TABLE}))
GROUP BY split, feature"""
