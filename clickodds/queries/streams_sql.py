"""DuckDB SQL for the expected output tables of the streaming jobs."""

from clickodds.queries.inputs_sql import (
    CONVERSIONS,
    ENTITY_COLUMNS,
    LIST_COLUMNS,
    LATEST_DELIVERIES,
    RAW_LOG,
    USER_KEYS,
    clean_log,
    with_date_columns,
    union_all,
)
from clickodds.queries.lookback_sql import (
    count_features,
    previous_week_clicks,
    with_history,
)
from clickodds.queries.same_day_sql import (
    POSITION,
    PREVIOUS_GAP,
    with_click_order,
    sequence_features,
)

_BACKWARD_LOOKING_PAIRS = [
    (keys, measure) for measure in (PREVIOUS_GAP, POSITION) for keys in USER_KEYS
]

CLEANED_CLICKS = f"FROM {clean_log(RAW_LOG)}"

DAILY_COUNTS = union_all(
    f"""SELECT '{key}' AS key_column, {key} AS key_value, local_date, count(*) AS query_count,
               {CONVERSIONS} AS conver_count, max(context_timestamp) AS last_timestamp
        FROM {with_date_columns("ad_train")} WHERE {key} IS NOT NULL GROUP BY {key}, local_date"""
    for key in ENTITY_COLUMNS
)

BACKWARD_LOOKING_FEATURES = f"""
SELECT instance_id, context_timestamp, local_date,
       {sequence_features(_BACKWARD_LOOKING_PAIRS, within="local_date")}
FROM {with_click_order(with_date_columns("ad_train"))}"""

LATEST_VERSIONS = f"""
SELECT * EXCLUDE ({LIST_COLUMNS}, delivery_id, delivered_at, versions),
       delivery_id, delivered_at, versions
FROM {LATEST_DELIVERIES}"""

REQUESTS_WITH_HISTORY = with_history(
    "ad_test_b", previous_week_clicks(with_date_columns("ad_train")), count_features()
)
