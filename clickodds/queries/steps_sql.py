"""DuckDB SQL for the expected results of the individual pipeline steps."""

from clickodds.queries.feature_table_sql import FEATURE_TABLE, MODEL_INPUTS
from clickodds.queries.inputs_sql import (
    ENTITY_COLUMNS,
    LEVEL_COLUMNS,
    LIST_COLUMNS,
    LOCAL_TIME,
    LOG,
    RAW_LOG,
    TARGET_DAY,
    clean_log,
    comma_join,
    prepare_log,
)
from clickodds.queries.lookback_sql import (
    count_features,
    target_day_history_query,
    previous_week_clicks,
    with_history,
)
from clickodds.queries.modelling_sql import requests_scored_by_past_rate
from clickodds.queries.same_day_sql import (
    NEXT_GAP,
    PREVIOUS_GAP,
    with_click_order,
    sequence_features,
)

_CLICK_COLUMNS = "instance_id, context_timestamp"
_KEYED_LOG = (
    f"SELECT {_CLICK_COLUMNS}, {comma_join(ENTITY_COLUMNS)}, is_trade, day FROM {LOG}"
)

UNIONED_LOGS = f"FROM {RAW_LOG}"
LOG_WITHOUT_LISTS = f"SELECT * EXCLUDE ({LIST_COLUMNS}) FROM {RAW_LOG}"
DECODED_LEVELS = (
    f"SELECT instance_id, {comma_join(LEVEL_COLUMNS)} FROM {clean_log(RAW_LOG)}"
)
LOCAL_TIMES = f"SELECT {_CLICK_COLUMNS}, {LOCAL_TIME} AS local_time FROM {RAW_LOG}"
DAYS_AND_HOURS = f"SELECT {_CLICK_COLUMNS}, day, hour FROM {clean_log(RAW_LOG)}"
DAY_NUMBERS = f"SELECT {_CLICK_COLUMNS}, day FROM {LOG}"

ENCODED_IDS = f"""
SELECT instance_id, context_id, user_id, item_id, shop_id, item_city_id FROM {prepare_log(RAW_LOG)}"""
ENCODED_BRANDS = f"SELECT instance_id, item_brand_id FROM {prepare_log(RAW_LOG)}"

TARGET_DAY_CLICKS = f"{_KEYED_LOG} WHERE day = 7"
LOOKBACK_CLICKS = f"{_KEYED_LOG} WHERE day BETWEEN 0 AND 6"

CLICKS_BY_LABEL = f"""
SELECT {_CLICK_COLUMNS}, is_trade, if(is_trade IS NULL, 'unlabelled', 'labelled') AS split
FROM {TARGET_DAY}"""
CLICKS_BY_HOUR = f"""
SELECT {_CLICK_COLUMNS}, is_trade, if(hour < 10, 'train', 'validation') AS split
FROM {TARGET_DAY} WHERE is_trade IS NOT NULL"""

INPUTS_AND_LABEL = (
    f"SELECT {comma_join(MODEL_INPUTS)}, is_trade AS label FROM ({FEATURE_TABLE})"
)

TWO_DAY_CLICKS = target_day_history_query(
    count_features(lookbacks=[2], tallies=["query"])
)
WEEKLY_CONVERSIONS = target_day_history_query(
    count_features(lookbacks=[7], tallies=["conver"])
)

REQUESTS_WITH_SHOP_TOTALS = with_history(
    "ad_test_b",
    previous_week_clicks(LOG),
    count_features(
        ["shop_id", "shop_id, item_brand_id", "user_id, shop_id, item_brand_id"], [7]
    ),
)

_USER_GAPS = sequence_features([("user_id", NEXT_GAP), ("user_id", PREVIOUS_GAP)])
USER_GAPS_AND_HISTORY = with_history(
    f"(SELECT *, {_USER_GAPS} FROM {with_click_order(TARGET_DAY)})",
    previous_week_clicks(LOG),
    count_features(["user_id"]),
    kept=f"serial - 1 AS day_position, {_CLICK_COLUMNS}, user_id_nextquery, user_id_prevquery",
)

REQUESTS_WITH_SHOP_RATES = requests_scored_by_past_rate("shop_id")
