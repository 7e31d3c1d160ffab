"""DuckDB reference SQL for the log, plus fragments shared by the other SQL modules.

Key sets and columns are deliberately duplicated here so that tests catch mistakes in the presets.
"""

from collections.abc import Iterable

USER_KEYS = (
    "user_id",
    "user_id, item_id",
    "user_id, shop_id",
    "user_id, item_brand_id",
    "user_id, shop_id, item_brand_id",
)
ITEM_SIDE_KEYS = ("item_id", "shop_id", "item_brand_id", "shop_id, item_brand_id")
HISTORY_KEYS = (USER_KEYS[0], *ITEM_SIDE_KEYS, *USER_KEYS[1:])
ENTITY_COLUMNS = ("user_id", "item_id", "shop_id", "item_brand_id")
ID_COLUMNS = (
    "item_id",
    "item_brand_id",
    "item_city_id",
    "user_id",
    "context_id",
    "shop_id",
)
LEVEL_COLUMNS = (
    "user_age_level",
    "user_occupation_id",
    "user_star_level",
    "context_page_id",
    "shop_star_level",
)
LIST_COLUMNS = "item_category_list, item_property_list, predict_category_property"

LOCAL_TIME = "make_timestamp((context_timestamp + 28800) * 1000000)"
DAY_OF_MONTH = f"day({LOCAL_TIME})::INTEGER"
HOUR_OF_DAY = f"hour({LOCAL_TIME})::INTEGER"
CONVERSIONS = "count(*) FILTER (is_trade = 1)"

RAW_LOG = (
    "(FROM ad_train UNION ALL BY NAME FROM ad_test_a UNION ALL BY NAME FROM ad_test_b)"
)


def comma_join(parts: Iterable[str]) -> str:
    return ",\n".join(parts)


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(selects)


def column_prefix(keys: str) -> str:
    return keys.replace(", ", "_")


def key_set_literal(keys: str) -> str:
    return "'" + keys.replace(", ", "+") + "' AS key_set"


def keys_not_null(keys: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in keys.split(", "))


def decode_level(column: str) -> str:
    level_expr = f"substr({column}::VARCHAR, 3)::INTEGER"
    return f"CASE WHEN {column} = -1 THEN -1 WHEN {column} >= 100 THEN {level_expr} END"


def with_date_columns(source: str) -> str:
    """Return a subquery that adds the day number, hour and local date to `source`."""
    return f"""(
        SELECT *, {DAY_OF_MONTH} % 31 AS day, {HOUR_OF_DAY} AS hour,
               {LOCAL_TIME}::DATE AS local_date
        FROM {source})"""


def clean_log(source: str) -> str:
    """Return a subquery that drops list columns, decodes levels and adds day of month and hour."""
    decoded_levels = comma_join(
        f"{decode_level(name)} AS {name}" for name in LEVEL_COLUMNS
    )
    return f"""(
        SELECT * EXCLUDE ({LIST_COLUMNS}) REPLACE ({decoded_levels}),
               {DAY_OF_MONTH} AS day, {HOUR_OF_DAY} AS hour
        FROM {source})"""


def encode_id(column: str, order_by: str | None = None) -> str:
    """Return an expression that encodes an id as its zero-based dense rank over all rows."""
    is_missing = f"{column} IS NULL" + (
        f" OR {column} = -1" if column == "item_brand_id" else ""
    )
    rank = f"dense_rank() OVER (PARTITION BY {is_missing} ORDER BY {order_by or column}) - 1"
    return f"CASE WHEN {is_missing} THEN {column} ELSE {rank} END"


def prepare_log(source: str) -> str:
    encoded_ids = comma_join(f"{encode_id(name)} AS {name}" for name in ID_COLUMNS)
    return f"(SELECT * REPLACE ({encoded_ids}) FROM {clean_log(source)})"


LOG = with_date_columns(RAW_LOG)
TARGET_DAY = f"(FROM {LOG} WHERE day = 7)"

LATEST_DELIVERIES = """(
    SELECT *, count(*) OVER (PARTITION BY instance_id) AS versions FROM ad_late_rows
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY instance_id))"""

MERGED_LOG = f"""(
    FROM ad_train WHERE instance_id NOT IN (SELECT instance_id FROM ad_late_rows)
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivered_at, versions) FROM {LATEST_DELIVERIES})"""
