"""DuckDB SQL for the expected results of the data preparation queries."""

from clickodds.queries.inputs_sql import (
    DAY_OF_MONTH,
    ID_COLUMNS,
    LIST_COLUMNS,
    MERGED_LOG,
    RAW_LOG,
    TARGET_DAY,
    clean_log,
    encode_id,
    comma_join,
    prepare_log,
    union_all,
)

_FIRST_TWO_LOGS = "(FROM ad_train UNION ALL BY NAME FROM ad_test_a)"


def _dictionaries_query(source: str) -> str:
    return union_all(
        f"""SELECT DISTINCT '{name}' AS column_name, {name} AS raw_id, {encode_id(name)} AS code
            FROM {source} WHERE {name} IS NOT NULL"""
        for name in ID_COLUMNS
    )


def _saved_code(name: str) -> str:
    return (
        f"(SELECT code FROM saved WHERE column_name = '{name}' AND raw_id = b.{name})"
    )


def _unseen_flag(name: str) -> str:
    return f"(b.{name} IS NOT NULL AND {_saved_code(name)} IS NULL)::INTEGER"


PREPARED_LOG = f"FROM {prepare_log(RAW_LOG)}"

TARGET_DAY_RAW_IDS = (
    f"SELECT instance_id, context_timestamp, {comma_join(ID_COLUMNS)} FROM {TARGET_DAY}"
)

ID_DICTIONARIES = _dictionaries_query(RAW_LOG)

ENCODED_WITH_SAVED_DICTIONARIES = f"""
WITH saved AS ({_dictionaries_query(_FIRST_TWO_LOGS)} UNION SELECT 'item_brand_id', -1, -1)
SELECT instance_id, context_timestamp, {comma_join(f"{_saved_code(name)} AS {name}" for name in ID_COLUMNS)},
       {" + ".join(map(_unseen_flag, ID_COLUMNS))} AS unseen_ids
FROM ad_test_b b"""

APPENDED_SNAPSHOT = f"""
WITH arrivals AS (
    SELECT *, 0 AS arrival FROM {_FIRST_TWO_LOGS}
    UNION ALL BY NAME SELECT *, 1 AS arrival FROM ad_test_b),
first_seen AS (
    SELECT *, {comma_join(f"min(arrival) OVER (PARTITION BY {name}) AS since_{name}" for name in ID_COLUMNS)}
    FROM {clean_log("arrivals")})
SELECT * EXCLUDE (arrival, {comma_join(f"since_{name}" for name in ID_COLUMNS)})
         REPLACE ({comma_join(encode_id(name, f"since_{name}, {name}") + f" AS {name}" for name in ID_COLUMNS)})
FROM first_seen"""

LOG_AFTER_LATE_ROWS = f"""
SELECT * EXCLUDE ({LIST_COLUMNS}, delivery_id), {DAY_OF_MONTH} AS day, delivery_id
FROM {MERGED_LOG}"""

TARGET_DAY_POSITIONS = f"""
SELECT row_number() OVER (ORDER BY context_timestamp, instance_id) - 1 AS day_position,
       instance_id, context_timestamp
FROM {TARGET_DAY}"""
