"""DuckDB reference SQL for the exact values that the sketches approximate."""

from collections.abc import Iterable

from clickodds.queries.feature_table_sql import FEATURE_TABLE
from clickodds.queries.inputs_sql import ENTITY_COLUMNS, ID_COLUMNS, LOG, comma_join


def _unpivot_ids(columns: Iterable[str]) -> str:
    return (
        f"(FROM {LOG} UNPIVOT INCLUDE NULLS (id FOR name IN ({comma_join(columns)})))"
    )


EXACT_ID_GROWTH = f"""
SELECT local_date, name, count(id) AS filled_rows, count(DISTINCT id) AS distinct_on_date,
       sum(count(DISTINCT id) FILTER (local_date = first_seen))
           OVER (PARTITION BY name ORDER BY local_date)::BIGINT AS distinct_so_far
FROM (SELECT *, min(local_date) OVER (PARTITION BY name, id) AS first_seen FROM {_unpivot_ids(ID_COLUMNS)})
GROUP BY local_date, name"""

EXACT_AUDIENCES = f"""
SELECT name, id, days, count(*) AS query_count, count(DISTINCT user_id) AS users
FROM {_unpivot_ids(ENTITY_COLUMNS[1:])} JOIN (VALUES (2), (7)) w(days) ON 7 - day BETWEEN 1 AND days
WHERE id IS NOT NULL GROUP BY ALL"""

LABELLED_FEATURE_ROWS = f"FROM ({FEATURE_TABLE}) WHERE is_trade IS NOT NULL"

EXACT_KEY_FREQUENCIES = f"""
SELECT name, id, (SELECT count(*) FROM {LOG}) AS log_rows, count(*) AS key_rows
FROM {_unpivot_ids(ENTITY_COLUMNS)} WHERE id IS NOT NULL GROUP BY name, id"""
