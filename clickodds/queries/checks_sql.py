"""DuckDB reference SQL for the data quality checks."""

from clickodds.queries.inputs_sql import (
    CONVERSIONS,
    LEVEL_COLUMNS,
    LOG,
    RAW_LOG,
    TARGET_DAY,
    decode_level,
    comma_join,
    union_all,
)
from clickodds.schema import CLICK_SCHEMA

_TYPES = {field.name: field.dataType.simpleString() for field in CLICK_SCHEMA}
_INTEGER = "-?[0-9]+"
_DECIMAL = "-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?"


def _raw_field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], 'NULL')"


def _typed_field(name: str) -> str:
    raw_expr, dtype = _raw_field(name), _TYPES[name]
    if dtype == "string":
        return raw_expr
    pattern = _DECIMAL if dtype == "double" else _INTEGER
    cast_expr = f"TRY_CAST({raw_expr} AS {dtype})"
    return f"if(regexp_full_match({raw_expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


_LINES_WITH_HEADERS = """(
WITH split AS (
    SELECT *, regexp_extract_all(line_text, '[^ \\t\\r]+') AS fields FROM ad_text_lines),
headers AS (SELECT file_name, fields AS names FROM split WHERE line_no = 1)
FROM split JOIN headers USING (file_name))"""

CLASSIFIED_LINES = f"""(
WITH typed AS (
    SELECT *, {comma_join(f"{_typed_field(name)} AS {name}" for name in _TYPES)} FROM {_LINES_WITH_HEADERS})
SELECT * EXCLUDE (fields, names), CASE
    WHEN line_no = 1 THEN 'header'
    WHEN len(fields) = 0 THEN 'blank'
    WHEN len(fields) <> len(names) THEN 'field_count'
    WHEN {" OR ".join(f"{name} IS NULL AND {_raw_field(name)} IS NOT NULL" for name in _TYPES)}
        THEN 'bad_value'
    WHEN instance_id IS NULL OR context_timestamp IS NULL THEN 'missing_key'
    ELSE 'good' END AS status
FROM typed)"""

QUARANTINED_LINES = f"""
SELECT file_name, line_no, status AS reason, line_text
FROM {CLASSIFIED_LINES} WHERE status NOT IN ('header', 'blank', 'good')"""

TEXT_COLUMN_TYPES = f"""
WITH cells AS (
    SELECT unnest(names) AS column_name, unnest(fields) AS field, fields = names AS is_header
    FROM {_LINES_WITH_HEADERS} WHERE len(fields) = len(names)),
kinds AS (
    SELECT column_name, field, CASE
        WHEN is_header THEN NULL
        WHEN field = 'NULL' THEN 'null'
        WHEN regexp_full_match(field, '{_INTEGER}')
            THEN if(TRY_CAST(field AS BIGINT) IS NULL, 'text', 'integer')
        WHEN regexp_full_match(field, '{_DECIMAL}') AND isfinite(TRY_CAST(field AS DOUBLE))
            THEN 'decimal'
        ELSE 'text' END AS kind
    FROM cells)
SELECT column_name,
       count(*) FILTER (kind = 'null') AS null_fields,
       count(*) FILTER (kind = 'integer') AS integer_fields,
       count(*) FILTER (kind = 'decimal') AS decimal_fields,
       count(*) FILTER (kind = 'text') AS text_fields,
       CASE WHEN text_fields > 0 THEN 'string'
            WHEN bool_or(kind = 'integer' AND abs(TRY_CAST(field AS HUGEINT)) > {2**53})
                THEN 'bigint'
            WHEN decimal_fields > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM kinds GROUP BY column_name"""

COLUMN_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count,
               count(*) FILTER ({name} = -1) AS unknown_count,
               count(DISTINCT {name}) AS distinct_count
        FROM {table}"""
    for table in ("ad_train", "ad_test_a", "ad_test_b")
    for name, dtype in _TYPES.items()
    if dtype != "string" and (name != "is_trade" or table == "ad_train")
)

DUPLICATE_IDS = f"""
SELECT instance_id,
       {comma_join(
           f"(SELECT count(*) FROM ad_{log} t WHERE t.instance_id = v.instance_id) AS {log}_rows"
           for log in ("train", "test_a", "test_b")
       )},
       versions
FROM (SELECT instance_id, count(*) AS versions
      FROM (SELECT DISTINCT * FROM {RAW_LOG}) GROUP BY ALL) v
WHERE instance_id IN (SELECT instance_id FROM {RAW_LOG} GROUP BY 1 HAVING count(*) > 1)"""

INVALID_REQUESTS = f"""
WITH requested AS (SELECT instance_id, count(*) AS request_rows FROM ad_test_b GROUP BY ALL),
scorable AS (
    SELECT instance_id, count(*) AS n FROM {TARGET_DAY} WHERE is_trade IS NULL GROUP BY ALL)
SELECT instance_id, request_rows, coalesce(n, 0) AS scorable_rows,
       request_rows * coalesce(n, 1) AS output_rows,
       CASE WHEN n IS NULL THEN 'unscored' ELSE 'multiplied' END AS problem
FROM requested LEFT JOIN scorable USING (instance_id)
WHERE request_rows <> 1 OR n IS DISTINCT FROM 1"""

LEVEL_CODES = f"""
WITH codes AS ({union_all(
    f"SELECT '{name}' AS column_name, {name} AS raw_code, {decode_level(name)} AS decoded_level, "
    f"count(*) AS row_count FROM {RAW_LOG} WHERE {name} IS NOT NULL GROUP BY {name}"
    for name in LEVEL_COLUMNS
)})
SELECT *, EXISTS (
    FROM codes other
    WHERE other.column_name = codes.column_name AND other.decoded_level = codes.decoded_level
      AND other.raw_code <> codes.raw_code) AS collides
FROM codes"""

HOURLY_CONVERSIONS = f"""
SELECT local_date, hour, count(*) AS row_count, count(is_trade) AS labelled_rows,
       {CONVERSIONS} AS conversions, count(DISTINCT user_id) AS user_count,
       avg(is_trade) AS conversion_rate
FROM {LOG} GROUP BY ALL"""
