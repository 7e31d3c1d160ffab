"""DuckDB reference SQL for the lookback queries, each fully recomputed from the log."""

from collections.abc import Sequence

from clickodds.queries.inputs_sql import (
    CONVERSIONS,
    ENTITY_COLUMNS,
    HISTORY_KEYS,
    LOG,
    MERGED_LOG,
    RAW_LOG,
    TARGET_DAY,
    clean_log,
    with_date_columns,
    key_set_literal,
    comma_join,
    column_prefix,
    keys_not_null,
    union_all,
)

_AUDIENCE_COLUMNS = ("user_age_level", "user_star_level")
_MOMENT_COLUMNS = {
    "user_id": (
        "context_page_id",
        "item_collected_level",
        "item_price_level",
        "item_pv_level",
        "item_sales_level",
        "shop_review_num_level",
        "shop_review_positive_rate",
        "shop_score_delivery",
        "shop_score_service",
        "shop_score_description",
        "shop_star_level",
    ),
    "item_id": ("context_page_id", *_AUDIENCE_COLUMNS),
    "shop_id": ("context_page_id", *_AUDIENCE_COLUMNS),
    "item_brand_id": _AUDIENCE_COLUMNS,
}
_METRIC_EXPRESSIONS = {"query": "1", "conver": "coalesce(is_trade, 0)"}

# (grouping keys, column name, aggregate expression over the key's earlier clicks)
Feature = tuple[str, str, str]


def count_features(
    key_sets: Sequence[str] = HISTORY_KEYS,
    lookbacks: Sequence[int] = (2, 7),
    tallies: Sequence[str] = ("query", "conver"),
) -> list[Feature]:
    return [
        (
            keys,
            f"{column_prefix(keys)}_{days}_{metric}",
            f"(sum({_METRIC_EXPRESSIONS[metric]}) FILTER (age <= {days}))::BIGINT",
        )
        for days in lookbacks
        for keys in key_sets
        for metric in tallies
    ]


def _weekly_features(
    agg_template: str, suffix: str, columns_by_key: dict[str, tuple[str, ...]]
) -> list[Feature]:
    return [
        (key, f"{key}_{column}_7_{suffix}", agg_template.format(column))
        for key, columns in columns_by_key.items()
        for column in columns
    ]


WEEKLY_MEANS = _weekly_features("avg({})", "mean", _MOMENT_COLUMNS)
WEEKLY_VARIANCES = _weekly_features("var_samp({})", "var", _MOMENT_COLUMNS)
WEEKLY_DISTINCT_COUNTS = _weekly_features(
    "count(DISTINCT {})", "uniq", {"user_id": ENTITY_COLUMNS[1:]}
)


def previous_week_clicks(log: str) -> str:
    """Return a subquery for clicks on days 0 to 6, with ``age`` in days before the target day."""
    return f"(SELECT *, 7 - day % 31 AS age FROM {log} WHERE age BETWEEN 1 AND 7)"


def with_history(
    clicks: str,
    history: str,
    features: Sequence[Feature],
    kept: str = "c.instance_id, c.context_timestamp",
) -> str:
    """Return SQL left-joining `features` aggregated from `history` to the `kept` columns of `clicks`."""
    joins = []
    for keys in dict.fromkeys(keys for keys, _, _ in features):
        agg_exprs = comma_join(
            f"{expr} AS {name}"
            for feature_keys, name, expr in features
            if feature_keys == keys
        )
        alias = f"by_{column_prefix(keys)}"
        join_condition = " AND ".join(
            f"{alias}.{name} = c.{name}" for name in keys.split(", ")
        )
        subquery = f"(SELECT {keys}, {agg_exprs} FROM past GROUP BY {keys})"
        joins.append(f"LEFT JOIN {subquery} {alias} ON {join_condition}")
    return f"""
        WITH past AS MATERIALIZED {history}
        SELECT {kept}, {comma_join(name for _, name, _ in features)}
        FROM {clicks} c {" ".join(joins)}"""


def target_day_history_query(features: Sequence[Feature]) -> str:
    return with_history(TARGET_DAY, previous_week_clicks(clean_log(RAW_LOG)), features)


def _aggregate_per_key(
    columns: str, source: str, condition: str = "true", group: str = ""
) -> str:
    """Return SQL that aggregates `source` by each key set, with null for id columns outside the set."""
    selects = []
    for keys in HISTORY_KEYS:
        id_columns = comma_join(
            c if c in keys.split(", ") else f"NULL::BIGINT AS {c}"
            for c in ENTITY_COLUMNS
        )
        selects.append(
            f"""SELECT {key_set_literal(keys)}, {id_columns}, {columns} FROM {source}
                WHERE {keys_not_null(keys)} AND {condition} GROUP BY {keys} {group}"""
        )
    return union_all(selects)


def _weekly_totals(source: str) -> str:
    return _aggregate_per_key(
        f"count(*) AS query, {CONVERSIONS} AS conver",
        with_date_columns(source),
        "day <= 6",
    )


HISTORY_COUNTS = target_day_history_query(count_features())
HISTORY_MEANS = target_day_history_query(WEEKLY_MEANS)
HISTORY_VARIANCES = target_day_history_query(WEEKLY_VARIANCES)
HISTORY_DISTINCT_COUNTS = target_day_history_query(WEEKLY_DISTINCT_COUNTS)

_TRAILING_COLUMNS = comma_join(
    f"""CASE WHEN {key} IS NOT NULL THEN sum({expr}) OVER (
            PARTITION BY {key} ORDER BY context_timestamp
            RANGE BETWEEN 172800 PRECEDING AND 1 PRECEDING)::BIGINT END AS {key}_48h_{metric}"""
    for key in ENTITY_COLUMNS
    for metric, expr in _METRIC_EXPRESSIONS.items()
)
TRAILING_COUNTS = f"""
SELECT instance_id, context_timestamp, {_TRAILING_COLUMNS} FROM {LOG} QUALIFY day = 7"""

_CLICKS_WITH_HISTORY = with_history(
    TARGET_DAY, previous_week_clicks(LOG), count_features(), kept="c.*"
)
HISTORY_COVERAGE = f"WITH counted AS MATERIALIZED ({_CLICKS_WITH_HISTORY}) " + union_all(
    f"""SELECT {key_set_literal(keys)}, {days} AS lookback_days, count(*) AS target_rows,
               count(*) FILTER (NOT ({keys_not_null(keys)})) AS null_key_rows,
               count({column_prefix(keys)}_{days}_query) AS covered_rows,
               count(*) FILTER ({column_prefix(keys)}_{days}_conver > 0) AS converted_rows,
               covered_rows / nullif(target_rows, 0) AS coverage
        FROM counted"""
    for keys in HISTORY_KEYS
    for days in (2, 7)
)

DAILY_KEY_COUNTS = _aggregate_per_key(
    f"local_date, count(*) AS query_count, {CONVERSIONS} AS conver_count",
    LOG,
    group=", local_date",
)

_TOTALS_COLUMNS = comma_join(
    f"(sum({expr}) FILTER (age <= {days}))::BIGINT AS {metric}_{days}"
    for days in (2, 7)
    for metric, expr in _METRIC_EXPRESSIONS.items()
)

NEXT_DAY_TOTALS = _aggregate_per_key(
    _TOTALS_COLUMNS, f"(SELECT *, 8 - day AS age FROM {LOG})", "age BETWEEN 1 AND 7"
)

_BUSIEST_DATE = (
    f"(SELECT local_date FROM {LOG} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
)

TOTALS_AFTER_BUSIEST_DATE = _aggregate_per_key(
    _TOTALS_COLUMNS,
    f"(SELECT *, {_BUSIEST_DATE} + 1 - local_date AS age FROM {LOG})",
    "age BETWEEN 1 AND 7",
)

TOTALS_CHANGED_BY_LATE_ROWS = f"""
SELECT {comma_join(f"coalesce(o.{name}, n.{name}) AS {name}" for name in ("key_set", *ENTITY_COLUMNS))},
       o.query AS old_query, o.conver AS old_conver, n.query AS new_query, n.conver AS new_conver
FROM ({_weekly_totals("ad_train")}) o FULL JOIN ({_weekly_totals(MERGED_LOG)}) n
  ON {" AND ".join(f"o.{name} IS NOT DISTINCT FROM n.{name}" for name in ("key_set", *ENTITY_COLUMNS))}
WHERE o.query IS DISTINCT FROM n.query OR o.conver IS DISTINCT FROM n.conver"""
