"""DuckDB SQL for the expected results of the same-day queries, using one window per feature."""

from collections.abc import Iterable

from clickodds.queries.inputs_sql import (
    CONVERSIONS,
    ENTITY_COLUMNS,
    ITEM_SIDE_KEYS,
    LOG,
    TARGET_DAY,
    USER_KEYS,
    key_set_literal,
    comma_join,
    column_prefix,
    keys_not_null,
    union_all,
)

NEXT_GAP = "_nextquery"
PREVIOUS_GAP = "_prevquery"
POSITION = "_by_context_timestamp_cumcount"
SIZE = "count"

GAP_FEATURES = [
    (keys, measure) for measure in (NEXT_GAP, PREVIOUS_GAP) for keys in USER_KEYS
]
SAME_DAY_FEATURES = GAP_FEATURES + [
    (keys, measure) for keys in USER_KEYS for measure in (POSITION, SIZE)
]


def with_click_order(source: str, tie_breakers: Iterable[str] = ENTITY_COLUMNS) -> str:
    """Add a ``serial`` row number to `source`, ordered by timestamp, click id and `tie_breakers`."""
    order_by = comma_join(
        f"{c} NULLS FIRST" for c in ("context_timestamp", "instance_id", *tie_breakers)
    )
    return (
        f"(SELECT *, row_number() OVER (ORDER BY {order_by}) AS serial FROM {source})"
    )


def sequence_features(features: Iterable[tuple[str, str]], within: str = "") -> str:
    """Build the select list for ``(keys, measure)`` pairs over a `with_click_order` source."""
    columns = []
    for keys, measure in features:
        partition_by = f"PARTITION BY {keys}" + (f", {within}" if within else "")
        expr = {
            NEXT_GAP: f"lead(context_timestamp) OVER ({partition_by} ORDER BY serial) - context_timestamp",
            PREVIOUS_GAP: f"context_timestamp - lag(context_timestamp) OVER ({partition_by} ORDER BY serial)",
            POSITION: f"row_number() OVER ({partition_by} ORDER BY serial) - 1",
            SIZE: f"count(*) OVER ({partition_by})",
        }[measure]
        columns.append(
            f"CASE WHEN {keys_not_null(keys)} THEN {expr} END AS {column_prefix(keys)}{measure}"
        )
    return comma_join(columns)


def sequence_features_query(
    features: Iterable[tuple[str, str]], source: str = TARGET_DAY
) -> str:
    return f"""
        SELECT instance_id, context_timestamp, {sequence_features(features)}
        FROM {with_click_order(source)}"""


def _group_statistic(
    agg_template: str, suffix: str, pairs: Iterable[tuple[str, str]]
) -> str:
    columns = comma_join(
        f"""CASE WHEN {keys_not_null(keys)} THEN {agg_template.format(column)} OVER (PARTITION BY {keys}) END
            AS {column_prefix(keys)}_by_{column}_{suffix}"""
        for keys, column in pairs
    )
    return f"SELECT instance_id, context_timestamp, {columns} FROM {TARGET_DAY}"


_MOMENT_PAIRS = (
    ("user_id", "item_price_level"),
    ("user_id", "shop_score_service"),
    ("user_id, shop_id", "item_price_level"),
    ("shop_id", "item_sales_level"),
    ("item_brand_id", "item_price_level"),
)
_DISTINCT_PAIRS = (
    ("user_id", "item_id"),
    ("user_id", "shop_id"),
    ("user_id", "item_brand_id"),
    ("user_id, shop_id", "item_id"),
    ("item_id", "user_id"),
    ("shop_id", "user_id"),
    ("item_brand_id", "user_id"),
)

NEXT_GAPS = sequence_features_query((keys, NEXT_GAP) for keys in USER_KEYS)
PREVIOUS_GAPS = sequence_features_query((keys, PREVIOUS_GAP) for keys in USER_KEYS)
POSITIONS = sequence_features_query((keys, POSITION) for keys in USER_KEYS)
GROUP_SIZES = sequence_features_query((keys, SIZE) for keys in USER_KEYS)
GAPS_ACROSS_DAYS = sequence_features_query(GAP_FEATURES, LOG)
ITEM_SIDE_SEQUENCES = sequence_features_query(
    (keys, measure)
    for keys in ITEM_SIDE_KEYS
    for measure in (NEXT_GAP, PREVIOUS_GAP, POSITION, SIZE)
)

GROUP_DISTINCT_COUNTS = _group_statistic(
    "count(DISTINCT {})", "countuniq", _DISTINCT_PAIRS
)
GROUP_MEANS = _group_statistic("avg({})", "mean", _MOMENT_PAIRS)
GROUP_VARIANCES = _group_statistic("var_samp({})", "var", _MOMENT_PAIRS)

CONVERSIONS_BY_POSITION = union_all(
    f"""SELECT {key_set_literal(keys)}, place, count(*) AS labelled_rows, {CONVERSIONS} AS conversions,
               avg(is_trade) AS conversion_rate
        FROM (SELECT is_trade, CASE WHEN count(*) OVER same_key = 1 THEN 'only'
                                    WHEN serial = min(serial) OVER same_key THEN 'first'
                                    WHEN serial = max(serial) OVER same_key THEN 'last'
                                    ELSE 'middle' END AS place
              FROM {with_click_order(TARGET_DAY, ["is_trade"])} WHERE {keys_not_null(keys)}
              WINDOW same_key AS (PARTITION BY {keys}))
        WHERE is_trade IS NOT NULL GROUP BY place"""
    for keys in USER_KEYS
)
