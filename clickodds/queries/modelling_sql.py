"""DuckDB SQL for the baseline predictors, which require no training."""

from clickodds.queries.inputs_sql import (
    CONVERSIONS,
    ENTITY_COLUMNS,
    LOG,
    TARGET_DAY,
    with_date_columns,
    union_all,
)


def requests_scored_by_past_rate(key: str) -> str:
    return f"""
        WITH rates AS (
            SELECT {key}, {CONVERSIONS} / count(*) AS predicted_score
            FROM {LOG} WHERE day <= 6 GROUP BY {key}),
        scores AS (
            SELECT instance_id, predicted_score
            FROM {TARGET_DAY} LEFT JOIN rates USING ({key}) WHERE is_trade IS NULL)
        SELECT instance_id, predicted_score FROM ad_test_b LEFT JOIN scores USING (instance_id)"""


def _log_loss_query(predictor: str, score_expr: str) -> str:
    return f"""
        SELECT '{predictor}' AS predictor, count(*) AS validation_rows, avg(p) AS mean_score,
               avg(-ln(CASE WHEN is_trade = 1 THEN clipped ELSE 1 - clipped END)) AS log_loss
        FROM (SELECT *, CASE WHEN p < 1e-15 THEN 1e-15 WHEN p > 1 - 1e-15 THEN 1 - 1e-15 ELSE p END
                        AS clipped
              FROM (SELECT is_trade, {score_expr} AS p FROM labelled v WHERE hour >= 10))"""


_BASE_RATE = "(SELECT avg(is_trade) FROM labelled WHERE hour < 10)"
_PREDICTORS = {"constant": _BASE_RATE} | {
    key: f"""coalesce((SELECT (sum(t.is_trade) + 20 * {_BASE_RATE}) / (count(*) + 20)
                       FROM labelled t WHERE t.hour < 10 AND t.{key} = v.{key}), {_BASE_RATE})"""
    for key in ENTITY_COLUMNS
}

FALLBACK_SCORES = requests_scored_by_past_rate("item_id")

RATE_PREDICTOR_LOSSES = f"""
WITH labelled AS (FROM {with_date_columns("ad_train")} WHERE day = 7 AND is_trade IS NOT NULL)
{union_all(_log_loss_query(predictor, score_expr) for predictor, score_expr in _PREDICTORS.items())}"""
