"""Baseline predictors that need no training, used as benchmarks and when no model is available."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull, lit, try_divide, when

from clickodds.functions.outcomes import is_converted, log_loss
from clickodds.operators.joins import lookup_each
from clickodds.schema import ENTITY_COLUMNS, ITEM, SCORE, KeySet
from clickodds.sources.literals import create_local_df

# Smoothing strength: the number of pseudo-clicks at the global rate added to each key.
PRIOR_CLICKS = 20


def score_by_historical_rate(
    df: DataFrame, history: DataFrame, keys: KeySet = (ITEM,)
) -> DataFrame:
    """Score each row with its key's conversion rate in `history`, or null for an unseen key."""
    rates = history.groupBy(*keys).agg(avg(is_converted().cast("double")).alias(SCORE))
    return lookup_each(df, {keys: rates})


def compare_rate_predictors(
    train: DataFrame,
    validation: DataFrame,
    columns: Sequence[str] = ENTITY_COLUMNS,
    prior_clicks: float = PRIOR_CLICKS,
) -> DataFrame:
    """Compute the validation loss of the global training rate and of each column's smoothed rate.

    All validation clicks with the same key get the same prediction, so both sets are aggregated to
    four counts per key, which avoids a click-level join.
    """
    global_rate = lit(train.agg(avg(is_converted().cast("double"))).first()[0]).cast(
        "double"
    )
    predictors = ["constant", *columns]
    is_train = col("trains")
    is_conversion = col("conversion")
    key_counts = (
        train.withColumn("trains", lit(True))
        .unionByName(validation.withColumn("trains", lit(False)))
        .withColumns({"constant": lit(None), "conversion": is_converted()})
        .unpivot(["trains", "conversion"], predictors, "predictor", "key")
        .groupBy("predictor", "key")
        .agg(
            count_if(is_train).alias("seen"),
            count_if(is_train & is_conversion).alias("seen_conversions"),
            count_if(~is_train).alias("clicks"),
            count_if(~is_train & is_conversion).alias("conversions"),
        )
    )
    smoothed_rate = (col("seen_conversions") + prior_clicks * global_rate) / (
        col("seen") + prior_clicks
    )
    score = when(isnull("key"), global_rate).otherwise(smoothed_rate)
    clicks = col("clicks")
    conversions = col("conversions")
    loss = conversions * log_loss(lit(True), score)
    loss += (clicks - conversions) * log_loss(lit(False), score)

    # Keep every predictor in the report even when both inputs are empty.
    placeholder_df = create_local_df(
        train.sparkSession,
        [(name, 0) for name in predictors],
        "predictor string, clicks long",
    )
    return (
        key_counts.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("predictor")
        .agg(
            F.sum(clicks).alias("validation_rows"),
            try_divide(F.sum(clicks * score), F.sum(clicks)).alias("mean_score"),
            try_divide(F.sum(loss), F.sum(clicks)).alias("log_loss"),
        )
    )
