"""Evaluate a delivered score file against outcomes observed later."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    try_divide,
    when,
    zeroifnull,
)

from clickodds.functions.outcomes import is_converted, log_loss
from clickodds.schema import HOUR, ID, LABEL, SCORE
from clickodds.sources.literals import create_local_df
from clickodds.sources.scratch import checkpoint

ALL = "all"

_COUNT_COLUMNS = ("graded_rows", "missing_rows", "conflicting_rows", "conversions")
_SUM_COLUMNS = (*_COUNT_COLUMNS, "score_sum", "loss_sum")


def evaluate_scores(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute coverage, log loss and exact AUC on labelled `outcomes`, overall and by hour.

    An outcome is graded if its id has exactly one distinct score, missing if it has none, and
    conflicting otherwise. Scores without an outcome are ignored. Both sides are aggregated by id
    before the join, so heavily duplicated ids do not cause skew.
    """
    score_bounds = scores.groupBy(ID).agg(
        F.min(SCORE).alias("lowest"), F.max(SCORE).alias("highest")
    )
    click_counts = outcomes.filter(isnotnull(LABEL)).groupBy(ID, HOUR, LABEL).count()
    score = when(col("lowest") == col("highest"), col("lowest"))
    row_count = col("count")
    metric_exprs = {
        "graded_rows": when(isnotnull(score), row_count),
        "missing_rows": when(isnull("lowest"), row_count),
        "conflicting_rows": when(col("lowest") < col("highest"), row_count),
        "conversions": when(isnotnull(score) & is_converted(), row_count),
        "score_sum": row_count * score,
        "loss_sum": row_count * log_loss(is_converted(), score),
    }
    metrics_by_score = (
        click_counts.join(score_bounds, ID, "left")
        .withColumn("segment", explode(array(lit(ALL), col(HOUR).cast("string"))))
        .groupBy("segment", score.alias(SCORE))
        .agg(
            *(
                zeroifnull(F.sum(expr)).alias(name)
                for name, expr in metric_exprs.items()
            )
        )
        .withColumn("wins", F.expr("conversions / 2 * (graded_rows - conversions)"))
    )
    # Count AUC pairs within each range partition, then across them, to avoid a single-task window.
    partitioned_df = checkpoint(
        metrics_by_score.repartitionByRange("segment", SCORE).withColumn(
            "range", spark_partition_id()
        )
    )
    totals = _merge_partial_metrics(
        _merge_partial_metrics(partitioned_df, ["segment", "range"], SCORE),
        ["segment"],
        "range",
    )
    overall_segment = create_local_df(scores.sparkSession, [(ALL,)], "segment string")
    return totals.join(overall_segment, "segment", "full").select(
        "segment",
        *(zeroifnull(name).alias(name) for name in _COUNT_COLUMNS),
        try_divide("score_sum", "graded_rows").alias("mean_score"),
        try_divide("loss_sum", "graded_rows").alias("log_loss"),
        F.expr(
            "try_divide(wins, double(conversions) * (graded_rows - conversions))"
        ).alias("auc"),
    )


def _merge_partial_metrics(
    partials: DataFrame, group_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Sum partial metrics, adding to `wins` each conversion's pairs with lower-scored negatives."""
    preceding_window = (
        Window.partitionBy(*group_columns)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = zeroifnull(
        F.sum(F.expr("double(graded_rows - conversions)")).over(preceding_window)
    )
    ranked_df = partials.withColumn(
        "wins", col("wins") + col("conversions") * negatives_below
    )
    return ranked_df.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "wins"))
    )
