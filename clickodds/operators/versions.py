"""Deduplication of redelivered clicks. The highest delivery id identifies the latest version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, struct

from clickodds.schema import DELIVERY_ID, ID


def get_latest_versions(deliveries_df: DataFrame, **totals: Column) -> DataFrame:
    """Deduplicate by click id, keeping the full row from the latest delivery.

    Each of `totals` is an aggregate over all deliveries of an id, and adds or replaces the column
    of that name. Partial aggregation reduces heavily duplicated ids before the shuffle.
    """
    record_columns = [name for name in deliveries_df.columns if name not in totals]
    latest_df = deliveries_df.groupBy(ID).agg(
        max_by(struct(*record_columns), DELIVERY_ID).alias("newest"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    return latest_df.select("newest.*", *totals)


def filter_unapplied_versions(
    versions_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the rows of `versions_df` that have no equal or newer delivery in `stored_df`."""
    applied_df = stored_df.filter(isnotnull(DELIVERY_ID)).select(
        col(ID).alias("stored_id"), col(DELIVERY_ID).alias("stored_delivery")
    )
    is_up_to_date = [
        col(ID) == col("stored_id"),
        col(DELIVERY_ID) <= col("stored_delivery"),
    ]
    return versions_df.join(applied_df, is_up_to_date, "left_anti")
