"""Streaming jobs that maintain tables from raw clicks and accept arbitrarily late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, when
from pyspark.sql.streaming import StreamingQuery

from clickodds.functions.keys import (
    all_not_null,
    group_by_leading_column,
    distinct_key_columns,
)
from clickodds.functions.outcomes import is_converted
from clickodds.operators.joins import lookup_each, semi_join_keys
from clickodds.operators.key_sets import KEY_COLUMN, KEY_VALUE, explode_key_columns
from clickodds.operators.key_totals import CLICK_COUNT, CONVERSION_COUNT
from clickodds.operators.prepare import (
    add_local_date,
    clean_clicks,
    drop_text_columns,
    union_logs,
)
from clickodds.operators.sequences import (
    BACKWARD_LOOKING_MEASURES,
    add_sequence_features,
    add_incremental_sequence_features,
)
from clickodds.operators.versions import get_latest_versions
from clickodds.presets import SEQUENCE_KEYS, UTC_OFFSET_HOURS
from clickodds.schema import ENTITY_COLUMNS, ID, LOCAL_DATE, TIME, KeySet
from clickodds.sources.scratch import checkpoint
from clickodds.sources.stored import CommitMetadata, StoredTable
from clickodds.streaming.runtime import (
    start,
    start_foreach_batch,
    start_streaming_merge,
)


def start_click_cleaning(
    logs: Sequence[DataFrame],
    table_path: str,
    every: str | None = None,
    utc_offset_hours: float = UTC_OFFSET_HOURS,
) -> StreamingQuery:
    """Append cleaned clicks to a Parquet table. Ids are not encoded, as ranking needs the full log.

    Spark's file sink logs the files of each batch, so `spark.read.parquet` sees each row once.
    """
    writer = clean_clicks(union_logs(logs), utc_offset_hours).writeStream.format(
        "parquet"
    )
    return start(writer.option("path", table_path), table_path, every)


def start_daily_counts(
    clicks: DataFrame,
    table_path: str,
    every: str | None = None,
    utc_offset_hours: float = UTC_OFFSET_HOURS,
    columns: Sequence[str] = ENTITY_COLUMNS,
) -> StreamingQuery:
    """Maintain the click count, conversion count and last click time per key and local date."""
    click_metrics = {
        CLICK_COUNT: lit(1),
        CONVERSION_COUNT: is_converted().cast("int"),
        "last_timestamp": col(TIME),
    }
    metrics_df = add_local_date(clicks, utc_offset_hours).withColumns(click_metrics)
    stream_df = explode_key_columns(metrics_df, columns, [LOCAL_DATE, *click_metrics])
    key_columns = [KEY_COLUMN, KEY_VALUE, LOCAL_DATE]

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(key_columns).agg(
            F.sum(CLICK_COUNT).alias(CLICK_COUNT),
            F.sum(CONVERSION_COUNT).alias(CONVERSION_COUNT),
            F.max("last_timestamp").alias("last_timestamp"),
        )

    return start_streaming_merge(
        stream_df, table_path, key_columns, aggregate_counts, [LOCAL_DATE], every
    )


def start_sequence_features(
    clicks: DataFrame,
    table_path: str,
    every: str | None = None,
    utc_offset_hours: float = UTC_OFFSET_HOURS,
    key_sets: Sequence[KeySet] = SEQUENCE_KEYS,
) -> StreamingQuery:
    """Maintain each click's time since the previous click and its position within its local date.

    Late clicks are ordered by event time, and the features of subsequent clicks are recomputed.
    """
    leading_column, *other_leading_columns = group_by_leading_column(key_sets)
    if other_leading_columns:
        raise ValueError("the key sets must start with the same column")
    stream_df = add_local_date(
        clicks.select(ID, TIME, *distinct_key_columns(key_sets)), utc_offset_hours
    )
    group_columns = [leading_column, LOCAL_DATE]

    def upsert_features(
        batch_df: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        if table.exists:
            stored_df = table.read(table.partitions_of(batch_df)).select(
                batch_df.columns
            )
            unchanged_df, stale_df = _split_at_earliest_arrival(
                stored_df, batch_df, group_columns
            )
            features_df = add_incremental_sequence_features(
                stale_df.union(batch_df), unchanged_df, key_sets, [LOCAL_DATE]
            )
        else:
            features_df = add_sequence_features(
                batch_df, key_sets, BACKWARD_LOOKING_MEASURES, within=[LOCAL_DATE]
            )
        table.upsert(features_df, [*group_columns, TIME], metadata)

    return start_foreach_batch(
        stream_df, table_path, upsert_features, [LOCAL_DATE], every
    )


def _split_at_earliest_arrival(
    stored_df: DataFrame, batch_df: DataFrame, group_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the stored clicks of the batch's groups at each group's earliest event time in the batch.

    Returns the clicks before that time and the clicks at or after it. Clicks with a null key belong
    to no sequence; they are included only if a click in the batch has the same timestamp.
    """
    has_key = all_not_null(group_columns)
    earliest_df = (
        batch_df.filter(has_key)
        .groupBy(*group_columns)
        .agg(F.min(TIME).alias("earliest"))
    )
    affected_df = semi_join_keys(
        stored_df.withColumn("second", when(~has_key, col(TIME))),
        batch_df.select(*group_columns, when(~has_key, col(TIME)).alias("second")),
    )
    affected_df = checkpoint(
        lookup_each(affected_df, {tuple(group_columns): earliest_df})
    )
    is_unchanged = nvl(col(TIME) < col("earliest"), lit(False))
    return tuple(
        affected_df.filter(condition).select(batch_df.columns)
        for condition in (is_unchanged, ~is_unchanged)
    )


def start_upserting(
    deliveries: DataFrame, table_path: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each click, along with the number of ``versions`` seen."""
    stream_df = drop_text_columns(union_logs([deliveries])).withColumn(
        "versions", lit(1)
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_versions(df, versions=F.sum("versions"))

    return start_streaming_merge(stream_df, table_path, [ID], deduplicate, every=every)
