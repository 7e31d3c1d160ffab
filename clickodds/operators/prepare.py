"""Row-level cleaning of raw clicks. Nothing here shuffles, so it also works on streams."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickodds.functions.levels import decode_level
from clickodds.functions.local_time import local_date, local_day, local_hour
from clickodds.presets import UTC_OFFSET_HOURS
from clickodds.schema import (
    CLICK_SCHEMA,
    DAY,
    HOUR,
    LABEL,
    LEVEL_COLUMNS,
    LOCAL_DATE,
    TEXT_COLUMNS,
    TIME,
    validate_schema,
)


def union_logs(logs: Sequence[DataFrame]) -> DataFrame:
    """Validate each log's schema, then union the logs by column name, keeping duplicates.

    A log without the label column gets null labels. Columns outside the click schema are passed
    through and are null for the logs that lack them.
    """
    for log in logs:
        validate_schema(log, CLICK_SCHEMA, optional=[LABEL, *TEXT_COLUMNS])
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), logs
    )
    if LABEL not in combined_df.columns:
        combined_df = combined_df.withColumn(
            LABEL, lit(None).cast(CLICK_SCHEMA[LABEL].dataType)
        )
    schema_columns = [
        name for name in CLICK_SCHEMA.names if name in combined_df.columns
    ]
    return combined_df.select(*dict.fromkeys([*schema_columns, *combined_df.columns]))


def drop_text_columns(log: DataFrame) -> DataFrame:
    """Drop the list columns, which make up most of the log's size and are unused by features."""
    return log.drop(*TEXT_COLUMNS)


def decode_levels(log: DataFrame, columns: Sequence[str] = LEVEL_COLUMNS) -> DataFrame:
    """Replace prefixed level codes with their decoded levels."""
    return log.withColumns({name: decode_level(col(name)) for name in columns})


def add_day_and_hour(
    log: DataFrame, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> DataFrame:
    """Append the click's local day of the month and hour."""
    return log.withColumns(
        {
            DAY: local_day(TIME, utc_offset_hours),
            HOUR: local_hour(TIME, utc_offset_hours),
        }
    )


def add_local_date(
    log: DataFrame, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> DataFrame:
    """Append the click's local calendar date."""
    return log.withColumn(LOCAL_DATE, local_date(TIME, utc_offset_hours))


def clean_clicks(
    log: DataFrame, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> DataFrame:
    """Apply every preparation step except id encoding, which requires the full log."""
    return add_day_and_hour(decode_levels(drop_text_columns(log)), utc_offset_hours)
