"""A persisted training log that supports upserts of late-arriving clicks and label corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from clickodds.functions.local_time import local_day
from clickodds.operators.joins import semi_join_keys
from clickodds.operators.prepare import drop_text_columns, union_logs
from clickodds.operators.versions import get_latest_versions, filter_unapplied_versions
from clickodds.presets import UTC_OFFSET_HOURS
from clickodds.schema import DAY, DELIVERY_ID, ID, TIME
from clickodds.sources.scratch import checkpoint
from clickodds.sources.stored import StoredTable


class TrainingLog:
    """Raw clicks partitioned by day. `delivery_id` is null until a delivery replaces a row."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, [DAY])

    def read(self) -> DataFrame:
        return self.table.read()

    def replace(
        self, clicks: DataFrame, utc_offset_hours: float = UTC_OFFSET_HOURS
    ) -> DataFrame:
        """Overwrite the log with `clicks` and return the stored table."""
        log_df = drop_text_columns(union_logs([clicks])).withColumns(
            {
                DAY: local_day(TIME, utc_offset_hours),
                DELIVERY_ID: lit(None).cast("long"),
            }
        )
        metadata = {
            "utc_offset_hours": utc_offset_hours,
            "first_version": self.table.version + 1,
        }
        return self.table.replace(log_df, metadata)

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Upsert the latest delivery per id, replacing all its rows, and return the stored table.

        Only unapplied versions are written, in a single atomic commit. Each row records its
        delivery id, so deliveries may be duplicated, split across batches or out of order.
        """
        current_df = self.read()
        day = local_day(TIME, self.table.marks["utc_offset_hours"])
        latest_df = get_latest_versions(
            deliveries.withColumn(DAY, day).select(*current_df.columns)
        )
        updates_df = checkpoint(filter_unapplied_versions(latest_df, current_df))
        if not updates_df.isEmpty():
            self.table.upsert(updates_df, [ID])
        return self.read()

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added by merges since `version`."""
        if version < self.table.marks["first_version"]:
            raise ValueError(
                f"{self.table.path} was started afresh after version {version}"
            )
        previous_df = StoredTable(
            self.table.spark, self.table.path, version=version
        ).read()
        added_df = checkpoint(
            filter_unapplied_versions(
                self.read().filter(isnotnull(DELIVERY_ID)), previous_df
            )
        )
        return semi_join_keys(previous_df, added_df.select(ID)), added_df
