"""Stored history aggregates, updated incrementally without rescanning the full log."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickodds.functions.local_time import epoch_day, within_dates
from clickodds.operators.days import number_days
from clickodds.operators.key_sets import KEY_SET
from clickodds.operators.key_totals import (
    shift_totals_to_day,
    filter_window_changes,
    compute_total_corrections,
    daily_counts,
    has_no_clicks,
    totals_key_columns,
    window_totals,
)
from clickodds.operators.prepare import add_local_date
from clickodds.operators.sketches import build_audience_sketches
from clickodds.plans.late_rows import TrainingLog
from clickodds.presets import (
    HISTORY_KEYS,
    STANDARD_FEATURES,
    UTC_OFFSET_HOURS,
    FeatureSpec,
)
from clickodds.schema import DAY, LOCAL_DATE, TIME, KeySet
from clickodds.sources.scratch import checkpoint
from clickodds.sources.stored import StoredTable


def write_daily_counts(
    log: DataFrame,
    path: str,
    dates: Collection[date] | None = None,
    key_sets: Sequence[KeySet] = HISTORY_KEYS,
    utc_offset_hours: float = UTC_OFFSET_HOURS,
) -> DataFrame:
    """Write counts per key and date, overwriting the partitions for `dates` (default: all in `log`).

    `log` must contain every click for those dates. Other partitions are left unchanged. Returns
    the stored table.
    """
    if dates:
        first_day = epoch_day(min(dates))
        last_day = epoch_day(max(dates))
        log = log.filter(within_dates(TIME, first_day, last_day, utc_offset_hours))
    dated_df = add_local_date(log, utc_offset_hours)
    partitions = None
    if dates is not None:
        dated_df = dated_df.filter(col(LOCAL_DATE).isin(*dates))
        partitions = [[day] for day in dates]
    table = StoredTable(log.sparkSession, path, [LOCAL_DATE])
    table.replace_partitions(daily_counts(dated_df, key_sets), partitions)
    return table.read()


def write_audience_sketches(log: DataFrame, path: str) -> DataFrame:
    """Write a user sketch per key and day, overwriting the days in `log`, and return the table."""
    table = StoredTable(log.sparkSession, path, [DAY])
    table.replace_partitions(build_audience_sketches(log))
    return table.read()


class HistoryTotals:
    """Click and conversion totals per key over the lookback windows of one target day.

    Input DataFrames must have a `day` column containing sequential day numbers.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.table = StoredTable(spark, path, [KEY_SET], version)

    @property
    def target_day(self) -> int:
        return self.table.marks["target_day"]

    @property
    def spec(self) -> FeatureSpec:
        """The key sets and lookback windows used to compute the stored totals."""
        metadata = self.table.marks
        key_sets = tuple(map(tuple, metadata["history_keys"]))
        return FeatureSpec(
            (self.target_day,), tuple(metadata["lookbacks"]), history_keys=key_sets
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def replace(
        self, log: DataFrame, target_day: int, spec: FeatureSpec = STANDARD_FEATURES
    ) -> DataFrame:
        """Fully recompute the totals for `target_day` and return the stored table."""
        return self._count(log, target_day, spec, log_version=None)

    def follow(
        self,
        training_log: TrainingLog,
        target_day: int,
        spec: FeatureSpec = STANDARD_FEATURES,
    ) -> DataFrame:
        """Like `replace`, but record the stored log's version so `refresh` can apply later merges."""
        return self._count(
            number_days(training_log.read()),
            target_day,
            spec,
            training_log.table.version,
        )

    def advance(self, log: DataFrame, target_day: int) -> DataFrame:
        """Slide the windows to `target_day`, adding days that enter and subtracting days that expire.

        Expiring days must contain the same clicks that were counted, so call `refresh` first if
        late-arriving rows have been merged. Advancing to the current target day is a no-op.
        """
        totals_df = self.read()
        if target_day < self.target_day:
            raise ValueError(f"the totals are already at day {self.target_day}")
        if target_day == self.target_day:
            return totals_df
        shifted_df = shift_totals_to_day(
            totals_df, log, self.target_day, target_day, self.spec
        )
        return self.table.replace(
            shifted_df, {**self.table.marks, "target_day": target_day}
        )

    def refresh(self, training_log: TrainingLog) -> DataFrame:
        """Apply the changes merged into the source log since the last refresh.

        Only changed totals are upserted. Returns the keys whose counts over the longest window
        changed, with their old and new counts.
        """
        applied_version = self.table.marks["log_version"]
        spec = self.spec
        if applied_version is None:
            raise ValueError("these totals do not follow a stored log")
        removed_df, added_df = map(
            number_days, training_log.changes_since(applied_version)
        )
        corrections_df = checkpoint(
            compute_total_corrections(
                self.read(), removed_df, added_df, self.target_day, spec
            )
        )
        if applied_version != training_log.table.version:
            metadata = {"log_version": training_log.table.version}
            updates_df = corrections_df.select(self.table.schema.names)
            self.table.upsert(
                updates_df,
                totals_key_columns(spec),
                metadata,
                removes=has_no_clicks(spec),
            )
        return filter_window_changes(corrections_df, max(spec.lookbacks), spec)

    def catch_up(self, training_log: TrainingLog, target_day: int) -> DataFrame:
        """Run the daily update: `refresh`, then `advance`. The first call computes the totals in full."""
        if not self.table.exists:
            return self.follow(training_log, target_day)
        self.refresh(training_log)
        return self.advance(number_days(training_log.read()), target_day)

    def _count(
        self,
        log: DataFrame,
        target_day: int,
        spec: FeatureSpec,
        log_version: int | None,
    ) -> DataFrame:
        metadata = {
            "target_day": target_day,
            "lookbacks": spec.lookbacks,
            "history_keys": spec.history_keys,
            "log_version": log_version,
        }
        return self.table.replace(window_totals(log, target_day, spec), metadata)
