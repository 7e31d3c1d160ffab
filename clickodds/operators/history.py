"""Per-key click and conversion counts prior to each click's day or timestamp.

Missing history is null, never zero, to distinguish an unseen key from one that did not convert.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from clickodds.functions.keys import (
    all_not_null,
    group_by_leading_column,
    feature_prefix,
    distinct_key_columns,
)
from clickodds.functions.local_time import SECONDS_PER_HOUR
from clickodds.functions.outcomes import is_converted
from clickodds.operators.joins import lookup_each
from clickodds.operators.skew import (
    DUPLICATE_KEY,
    SkewedKeys,
    count_rows_and_find_skewed_keys,
    repartition_by_keys,
    required_task_count,
)
from clickodds.presets import STANDARD_FEATURES, FeatureSpec
from clickodds.schema import DAY, ID, TIME, USER, KeySet
from clickodds.sources.scratch import checkpoint

# Column name suffixes for the click and conversion counts.
CLICKS_SUFFIX = "query"
CONVERSIONS_SUFFIX = "conver"
COUNT_METRICS = (CLICKS_SUFFIX, CONVERSIONS_SUFFIX)


def history_column(keys: KeySet, window: int | str, metric: str) -> str:
    """Return the column name of a history feature, such as ``user_id_7_query``."""
    return f"{feature_prefix(keys)}_{window}_{metric}"


def history_columns(spec: FeatureSpec = STANDARD_FEATURES) -> list[str]:
    """Return the history feature names in table order: by window, then by key set."""
    return [
        history_column(keys, days, metric)
        for days in spec.lookbacks
        for keys in spec.history_keys
        for metric in COUNT_METRICS
    ]


def _count_aggregates() -> list[Column]:
    return [
        count("*").alias(CLICKS_SUFFIX),
        count_if(is_converted()).alias(CONVERSIONS_SUFFIX),
    ]


def add_history_counts(
    target_df: DataFrame,
    log: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    day_column: str = DAY,
) -> DataFrame:
    """Append click and conversion counts for each history key and lookback window.

    `target_df` must contain target-day clicks from `log`; `day_column` is an integer day index.
    For clicks that are not in the log, use `key_totals.attach_totals`.

    History is summed from counts grouped by day and key values. Key sets with the same leading
    column form a *family* and share one shuffle. Each family's counts are rolled up from the
    previous family's, and its window sums are joined back onto that finer grain, so the wide
    `target_df` goes through a single join.
    """
    # The user family has by far the highest cardinality. Process it first so that later families
    # do not have to group by user.
    families = sorted(
        group_by_leading_column(spec.history_keys).values(),
        key=lambda family: USER not in distinct_key_columns(family),
    )
    if not families:
        return target_df
    day_offsets = range(max(spec.lookbacks) + 1)
    required_days = sorted(
        {day - offset for day in spec.target_days for offset in day_offsets}
    )
    rollup_keys = [
        _grouping_keys(families[i:], day_column) for i in range(len(families))
    ]
    finest_keys = rollup_keys[0]
    clicks_df = log.filter(col(day_column).isin(required_days)).select(
        *finest_keys,
        lit(1).alias(CLICKS_SUFFIX),
        is_converted().cast("int").alias(CONVERSIONS_SUFFIX),
    )
    # Grouping by user and product barely reduces the row count, so it is not worth its own shuffle.
    needs_aggregation = USER in finest_keys and finest_keys != (USER, day_column)
    finest_df = checkpoint(
        clicks_df if needs_aggregation else _aggregate_counts(clicks_df, finest_keys)
    )

    # The last family may have only one row per key and day, in which case it cannot be skewed.
    partition_keys = [keys[:1] for keys in rollup_keys if keys[1:] != (day_column,)]
    row_count, skewed_keys = count_rows_and_find_skewed_keys(
        finest_df, [*partition_keys, *rollup_keys], weight=CLICKS_SUFFIX
    )
    column_count = len(finest_df.columns) + len(families[0]) * len(
        spec.lookbacks
    ) * len(COUNT_METRICS)
    num_tasks = required_task_count(log.sparkSession, row_count * column_count)
    history_df = _aggregate_key_families(
        finest_df, families, spec, day_column, skewed_keys, num_tasks, needs_aggregation
    )
    if finest_keys in skewed_keys:
        # The clicks of a skewed group may be duplicate rows, which salting by id cannot spread.
        skewed_keys = {**skewed_keys, DUPLICATE_KEY: skewed_keys[finest_keys]}
    joined_df = lookup_each(
        target_df, {finest_keys: history_df}, match_nulls=True, heavy=skewed_keys
    )
    return joined_df.select(*target_df.columns, *history_columns(spec))


def _grouping_keys(families: Sequence[Sequence[KeySet]], day_column: str) -> KeySet:
    return (*distinct_key_columns(chain.from_iterable(families)), day_column)


def _aggregate_key_families(
    counts_df: DataFrame,
    families: Sequence[Sequence[KeySet]],
    spec: FeatureSpec,
    day_column: str,
    skewed_keys: Mapping[KeySet, SkewedKeys],
    num_tasks: int = 1,
    needs_aggregation: bool = False,
) -> DataFrame:
    """Return one row per key combination and target day, with the history of all `families`.

    If `needs_aggregation` is set, `counts_df` may have several rows per key combination and day.
    """
    key_sets, *remaining_families = families
    keys = _grouping_keys(families, day_column)
    hot_keys = skewed_keys.get(keys[:1])
    unskewed_df = counts_df.filter(~hot_keys.contains) if hot_keys else counts_df
    history_df = _aggregate_in_single_shuffle(
        unskewed_df, key_sets, spec, day_column, num_tasks, needs_aggregation
    )
    if hot_keys:
        skewed_df = counts_df.filter(hot_keys.contains)
        skewed_df = checkpoint(
            _aggregate_counts(skewed_df, keys) if needs_aggregation else skewed_df
        )
        history_df = history_df.unionByName(
            _aggregate_per_key_set(skewed_df, key_sets, spec, day_column)
        )
    if not remaining_families:
        return history_df

    coarser_keys = _grouping_keys(remaining_families, day_column)
    coarser_df = _aggregate_counts(counts_df, coarser_keys)
    if len(remaining_families) > 1:
        coarser_df = checkpoint(coarser_df)
    coarser_history_df = _aggregate_key_families(
        coarser_df, remaining_families, spec, day_column, skewed_keys
    )
    # Hash the grouping keys into a surrogate id, so a hot product's rows can be salted like clicks.
    with_id_df = history_df.withColumn(ID, xxhash64(*keys))
    return lookup_each(
        with_id_df,
        {coarser_keys: coarser_history_df},
        match_nulls=True,
        heavy=skewed_keys,
    ).drop(ID)


def _sort_aggregate_counts(counts_df: DataFrame, keys: KeySet) -> DataFrame:
    """Like `_aggregate_counts`, but sort instead of hashing so the next window reuses the sort."""
    group_window = Window.partitionBy(*keys).orderBy(keys[0])
    sums = (F.sum(metric).over(group_window).alias(metric) for metric in COUNT_METRICS)
    summed_df = counts_df.select(
        *keys, *sums, row_number().over(group_window).alias("_place")
    )
    return summed_df.filter(col("_place") == 1).drop("_place")


def _aggregate_in_single_shuffle(
    counts_df: DataFrame,
    key_sets: Sequence[KeySet],
    spec: FeatureSpec,
    day_column: str,
    num_tasks: int = 1,
    needs_aggregation: bool = False,
) -> DataFrame:
    """Compute history for the target days, partitioning by the columns common to all key sets."""
    is_target = col(day_column).isin(*spec.target_days)
    shared_columns = [
        name for name in key_sets[0] if all(name in keys for keys in key_sets)
    ]
    counts_df = repartition_by_keys(counts_df, shared_columns, num_tasks)
    if needs_aggregation:
        sort_columns = distinct_key_columns(
            [key_sets[0], (day_column,), counts_df.drop(*COUNT_METRICS).columns]
        )
        # Keys with no target-day click are never looked up, so drop them before the remaining sorts.
        has_target_click = bool_or(is_target).over(Window.partitionBy(sort_columns[0]))
        flagged_df = _sort_aggregate_counts(counts_df, sort_columns).withColumn(
            "_wanted", has_target_click
        )
        counts_df = flagged_df.filter("_wanted").drop("_wanted")
    sums = {}
    for keys in key_sets:
        day_window = Window.partitionBy(*keys).orderBy(day_column)
        has_key = all_not_null(keys)
        for days in spec.lookbacks:
            frame = day_window.rangeBetween(-days, -1)
            for metric in COUNT_METRICS:
                sums[history_column(keys, days, metric)] = when(
                    has_key, F.sum(metric).over(frame)
                )
    return counts_df.withColumns(sums).drop(*COUNT_METRICS).filter(is_target)


def _aggregate_per_key_set(
    counts_df: DataFrame, key_sets: Sequence[KeySet], spec: FeatureSpec, day_column: str
) -> DataFrame:
    """Compute history with one aggregation per key set, so no task gets all of a hot key's rows.

    The result is the same as that of `_aggregate_in_single_shuffle`.
    """
    lookup_tables = {}
    for keys in key_sets:
        is_finest_grain = set(counts_df.columns) == {*keys, day_column, *COUNT_METRICS}
        daily_df = (
            counts_df
            if is_finest_grain
            else _aggregate_counts(counts_df, (*keys, day_column))
        )
        lookup_tables[*keys, day_column] = _aggregate_in_single_shuffle(
            daily_df, [keys], spec, day_column
        )
    target_df = counts_df.filter(col(day_column).isin(*spec.target_days)).drop(
        *COUNT_METRICS
    )
    return lookup_each(target_df, lookup_tables, match_nulls=True)


def _aggregate_counts(counts_df: DataFrame, keys: KeySet) -> DataFrame:
    return counts_df.groupBy(*keys).agg(
        *(F.sum(metric).alias(metric) for metric in COUNT_METRICS)
    )


def add_trailing_counts(
    log: DataFrame, is_target: Column, key_sets: Sequence[KeySet], hours: int
) -> DataFrame:
    """Return the target clicks with per-key click and conversion counts over the preceding `hours`.

    The window includes its start and excludes the click's own second. Clicks are aggregated per key
    and second, then split into overlapping time buckets of two window lengths. This bounds the size
    of a window partition regardless of key skew or log length.
    """
    window_seconds = hours * SECONDS_PER_HOUR
    time_bucket = floor(col(TIME) / window_seconds)
    lookup_tables = {}
    for keys in key_sets:
        per_second_df = (
            log.filter(all_not_null(keys))
            .groupBy(*keys, TIME)
            .agg(*_count_aggregates(), bool_or(is_target).alias("wanted"))
            .withColumn("block", explode(array(time_bucket, time_bucket + 1)))
        )
        time_window = Window.partitionBy(*keys, "block").orderBy(TIME)
        # Subtracting two running sums is linear in the row count; a sliding frame is quadratic.
        preceding_frame = time_window.rangeBetween(Window.unboundedPreceding, -1)
        expired_frame = time_window.rangeBetween(
            Window.unboundedPreceding, -window_seconds - 1
        )
        sums = {
            metric: F.sum(metric).over(preceding_frame)
            - zeroifnull(F.sum(metric).over(expired_frame))
            for metric in COUNT_METRICS
        }
        lookup_tables[*keys, TIME] = (
            per_second_df.withColumns(sums)
            .filter(
                col("wanted") & (col("block") == time_bucket) & (col(CLICKS_SUFFIX) > 0)
            )
            .select(*keys, TIME, *COUNT_METRICS)
            .withColumnsRenamed(
                {
                    metric: history_column(keys, f"{hours}h", metric)
                    for metric in COUNT_METRICS
                }
            )
        )
    return lookup_each(log.filter(is_target), lookup_tables)
