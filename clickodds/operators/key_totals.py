"""History totals with one row per key, which can be stored, advanced and corrected incrementally.

Counts are additive, so every update works the same way: convert clicks to signed contributions,
union them with the stored totals and sum per key.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
)

from clickodds.functions.keys import (
    group_by_leading_column,
    distinct_key_columns,
    key_set_name,
)
from clickodds.functions.outcomes import is_converted
from clickodds.operators.days import in_lookback
from clickodds.operators.history import (
    CLICKS_SUFFIX,
    CONVERSIONS_SUFFIX,
    COUNT_METRICS,
    history_column,
    history_columns,
)
from clickodds.operators.joins import LookupFn, lookup_each, semi_join_keys
from clickodds.operators.key_sets import KEY_SET, explode_key_sets
from clickodds.operators.skew import (
    count_rows_and_find_skewed_keys,
    repartition_by_keys,
    required_task_count,
    default_task_count,
)
from clickodds.presets import HISTORY_KEYS, STANDARD_FEATURES, FeatureSpec
from clickodds.schema import DAY, LOCAL_DATE, KeySet
from clickodds.sources.scratch import checkpoint

CLICK_COUNT = f"{CLICKS_SUFFIX}_count"
CONVERSION_COUNT = f"{CONVERSIONS_SUFFIX}_count"


def daily_counts(
    log: DataFrame, key_sets: Sequence[KeySet] = HISTORY_KEYS
) -> DataFrame:
    """Count clicks and conversions per key set, key and `local_date`, excluding keys with a null.

    Clicks are shuffled before being exploded by key set. Key sets containing the leading key column
    (the user by default) share one shuffle on that column. The others are summed from counts
    pre-aggregated by date and key values, which have far fewer rows than the log. Hot users also go
    through pre-aggregation, so no single task receives all of their clicks.
    """
    spark = log.sparkSession
    key_columns = distinct_key_columns(key_sets)
    leading_column = key_columns[0]
    leading_key_sets = [keys for keys in key_sets if leading_column in keys]
    clicks_df = log.select(*key_columns, LOCAL_DATE, is_converted().alias("converted"))
    row_count, skewed_keys = count_rows_and_find_skewed_keys(
        clicks_df, [(leading_column, LOCAL_DATE)]
    )
    is_skewed = (
        skewed_keys[leading_column, LOCAL_DATE].contains if skewed_keys else lit(False)
    )

    if len(leading_key_sets) == len(key_sets):
        preagg_input_df = clicks_df.filter(is_skewed)
    else:
        # Null out the leading column of unskewed clicks to exclude them from key sets that use it.
        preagg_input_df = clicks_df.withColumn(
            leading_column, when(is_skewed, col(leading_column))
        )
    # Spark caps the size of file splits, but fewer, larger input partitions can overload a task.
    num_tasks = required_task_count(
        spark, row_count * len(key_sets) * len(clicks_df.columns)
    )
    if num_tasks > default_task_count(spark) > clicks_df.rdd.getNumPartitions():
        preagg_input_df = preagg_input_df.repartition(num_tasks)
    unskewed_df = clicks_df.filter(isnotnull(leading_column) & ~is_skewed)
    return _count_with_preaggregation(preagg_input_df, key_sets).unionByName(
        _count_in_single_shuffle(
            unskewed_df, leading_key_sets, leading_column, row_count
        ),
        allowMissingColumns=True,
    )


def _count_in_single_shuffle(
    clicks_df: DataFrame, key_sets: Sequence[KeySet], shared_column: str, row_count: int
) -> DataFrame:
    """Compute daily counts of up to `row_count` clicks, for key sets containing `shared_column`."""
    spark = clicks_df.sparkSession
    group_columns = [KEY_SET, *distinct_key_columns(key_sets), LOCAL_DATE]
    # The partial and final aggregations run in the same task, so it holds every group twice.
    num_tasks = required_task_count(
        spark, 2 * row_count * len(key_sets) * (len(group_columns) + len(COUNT_METRICS))
    )
    partitioned_df = clicks_df.repartition(
        max(num_tasks, default_task_count(spark)), shared_column, LOCAL_DATE
    )
    # Exploding recomputes the key columns, which would hide the partitioning from Spark.
    passthrough_columns = [col(shared_column).alias("shared"), LOCAL_DATE, "converted"]
    return (
        explode_key_sets(partitioned_df, key_sets, passthrough_columns)
        .withColumn(shared_column, col("shared"))
        .groupBy(group_columns)
        .agg(*_count_aggregates())
    )


def _count_with_preaggregation(
    clicks_df: DataFrame, key_sets: Sequence[KeySet]
) -> DataFrame:
    """Compute daily counts for any key sets. Both steps aggregate map-side, so skew is safe."""
    group_columns = [*distinct_key_columns(key_sets), LOCAL_DATE]
    count_columns = [CLICK_COUNT, CONVERSION_COUNT]
    preaggregated_df = clicks_df.groupBy(group_columns).agg(*_count_aggregates())
    return (
        explode_key_sets(preaggregated_df, key_sets, [LOCAL_DATE, *count_columns])
        .groupBy(KEY_SET, *group_columns)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def _count_aggregates() -> list[Column]:
    return [
        count("*").alias(CLICK_COUNT),
        count_if("converted").alias(CONVERSION_COUNT),
    ]


def totals_from_daily_counts(
    daily_df: DataFrame, target_date: date, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Compute totals for any calendar date from `daily_counts` output, without reading the log."""
    age_days = datediff(lit(target_date), LOCAL_DATE)
    window_counts = [
        when(age_days <= days, col(f"{metric}_count")).alias(f"{metric}_{days}")
        for days in spec.lookbacks
        for metric in COUNT_METRICS
    ]
    recent_df = daily_df.filter(age_days.between(1, max(spec.lookbacks))).select(
        *totals_key_columns(spec), *window_counts
    )
    # Each key has one row per date, so there is no skew and map-side aggregation would gain little.
    num_tasks = required_task_count(
        daily_df.sparkSession, recent_df.count() * len(recent_df.columns)
    )
    return _sum_per_key(
        repartition_by_keys(recent_df, totals_key_columns(spec), num_tasks), spec
    )


def window_totals(
    log: DataFrame, target_day: int, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Return ``query_N`` and ``conver_N`` per lookback window for each key seen in any window."""
    clicks_df = log.filter(in_lookback(target_day, max(spec.lookbacks)))
    return _sum_per_key(
        _weighted_contributions(clicks_df, _window_indicators(target_day, spec), spec),
        spec,
    )


def shift_totals_to_day(
    totals: DataFrame,
    log: DataFrame,
    from_day: int,
    to_day: int,
    spec: FeatureSpec = STANDARD_FEATURES,
) -> DataFrame:
    """Shift totals to another target day, reading only the days that enter or leave a window."""
    changed_days = set()
    for days in spec.lookbacks:
        changed_days |= set(range(from_day - days, from_day)) ^ set(
            range(to_day - days, to_day)
        )
    old_indicators = _window_indicators(from_day, spec)
    new_indicators = _window_indicators(to_day, spec)
    weights = {
        days: new_indicators[days] - old_indicators[days] for days in spec.lookbacks
    }
    deltas_df = _weighted_contributions(
        log.filter(col(DAY).isin(sorted(changed_days))), weights, spec
    )
    return _sum_per_key(totals.unionByName(deltas_df), spec)


def compute_total_corrections(
    totals: DataFrame,
    removed_df: DataFrame,
    added_df: DataFrame,
    target_day: int,
    spec: FeatureSpec = STANDARD_FEATURES,
) -> DataFrame:
    """Return the keys whose totals change when clicks are removed from or added to the log.

    Each row has the new totals, plus the previous ones as ``old_query_N`` and ``old_conver_N``.
    Deltas are aggregated first, so only the totals of affected keys are fetched.
    """
    signed_df = removed_df.withColumn("sign", lit(-1)).unionByName(
        added_df.withColumn("sign", lit(1))
    )
    weights = {
        days: col("sign") * indicator
        for days, indicator in _window_indicators(target_day, spec).items()
    }
    clicks_df = signed_df.filter(in_lookback(target_day, max(spec.lookbacks)))
    key_columns = totals_key_columns(spec)
    count_columns = [
        f"{metric}_{days}" for days in spec.lookbacks for metric in COUNT_METRICS
    ]
    deltas_df = checkpoint(
        _weighted_contributions(clicks_df, weights, spec)
        .groupBy(key_columns)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter(" OR ".join(f"{name} != 0" for name in count_columns))
    )
    affected_df = semi_join_keys(
        totals, deltas_df.select(key_columns), deltas_df.count()
    )
    with_old_counts_df = affected_df.withColumns(
        {f"old_{name}": col(name) for name in count_columns}
    )
    return (
        with_old_counts_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy(key_columns)
        .agg(
            *_sum_aggregates(spec),
            *(F.max(f"old_{name}").alias(f"old_{name}") for name in count_columns),
        )
    )


def filter_window_changes(
    corrections_df: DataFrame, days: int, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Return old and new counts for the keys that changed in the `days` window.

    `corrections_df` is the output of `compute_total_corrections`.
    """
    counts_df = corrections_df.select(
        *totals_key_columns(spec),
        *(
            col(f"old_{metric}_{days}").alias(f"old_{metric}")
            for metric in COUNT_METRICS
        ),
        *(col(f"{metric}_{days}").alias(f"new_{metric}") for metric in COUNT_METRICS),
    )
    same_clicks, same_conversions = (
        equal_null(f"old_{metric}", f"new_{metric}") for metric in COUNT_METRICS
    )
    return counts_df.filter(~(same_clicks & same_conversions))


def attach_totals(
    rows: DataFrame,
    totals: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    join: LookupFn = lookup_each,
) -> DataFrame:
    """Append history features from a totals table to clicks, regardless of their day."""
    lookup_tables = {}
    # Join one key family (key sets with the same leading column) at a time, so that one family's
    # counts are not carried through another's joins.
    for keys in chain.from_iterable(
        group_by_leading_column(spec.history_keys).values()
    ):
        renames = {
            f"{metric}_{days}": history_column(keys, days, metric)
            for days in spec.lookbacks
            for metric in COUNT_METRICS
        }
        key_set_df = totals.filter(col(KEY_SET) == key_set_name(keys))
        lookup_tables[keys] = key_set_df.select(*keys, *renames).withColumnsRenamed(
            renames
        )
    return join(rows, lookup_tables).select(*rows.columns, *history_columns(spec))


def totals_key_columns(spec: FeatureSpec) -> list[str]:
    """Return the columns that uniquely identify a row of the totals table."""
    return [KEY_SET, *distinct_key_columns(spec.history_keys)]


def has_no_clicks(spec: FeatureSpec) -> Column:
    """Return a predicate for keys with no clicks in any window, which totals tables omit."""
    return isnull(f"{CLICKS_SUFFIX}_{max(spec.lookbacks)}")


def _window_indicators(target_day: int, spec: FeatureSpec) -> dict[int, Column]:
    """Map each window length to a column that is 1 inside the target day's window, otherwise 0."""
    return {days: in_lookback(target_day, days).cast("long") for days in spec.lookbacks}


def _weighted_contributions(
    clicks_df: DataFrame, weights: Mapping[int, Column], spec: FeatureSpec
) -> DataFrame:
    """Compute each click's contribution to its keys' totals, given its weight in each window."""
    contributions = []
    for days, weight in weights.items():
        contributions.append(weight.alias(f"{CLICKS_SUFFIX}_{days}"))
        contributions.append(
            (weight * is_converted().cast("long")).alias(f"{CONVERSIONS_SUFFIX}_{days}")
        )
    return explode_key_sets(clicks_df, spec.history_keys, contributions)


def _sum_aggregates(spec: FeatureSpec) -> list[Column]:
    """Return aggregate expressions that sum contributions, yielding null for an empty window."""
    return [
        when(F.sum(f"{CLICKS_SUFFIX}_{days}") > 0, F.sum(f"{metric}_{days}")).alias(
            f"{metric}_{days}"
        )
        for days in spec.lookbacks
        for metric in COUNT_METRICS
    ]


def _sum_per_key(contributions_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return (
        contributions_df.groupBy(totals_key_columns(spec))
        .agg(*_sum_aggregates(spec))
        .filter(~has_no_clicks(spec))
    )
