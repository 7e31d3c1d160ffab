"""Window features over clicks that share a key: time gaps, position and group size.

Key sets with the same leading column share one shuffle. A skewed group that is too large for one
task is range-partitioned into consecutive slices. Each slice gets one extra *carry* row per key,
which summarises the rest of the group: the click counts in other slices and the timestamps just
before and after the slice. The same window functions then give exact results for both sliced and
unsliced groups.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from clickodds.functions.keys import (
    all_not_null,
    group_by_leading_column,
    feature_prefix,
    distinct_key_columns,
    key_set_name,
)
from clickodds.operators.joins import lookup_each
from clickodds.operators.key_sets import KEY_SET, explode_key_sets
from clickodds.operators.skew import (
    DUPLICATE_KEY,
    SkewedKeys,
    add_deterministic_row_id,
    count_rows_and_find_skewed_keys,
    repartition_by_keys,
    required_task_count,
)
from clickodds.schema import ID, TIME, KeySet
from clickodds.sources.scratch import checkpoint

MIN_SLICES = 32

_ROW_ID = "_serial"
_SLICE = "_slice"
_CARRY = "_carry"


class SequenceMeasure(Enum):
    """A sequence feature. The value is the suffix of its column name."""

    NEXT_GAP = "_nextquery"
    PREVIOUS_GAP = "_prevquery"
    POSITION = f"_by_{TIME}_cumcount"
    SIZE = "count"

    def column(self, keys: KeySet) -> str:
        return feature_prefix(keys) + self.value


ALL_MEASURES = tuple(SequenceMeasure)
GAP_MEASURES = (SequenceMeasure.NEXT_GAP, SequenceMeasure.PREVIOUS_GAP)
COUNT_MEASURES = (SequenceMeasure.POSITION, SequenceMeasure.SIZE)

# NEXT_GAP and SIZE depend on future clicks, so they are only suitable for batch scoring.
BACKWARD_LOOKING_MEASURES = (SequenceMeasure.PREVIOUS_GAP, SequenceMeasure.POSITION)


def sequence_columns(
    key_sets: Sequence[KeySet], measures: Sequence[SequenceMeasure] = ALL_MEASURES
) -> list[str]:
    """Return the feature column names in schema order: gaps by measure, then counts by key set."""
    gap_columns = [
        m.column(keys) for m in GAP_MEASURES if m in measures for keys in key_sets
    ]
    return gap_columns + [
        m.column(keys) for keys in key_sets for m in COUNT_MEASURES if m in measures
    ]


def add_sequence_features(
    df: DataFrame,
    key_sets: Sequence[KeySet],
    measures: Sequence[SequenceMeasure] = ALL_MEASURES,
    within: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each of the `measures` and each key set.

    Gaps are in seconds and null at group boundaries; positions start at 0. A null in a key gives
    null features. Sequences restart for each value of the `within` columns, such as a day.

    Clicks are ordered by time, click id, `tie_breakers` and then their keys. Remaining ties are
    broken arbitrarily, but consistently across all features.
    """
    order_by = list(
        dict.fromkeys([TIME, ID, *tie_breakers, *distinct_key_columns(key_sets)])
    )
    shuffle_groups = {
        (leading, *within): sets
        for leading, sets in group_by_leading_column(key_sets).items()
    }
    row_count, skewed = count_rows_and_find_skewed_keys(
        df, [*shuffle_groups, DUPLICATE_KEY]
    )
    output_columns = [*df.columns, *sequence_columns(key_sets, measures)]
    num_tasks = required_task_count(df.sparkSession, row_count * len(output_columns))
    if DUPLICATE_KEY in skewed:
        result = add_deterministic_row_id(df, _ROW_ID)
        slice_by = [*order_by, _ROW_ID]
    else:
        # Tied rows stay in one slice, so it is safe for a task retry to assign different row ids.
        result = df.withColumn(_ROW_ID, monotonically_increasing_id())
        slice_by = order_by

    for pass_index, group in enumerate(
        sorted(shuffle_groups, key=lambda keys: keys not in skewed)
    ):
        is_sliced = group in skewed
        if is_sliced:
            # Slicing reads its input more than once, so checkpoint to avoid recomputing earlier passes.
            result = checkpoint(result) if pass_index else result
            result = _assign_slices(
                result,
                skewed[group],
                shuffle_groups[group],
                slice_by,
                max(MIN_SLICES, num_tasks),
            )
        result = repartition_by_keys(
            result, [*group, *([_SLICE] if is_sliced else [])], num_tasks
        )
        # Process the longest key sets first: they have the most carry rows, which are dropped after use.
        for keys in sorted(shuffle_groups[group], key=len, reverse=True):
            result = _add_measures(result, keys, within, order_by, measures, is_sliced)
    return result.select(output_columns)


def add_incremental_sequence_features(
    df: DataFrame,
    history_df: DataFrame,
    key_sets: Sequence[KeySet],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the backward-looking measures to `df`, continuing the sequences in `history_df`.

    In every group, the clicks in `df` must come after those in `history_df`. The history is only
    aggregated per key, not sorted again.
    """
    lookup_tables, adjusted_columns = {}, {}
    for keys in key_sets:
        gap_col, position_col = (
            measure.column(keys) for measure in BACKWARD_LOOKING_MEASURES
        )
        lookup_tables[*keys, *within] = history_df.groupBy(*keys, *within).agg(
            F.max(TIME).alias(f"_{gap_col}"), count("*").alias(f"_{position_col}")
        )
        adjusted_columns[gap_col] = coalesce(gap_col, col(TIME) - col(f"_{gap_col}"))
        adjusted_columns[position_col] = col(position_col) + zeroifnull(
            f"_{position_col}"
        )
    batch_df = checkpoint(
        add_sequence_features(df, key_sets, BACKWARD_LOOKING_MEASURES, within)
    )
    return (
        lookup_each(batch_df, lookup_tables)
        .withColumns(adjusted_columns)
        .select(batch_df.columns)
    )


def _assign_slices(
    df: DataFrame,
    skewed: SkewedKeys,
    key_sets: Sequence[KeySet],
    order_by: list[str],
    num_slices: int,
) -> DataFrame:
    """Assign each row a slice id, and add carry rows for the groups that span multiple slices."""
    is_skewed = skewed.contains
    # Range boundaries are sampled, so checkpoint to fix them before deriving anything from them.
    sliced_df = checkpoint(
        df.filter(is_skewed)
        .repartitionByRange(num_slices, *skewed.keys, *order_by)
        .withColumn(_SLICE, spark_partition_id())
    )
    unsliced_df = df.filter(~is_skewed).withColumn(_SLICE, lit(0))
    carry_df = _build_carry_rows(sliced_df, key_sets, within=skewed.keys[1:])
    return unsliced_df.unionByName(sliced_df).unionByName(
        carry_df, allowMissingColumns=True
    )


def _build_carry_rows(
    sliced_df: DataFrame, key_sets: Sequence[KeySet], within: KeySet
) -> DataFrame:
    """Build one row per key and slice that summarises the key's clicks in all other slices."""
    keys = [*distinct_key_columns(key_sets), *within]
    timestamped_df = sliced_df.filter(isnotnull(TIME))
    slice_stats_df = (
        explode_key_sets(timestamped_df, key_sets, [*within, _SLICE, TIME])
        .groupBy(KEY_SET, *keys, _SLICE)
        .agg(
            count("*").alias("rows"),
            F.min(TIME).alias("first"),
            F.max(TIME).alias("last"),
        )
    )
    ordered_window = Window.partitionBy(KEY_SET, *keys).orderBy(_SLICE)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = struct(
        KEY_SET,
        lead("first").over(ordered_window).alias("next_time"),
        lag("last").over(ordered_window).alias("previous_time"),
        (F.sum("rows").over(ordered_window) - col("rows")).alias("rows_before"),
        (F.sum("rows").over(full_window) - col("rows")).alias("rows_elsewhere"),
    )
    carry_df = slice_stats_df.select(*keys, _SLICE, carry.alias(_CARRY))
    return carry_df.filter(col(_CARRY)["rows_elsewhere"] > 0)


def _add_measures(
    df: DataFrame,
    keys: KeySet,
    within: Sequence[str],
    order_by: list[str],
    measures: Sequence[SequenceMeasure],
    is_sliced: bool,
) -> DataFrame:
    """Add the features for one key set and drop its carry rows."""
    # Put the shared columns first so that the input to each key set's sort is already nearly sorted.
    partition_by = [keys[0], *within, *([_SLICE] if is_sliced else []), *keys[1:]]
    ordered_window = Window.partitionBy(*partition_by).orderBy(
        *(name for name in order_by if name not in partition_by), _ROW_ID
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Carry rows have a null timestamp, so they sort first and do not affect counts or lead/lag values.
    next_time = lead(TIME).over(ordered_window)
    previous_time = lag(TIME).over(ordered_window)
    position = count(TIME).over(running_window) - 1
    size = count(TIME).over(full_window)
    if is_sliced:
        is_carry = col(_CARRY)[KEY_SET].eqNullSafe(key_set_name(keys))
        carry = first(when(is_carry, col(_CARRY)), ignorenulls=True).over(
            running_window
        )
        next_time = coalesce(next_time, carry["next_time"])
        previous_time = coalesce(previous_time, carry["previous_time"])
        position += zeroifnull(carry["rows_before"])
        size += zeroifnull(carry["rows_elsewhere"])

    measure_exprs = {
        SequenceMeasure.NEXT_GAP: next_time - col(TIME),
        SequenceMeasure.PREVIOUS_GAP: col(TIME) - previous_time,
        SequenceMeasure.POSITION: position,
        SequenceMeasure.SIZE: size,
    }
    has_key_and_time = all_not_null([*keys, TIME])
    result = df.withColumns(
        {m.column(keys): when(has_key_and_time, measure_exprs[m]) for m in measures}
    )
    return result.filter(~is_carry) if is_sliced else result
