"""Exploratory reports for choosing the target day, holdout and features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    try_divide,
    var_samp,
    when,
)

from clickodds.functions.keys import distinct_key_columns, key_set_name
from clickodds.functions.local_time import local_date, local_hour
from clickodds.functions.outcomes import is_converted
from clickodds.operators.days import in_lookback
from clickodds.operators.key_sets import KEY_SET, explode_key_sets, has_non_null_key
from clickodds.operators.sequences import (
    COUNT_MEASURES,
    SequenceMeasure,
    add_sequence_features,
)
from clickodds.presets import (
    SEQUENCE_KEYS,
    STANDARD_FEATURES,
    UTC_OFFSET_HOURS,
    FeatureSpec,
)
from clickodds.schema import DAY, HOUR, LABEL, LOCAL_DATE, TIME, USER, KeySet
from clickodds.sources.literals import create_local_df


def _conversion_aggregates() -> list[Column]:
    return [
        count(LABEL).alias("labelled_rows"),
        count_if(is_converted()).alias("conversions"),
    ]


def _with_conversion_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "conversion_rate", try_divide("conversions", "labelled_rows")
    )


def traffic_by_hour(
    log: DataFrame, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> DataFrame:
    """Count clicks, labels, conversions and distinct users per local date and hour."""
    grouped_by_hour = log.groupBy(
        local_date(TIME, utc_offset_hours).alias(LOCAL_DATE),
        local_hour(TIME, utc_offset_hours).alias(HOUR),
    )
    counts_df = grouped_by_hour.agg(
        count("*").alias("row_count"),
        *_conversion_aggregates(),
        count_distinct(USER).alias("user_count"),
    )
    return _with_conversion_rate(counts_df)


def conversions_by_position(
    df: DataFrame, key_sets: Sequence[KeySet] = SEQUENCE_KEYS
) -> DataFrame:
    """Compute conversion rates by sequence position (only, first, middle, last) for each key set.

    Unlabelled clicks occupy a position in their sequence but are excluded from the counts.
    """
    sequenced_df = add_sequence_features(
        df, key_sets, COUNT_MEASURES, tie_breakers=[LABEL]
    )
    category_structs = []
    for keys in key_sets:
        position = col(SequenceMeasure.POSITION.column(keys))
        size = col(SequenceMeasure.SIZE.column(keys))
        category = (
            when(size == 1, "only")
            .when(position == 0, "first")
            .when(position == size - 1, "last")
            .when(position > 0, "middle")
        )
        category_structs.append(
            struct(lit(key_set_name(keys)).alias(KEY_SET), category.alias("place"))
        )
    exploded_df = sequenced_df.filter(isnotnull(LABEL)).select(
        LABEL, inline(array(*category_structs))
    )
    counts_df = (
        exploded_df.filter(isnotnull("place"))
        .groupBy(KEY_SET, "place")
        .agg(*_conversion_aggregates())
    )
    return _with_conversion_rate(counts_df)


def measure_history_coverage(
    log: DataFrame, target_day: int, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Count target-day clicks with a prior click or conversion, per key set and lookback window.

    Each key is aggregated to its target-day click count and the age of its latest prior click and
    conversion. This covers every window without joining history to clicks.
    """
    is_history = in_lookback(target_day, max(spec.lookbacks))
    age = when(is_history, target_day - col(DAY))
    age_columns = [
        age.alias("click_age"),
        when(is_converted(), age).alias("conversion_age"),
    ]
    filtered_df = log.filter(is_history | (col(DAY) == target_day))
    key_stats_df = (
        explode_key_sets(
            filtered_df, spec.history_keys, age_columns, keep_null_keys=True
        )
        .groupBy(KEY_SET, *distinct_key_columns(spec.history_keys))
        .agg(
            count_if(isnull("click_age")).alias("clicks"),
            F.min("click_age").alias("click_age"),
            F.min("conversion_age").alias("conversion_age"),
        )
    )
    # Ensure every key set appears in the report, even if the log has no rows for it.
    zero_counts_df = create_local_df(
        log.sparkSession,
        [(key_set_name(keys), 0) for keys in spec.history_keys],
        f"{KEY_SET} string, clicks long",
    )

    def sum_clicks_if(condition: Column) -> Column:
        return F.sum(when(condition, col("clicks")).otherwise(0))

    has_key = has_non_null_key(spec.history_keys)
    lookback_days = col("lookback_days")
    coverage_df = (
        key_stats_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .withColumn("lookback_days", explode(lit(list(spec.lookbacks))))
        .groupBy(KEY_SET, "lookback_days")
        .agg(
            F.sum("clicks").alias("target_rows"),
            sum_clicks_if(~has_key).alias("null_key_rows"),
            sum_clicks_if(has_key & (col("click_age") <= lookback_days)).alias(
                "covered_rows"
            ),
            sum_clicks_if(has_key & (col("conversion_age") <= lookback_days)).alias(
                "converted_rows"
            ),
        )
    )
    return coverage_df.withColumn("coverage", try_divide("covered_rows", "target_rows"))


def unpivot_features(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: the `by` columns, ``feature`` and ``value`` (double)."""
    values = array(*(col(name).cast("double") for name in columns))
    exploded_df = df.select(*by, posexplode(values).alias("index", "value"))
    return exploded_df.select(
        *by, get(lit(list(columns)), "index").alias("feature"), "value"
    )


def profile_features(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute each column's null count, range, mean and variance, grouped by the `by` columns."""
    return (
        unpivot_features(df, columns, by)
        .groupBy(*by, "feature")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            var_samp("value").alias("sample_variance"),
        )
    )
