"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
)

from clickodds.operators.days import filter_to_lookback
from clickodds.operators.key_sets import KEY_COLUMN, KEY_VALUE, explode_key_columns
from clickodds.operators.reports import unpivot_features
from clickodds.presets import LOOKBACK_DAYS
from clickodds.schema import (
    BRAND,
    DAY,
    ENTITY_COLUMNS,
    ID_COLUMNS,
    ITEM,
    LOCAL_DATE,
    SHOP,
    USER,
)

# Log2 of the HyperLogLog bucket count. Standard errors are 0.8% and 1.1%, using at most 8 KB and 4 KB.
ID_SKETCH_BITS = 14
AUDIENCE_SKETCH_BITS = 13

# The relative rank error of a bin edge is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# The error in a frequent value's count is less than 4 / MAX_TRACKED_FREQUENT_VALUES of all rows.
MAX_TRACKED_FREQUENT_VALUES = 10_000
MERGE_GROUPS = 512


def estimate_id_growth(
    log: DataFrame, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Count non-null rows and estimate daily and cumulative distinct ids, per `local_date` and column."""
    daily_df = (
        log.unpivot(LOCAL_DATE, list(columns), "column_name", "id")
        .groupBy(LOCAL_DATE, "column_name")
        .agg(
            count("id").alias("filled_rows"),
            hll_sketch_agg("id", ID_SKETCH_BITS).alias("ids"),
        )
    )
    running_window = Window.partitionBy("column_name").orderBy(LOCAL_DATE)
    return daily_df.withColumns(
        {
            "distinct_on_date": hll_sketch_estimate("ids"),
            "distinct_so_far": hll_sketch_estimate(
                hll_union_agg("ids", True).over(running_window)
            ),
        }
    ).drop("ids")


def build_audience_sketches(
    log: DataFrame, columns: Sequence[str] = (ITEM, SHOP, BRAND)
) -> DataFrame:
    """Compute the click count and a HyperLogLog sketch of users for each key and day."""
    return (
        explode_key_columns(log, columns, [DAY, USER])
        .groupBy(KEY_COLUMN, KEY_VALUE, DAY)
        .agg(
            count("*").alias("query_count"),
            hll_sketch_agg(USER, AUDIENCE_SKETCH_BITS).alias("users"),
        )
    )


def estimate_audiences(
    sketches_df: DataFrame, target_day: int, lookbacks: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Sum clicks and estimate distinct users per key and window from `build_audience_sketches` output."""
    return (
        filter_to_lookback(sketches_df, target_day, max(lookbacks))
        .withColumn("lookback_days", explode(lit(list(lookbacks))))
        .filter(col(DAY) >= target_day - col("lookback_days"))
        .groupBy(KEY_COLUMN, KEY_VALUE, "lookback_days")
        .agg(
            F.sum("query_count").alias("query_count"),
            hll_sketch_estimate(hll_union_agg("users", True)).alias("approx_users"),
        )
    )


def estimate_bin_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Estimate the `num_bins - 1` edges of equal-frequency bins for each column, ignoring nulls."""
    quantiles = [i / num_bins for i in range(1, num_bins)]
    edges_df = (
        unpivot_features(df, columns)
        .filter(isnotnull("value"))
        .groupBy("feature")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("edges"),
        )
        .select(
            "feature", "value_count", posexplode("edges").alias("index", "edge_value")
        )
    )
    edge_no = (col("index") + 1).alias("edge_no")
    return edges_df.select("feature", edge_no, "value_count", "edge_value")


def estimate_hot_keys(
    log: DataFrame, columns: Sequence[str] = ENTITY_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Find values that occur in at least `min_share` of the rows, in one pass without shuffling by key.

    There are no false negatives, but values below `min_share` by less than the sketch's error
    bound may also be reported.
    """
    threshold = min_share - 4 / MAX_TRACKED_FREQUENT_VALUES
    if threshold < min_share / 2:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    # Upper bound on how many values can reach the threshold, even if all are overestimated.
    top_k = lit(min(MAX_TRACKED_FREQUENT_VALUES, int(4 / threshold)))
    max_tracked = lit(MAX_TRACKED_FREQUENT_VALUES)
    # Merge sketches in two stages so that no single task receives one from every input partition.
    partial_sketches_df = log.groupBy(
        pmod(spark_partition_id(), lit(MERGE_GROUPS))
    ).agg(
        count("*").alias("log_rows"),
        *(
            call_function("approx_top_k_accumulate", col(c), max_tracked).alias(c)
            for c in columns
        ),
    )
    merged_sketches = {
        c: call_function("approx_top_k_combine", col(c), max_tracked) for c in columns
    }
    top_values_df = partial_sketches_df.groupBy(lit(True)).agg(
        F.sum("log_rows").alias("log_rows"),
        *(
            call_function("approx_top_k_estimate", merged_sketches[c], top_k).alias(c)
            for c in columns
        ),
    )
    return (
        top_values_df.unpivot("log_rows", list(columns), KEY_COLUMN, "top")
        .select(KEY_COLUMN, "log_rows", inline("top").alias(KEY_VALUE, "approx_rows"))
        .filter(
            isnotnull(KEY_VALUE) & (col("approx_rows") >= threshold * col("log_rows"))
        )
        .select(KEY_COLUMN, KEY_VALUE, "log_rows", "approx_rows")
    )
