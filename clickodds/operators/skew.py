"""Data skew detection: find keys that have too many rows for one task.

One crawler or unknown-brand placeholder can send a third of the log to a single task. Window and
join operators check for skew first and split such keys. Detection only selects the execution
strategy; the output is the same either way.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from clickodds.functions.keys import hash_bucket
from clickodds.schema import ID, KeySet, scalar_columns

# Keys with at most this many rows are never worth splitting.
MIN_HEAVY_ROWS_SETTING = "spark.clickodds.minHeavyRows"
DEFAULT_MIN_HEAVY_ROWS = 25_000

# Maximum number of values (rows times columns) that one task should sort or aggregate.
MAX_TASK_VALUES_SETTING = "spark.clickodds.maxTaskValues"
DEFAULT_MAX_TASK_VALUES = 4_000_000

# Rows are counted per hash bucket rather than per key, which bounds the data shuffled and collected
# regardless of key cardinality. A small key in a skewed bucket is also split, which is harmless.
BUCKETS_PER_PARTITION = 256
MAX_BUCKETS = 65_536

# Splits are hash-partitioned, so they must be small enough for several to share a partition.
PIECES_PER_PARTITION = 16

# Rows of a skewed key are distinguished by click id, unless the id is skewed too, which happens when
# the log contains many duplicates of one row.
DUPLICATE_KEY = (ID,)


@dataclass(frozen=True)
class SkewedKeys:
    """The skewed hash buckets of a key set and the number of splits for each."""

    keys: KeySet
    bucket_count: int
    pieces_by_bucket: Mapping[int, int]

    @property
    def contains(self) -> Column:
        """True if the row's key is in a skewed bucket; never null."""
        return hash_bucket(self.keys, self.bucket_count).isin(*self.pieces_by_bucket)

    @property
    def pieces(self) -> Column:
        """The number of splits for the row's key, or 1 if it is not skewed."""
        entries = ", ".join(
            f"{bucket}, {count}" for bucket, count in self.pieces_by_bucket.items()
        )
        num_splits = expr(f"map({entries})")[hash_bucket(self.keys, self.bucket_count)]
        return when(self.contains, num_splits).otherwise(1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def required_task_count(spark: SparkSession, num_values: int) -> int:
    """Return the number of tasks needed to process `num_values` within the per-task limit."""
    max_task_values = int(
        spark.conf.get(MAX_TASK_VALUES_SETTING, str(DEFAULT_MAX_TASK_VALUES))
    )
    return math.ceil(num_values / max_task_values)


def default_task_count(spark: SparkSession) -> int:
    """Return the number of tasks Spark uses by default for a medium-sized table."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition `df` by `keys`, forcing `num_partitions` if Spark might otherwise use fewer.

    Adaptive query execution coalesces partitions by compressed size, which is a poor predictor of
    the memory needed by sorts and aggregations after the shuffle.
    """
    if num_partitions > default_task_count(df.sparkSession):
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)


def add_deterministic_row_id(df: DataFrame, column_name: str) -> DataFrame:
    """Add a row id that is unique even for exact duplicates and safe to use as a shuffle key.

    A retried task can receive its rows in a different order. If that changed their target
    partitions, rows would be lost or duplicated; sorting each partition by content prevents this.
    """
    scalar_cols = scalar_columns(df)
    nested_cols = [
        col(column).cast("string") for column in df.columns if column not in scalar_cols
    ]
    # xxhash64 skips nulls, so include their positions in the hash.
    null_mask = array(*map(isnull, df.columns))
    sorted_df = df.sortWithinPartitions(xxhash64(*scalar_cols, *nested_cols, null_mask))
    return sorted_df.withColumn(column_name, monotonically_increasing_id())


def find_skewed_keys(
    df: DataFrame, key_sets: Sequence[KeySet], weight: str | None = None
) -> dict[KeySet, SkewedKeys]:
    """Find the key sets in which a key, including null, exceeds half an average shuffle partition.

    Scans the key columns once. Each row counts as 1, or as the value of its `weight` column if given.
    """
    return count_rows_and_find_skewed_keys(df, key_sets, weight)[1]


def count_rows_and_find_skewed_keys(
    df: DataFrame, key_sets: Sequence[KeySet], weight: str | None = None
) -> tuple[int, dict[KeySet, SkewedKeys]]:
    """Return the (weighted) row count and the result of `find_skewed_keys` from a single scan."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HEAVY_ROWS_SETTING, str(DEFAULT_MIN_HEAVY_ROWS)))
    key_sets = list(dict.fromkeys(key_sets))
    if not key_sets:
        return 0, {}
    num_partitions = get_shuffle_partitions(spark)
    bucket_count = min(BUCKETS_PER_PARTITION * num_partitions, MAX_BUCKETS)
    buckets = array(*(hash_bucket(keys, bucket_count) for keys in key_sets))
    large_bucket = when(col("count") > min_rows, struct("count", "bucket"))
    key_set_stats = (
        df.select(posexplode(buckets).alias("index", "bucket"), *filter(None, [weight]))
        .groupBy("index", "bucket")
        .agg(F.sum(weight or lit(1)).alias("count"))
        .groupBy("index")
        .agg(F.sum("count"), collect_list(large_bucket))
        .collect()
    )
    total_rows, skewed = 0, {}
    for index, total_rows, large_buckets in key_set_stats:
        mean_partition_size = total_rows / num_partitions
        mean_bucket_size = total_rows / bucket_count
        # The last term avoids flagging uniformly distributed keys when there are many shuffle partitions.
        threshold = max(min_rows, mean_partition_size / 2, 4 * mean_bucket_size)
        split_size = max(mean_partition_size / PIECES_PER_PARTITION, mean_bucket_size)
        splits = {
            b: math.ceil(n / split_size)
            for n, b in sorted(large_buckets, reverse=True)
            if n > threshold
        }
        if splits:
            skewed[key_sets[index]] = SkewedKeys(key_sets[index], bucket_count, splits)
    return total_rows, skewed
