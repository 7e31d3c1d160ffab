"""Helpers for materializing intermediate tables and joining to them on skewed keys."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from clickodds.operators.skew import get_shuffle_partitions
from clickodds.sources.scratch import new_temp_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A key is hot if its rows exceed this fraction of an average shuffle partition.
HOT_KEY_SHARE = 0.5
MIN_HOT_KEY_ROWS = 200


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the cluster's shared storage as Parquet and read it back.

    The table survives executor loss, so Spark can delete the upstream shuffle files immediately.
    It is removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{new_temp_path(spark, name)}/rows"
    with _shuffle_cleanup_enabled(spark):
        df.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def skew_join(
    df: DataFrame, totals: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Join `df` to `totals`, a narrow, materialized table of row counts (`count_col`) per `join_key`.

    The totals of hot keys are broadcast to avoid shuffling their rows. The number of hot keys is
    at most 1 / `HOT_KEY_SHARE` times the number of shuffle partitions.
    """
    total_rows, max_key_rows = totals.agg(F.sum(count_col), F.max(count_col)).first()
    threshold = max(
        HOT_KEY_SHARE * (total_rows or 0) / get_shuffle_partitions(df.sparkSession),
        MIN_HOT_KEY_ROWS,
    )
    if (max_key_rows or 0) <= threshold:
        return df.join(totals, join_key)
    hot_totals = broadcast(totals.filter(col(count_col) > threshold))
    return df.join(hot_totals, join_key).unionByName(
        df.join(hot_totals, join_key, "left_anti").join(totals, join_key)
    )
