"""Global row numbering without moving all rows to a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from clickodds.operators.joins import join_lookup
from clickodds.sources.literals import create_local_df
from clickodds.sources.scratch import checkpoint


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sort `df` and add a zero-based row number as `output_column`. Ties get consecutive numbers.

    Numbering restarts for each value of the `within` columns, which must have low cardinality.

    The sorted partitions are checkpointed. A row's number is its index in its partition plus the
    sizes of the preceding partitions, so only one offset per partition and group is collected and
    broadcast.
    """
    sort_columns = [*within, *order_by]
    sorted_df = checkpoint(
        # Including the source partition id lets a range boundary split a large group of tied rows.
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*sort_columns, "_source")
        .sortWithinPartitions(*sort_columns)
        .select(
            *df.columns,
            spark_partition_id().alias("_run"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats_df = sorted_df.groupBy(*within, "_run").agg(
        F.min("_serial").alias("_shift"), count("*")
    )
    running_counts, offsets = Counter(), []
    for *group, partition_id, first_row_id, row_count in sorted(
        partition_stats_df.collect(), key=lambda row: row["_run"]
    ):
        offsets.append(
            (*group, partition_id, running_counts[tuple(group)] - first_row_id)
        )
        running_counts[tuple(group)] += row_count
    offsets_df = broadcast(
        create_local_df(df.sparkSession, offsets, partition_stats_df.schema[:-1])
    )
    joined_df = join_lookup(sorted_df, offsets_df, [*within, "_run"], match_nulls=True)
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )
