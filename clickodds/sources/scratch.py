"""Checkpoints and intermediate results on shared storage, where they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the SparkContext if needed.

    It may only be unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickodds-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/clickodds/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Create a directory at a `new_scratch_path` that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, prefix)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def materialize_partitioned(
    df: DataFrame, partition_column: str, sort_column: str
) -> DataFrame:
    """Materialize `df` as Parquet, partitioned by `partition_column` and sorted by `sort_column`.

    Unlike a checkpoint, which is always read in full, this allows partition and column pruning.
    """
    path = f"{new_temp_path(df.sparkSession, f'by-{partition_column}')}/rows"
    df.sortWithinPartitions(partition_column, sort_column).write.parquet(
        path, partitionBy=partition_column
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that later reads see the same partitions in the same order."""
    get_checkpoint_dir(df.sparkSession)
    # A checkpoint inherits its input plan's statistics and constraints. Spark can fail to rewrite
    # them when the checkpoint is a direct child of a union; renaming inserts a projection.
    return df.toDF(*(f"{name}_" for name in df.columns)).checkpoint().toDF(*df.columns)
