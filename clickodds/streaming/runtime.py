"""Shared streaming utilities: the file source, triggers and exactly-once micro-batches.

Clicks can arrive arbitrarily late, so no job sets a watermark or uses Spark's state store, where
state would never expire. The stored table holds the state instead: each micro-batch is merged into
it, and the batch id is committed atomically with the rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickodds.operators.joins import semi_join_keys
from clickodds.sources.files import Folder
from clickodds.sources.stored import CommitMetadata, StoredTable

# Large enough to keep a cluster busy, small enough that a restart does not lose much work.
MAX_BATCH_BYTES = 256 * 2**30

# By default the file source skips files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_BATCH_METADATA_KEY = "stream_batch"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path`, a folder or glob pattern, with an explicit schema."""
    rate_limit = {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, **rate_limit)
        .parquet(path)
    )


def start(
    writer: DataStreamWriter, output_path: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `output_path`.

    `every` is the trigger interval, such as ``"10 minutes"``. Without one, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_path}/_checkpoint"
    )


def start_foreach_batch(
    stream_df: DataFrame,
    table_path: str,
    batch_fn: Callable[[DataFrame, StoredTable, CommitMetadata], object],
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, table, metadata)`` once per micro-batch.

    `batch_fn` must end with a single write that commits `metadata`. Spark replays the last batch
    after a restart; if that write was already committed, the replay is skipped.
    """
    spark = stream_df.sparkSession
    has_committed_batches = _BATCH_METADATA_KEY in StoredTable(spark, table_path).marks
    if has_committed_batches and not Folder(spark, table_path).exists(
        "_checkpoint/offsets"
    ):
        raise RuntimeError(
            f"{table_path} holds streamed rows, but their checkpoint is gone"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch_df.sparkSession, table_path, partition_by)
        metadata = {_BATCH_METADATA_KEY: batch_id}
        if not is_batch_committed(table, metadata):
            batch_fn(batch_df, table, metadata)

    return start(stream_df.writeStream.foreachBatch(process_batch), table_path, every)


def is_batch_committed(table: StoredTable, metadata: CommitMetadata) -> bool:
    """Return whether the batch identified by `metadata` is already committed to `table`."""
    return table.marks.get(_BATCH_METADATA_KEY, -1) >= metadata[_BATCH_METADATA_KEY]


def start_streaming_merge(
    stream_df: DataFrame,
    table_path: str,
    key_columns: Sequence[str],
    combine_fn: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain a table equal to `combine_fn` applied to all rows streamed so far.

    `combine_fn` must return one row per key and accept its own output as input. Each batch scans
    the affected partitions, but shuffles and writes only the rows for its own keys.
    """

    def merge_batch(
        batch_df: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        if table.exists:
            stored_df = table.read(table.partitions_of(batch_df))
            batch_df = batch_df.unionByName(
                semi_join_keys(stored_df, batch_df.select(*key_columns))
            )
        table.upsert(combine_fn(batch_df), key_columns, metadata)

    return start_foreach_batch(stream_df, table_path, merge_batch, partition_by, every)
