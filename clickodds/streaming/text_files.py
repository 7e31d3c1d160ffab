"""Ingest text logs as they land in a delivery folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickodds.concurrency import run_concurrently
from clickodds.functions.outcomes import is_converted
from clickodds.operators.joins import join_lookup
from clickodds.schema import LABEL
from clickodds.sources.delivery import DeliveryFolder
from clickodds.sources.literals import create_local_df
from clickodds.sources.stored import CommitMetadata, StoredTable
from clickodds.sources.text import (
    STATUS_BLANK,
    FILE_KEY_COLUMNS,
    STATUS_VALID,
    LINE_NO,
    STATUS,
    get_invalid_lines,
    get_valid_lines,
    read_text_files,
)
from clickodds.streaming.runtime import (
    UNLIMITED_FILE_AGE_OPTIONS,
    is_batch_committed,
    start_foreach_batch,
)

# Also limits the number of file names that each batch collects to the driver.
FILES_PER_BATCH = 1000

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LEDGER_SCHEMA = (
    "file_kind string, file_name string, good_lines long, bad_lines long, blank_lines long, "
    "labelled_rows long, conversions long"
)


def start_text_ingest(
    spark: SparkSession,
    source_folder: str,
    output_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest files into ``clicks``, ``quarantine`` and a per-file ``ledger`` under `output_path`.

    Files must be moved into the folder atomically; names starting with _ or a dot are treated as
    incomplete. Only paths are streamed, and the content is read in splits like any batch input.
    The ledger is committed last and records which files have been ingested.
    """
    folder = DeliveryFolder(spark, source_folder)
    ledger_path = f"{output_path}/ledger"
    StoredTable(spark, ledger_path).create_if_missing(
        StructType.fromDDL(_LEDGER_SCHEMA)
    )
    file_stream_df = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            **UNLIMITED_FILE_AGE_OPTIONS,
        )
        .load(source_folder)
        .withColumns(folder.describe(col("_metadata.file_path")))
        .select(*FILE_KEY_COLUMNS, "entry")
    )

    def ingest_batch(
        batch_df: DataFrame, ledger: StoredTable, metadata: CommitMetadata
    ) -> None:
        session = batch_df.sparkSession
        # A file's parts may be listed across several batches; the first batch loads all of them.
        new_files_df = batch_df.join(ledger.read(), list(FILE_KEY_COLUMNS), "left_anti")
        new_files = new_files_df.distinct().collect()
        if not new_files:
            return
        parsed_df = read_text_files(
            session, source_folder, only=[file["entry"] for file in new_files]
        )

        def append_if_uncommitted(table_name: str, df: DataFrame) -> None:
            table = StoredTable(session, f"{output_path}/{table_name}")
            if not is_batch_committed(table, metadata):
                table.append(df, metadata)

        outputs = {
            "clicks": get_valid_lines(parsed_df).drop(LINE_NO),
            "quarantine": get_invalid_lines(parsed_df),
        }
        run_concurrently(
            session,
            [partial(append_if_uncommitted, *output) for output in outputs.items()],
        )
        ledger.append(
            _build_ledger_entries(
                create_local_df(session, new_files, new_files_df.schema), parsed_df
            ),
            metadata,
        )

    return start_foreach_batch(file_stream_df, ledger_path, ingest_batch, every=every)


def _build_ledger_entries(files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Count each file's lines by status, labelled rows and conversions. Header-only files get zeros."""
    is_valid = col(STATUS) == STATUS_VALID
    is_blank = col(STATUS) == STATUS_BLANK
    conditions = {
        "good_lines": is_valid,
        "bad_lines": ~(is_valid | is_blank),
        "blank_lines": is_blank,
        "labelled_rows": is_valid & isnotnull(LABEL),
        "conversions": is_valid & is_converted(),
    }
    counts_df = parsed_df.groupBy(*FILE_KEY_COLUMNS).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return (
        join_lookup(files_df.select(*FILE_KEY_COLUMNS), counts_df, FILE_KEY_COLUMNS)
        .fillna(0, list(conditions))
        .hint("rebalance")
    )
