"""Text log ingestion. Invalid lines are written to a quarantine table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clickodds.concurrency import run_concurrently
from clickodds.plans.snapshot import Snapshot
from clickodds.presets import UTC_OFFSET_HOURS
from clickodds.schema import CLICK_SCHEMA, ID, TEXT_COLUMNS
from clickodds.sources.delivery import TextSource, fingerprint_files
from clickodds.sources.stored import StoredTable
from clickodds.sources.text import (
    FILE_KIND,
    FILE_NAME,
    LINE_NO,
    get_invalid_lines,
    get_valid_lines,
    read_text_files,
)

# Every valid line in a file of this kind is a scoring request.
REQUEST_KIND = "test_b"

# The snapshot drops the list columns, so skip parsing them.
SNAPSHOT_FIELDS = StructType(
    [field for field in CLICK_SCHEMA if field.name not in TEXT_COLUMNS]
)


def ingest_text(spark: SparkSession, source: TextSource, output_path: str) -> DataFrame:
    """Overwrite ``clicks`` and ``quarantine`` under `output_path` and return the stored clicks."""
    parsed_df = read_text_files(spark, source)
    StoredTable(spark, f"{output_path}/quarantine").replace(
        get_invalid_lines(parsed_df)
    )
    clicks_df = get_valid_lines(parsed_df).drop(FILE_NAME, LINE_NO)
    return StoredTable(spark, f"{output_path}/clicks").replace(clicks_df)


def read_requests(
    spark: SparkSession, paths: Sequence[str], quarantine_path: str
) -> DataFrame:
    """Return valid request lines with their file name and line number, and quarantine the rest."""
    parsed_df = read_text_files(spark, {REQUEST_KIND: paths}, SNAPSHOT_FIELDS)
    StoredTable(spark, quarantine_path).replace(get_invalid_lines(parsed_df))
    return get_valid_lines(parsed_df)


def prepare_text(
    spark: SparkSession,
    source: TextSource,
    snapshot_path: str,
    utc_offset_hours: float = UTC_OFFSET_HOURS,
    request_kind: str = REQUEST_KIND,
    reuse: bool = False,
) -> DataFrame:
    """Overwrite the snapshot with the prepared text logs and return the stored snapshot.

    The ``quarantine`` table and the ``requests`` table, which records file and line order, are
    written alongside it. With `reuse`, the rebuild is skipped if a complete snapshot already exists
    for the same files and settings.
    """
    snapshot = Snapshot(spark, snapshot_path)
    quarantine_table = StoredTable(spark, f"{snapshot_path}/quarantine")
    requests_table = StoredTable(spark, f"{snapshot_path}/requests")
    fingerprint = [fingerprint_files(spark, source), utc_offset_hours, request_kind]
    output_tables = (snapshot.clicks, quarantine_table, requests_table)
    if reuse and all(
        table.marks.get("origin") == fingerprint for table in output_tables
    ):
        return snapshot.read()

    parsed_df = read_text_files(spark, source, SNAPSHOT_FIELDS)
    clicks_df = get_valid_lines(parsed_df)
    log = clicks_df.select(*SNAPSHOT_FIELDS.names)
    requests_df = clicks_df.filter(col(FILE_KIND) == request_kind).select(
        FILE_NAME, LINE_NO, ID
    )
    metadata = {"origin": fingerprint}
    run_concurrently(
        spark,
        [
            partial(snapshot.replace, [log], utc_offset_hours, metadata),
            partial(quarantine_table.replace, get_invalid_lines(parsed_df), metadata),
            partial(requests_table.replace, requests_df, metadata),
        ],
    )
    return snapshot.read()
