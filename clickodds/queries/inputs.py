"""Readers for the query input tables, each located at ``<sf_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clickodds.operators.days import number_days, filter_to_day
from clickodds.operators.prepare import add_day_and_hour
from clickodds.presets import TARGET_DAY
from clickodds.schema import (
    CLICK_SCHEMA,
    DAY,
    DELIVERY_SCHEMA,
    ENTITY_COLUMNS,
    ID,
    LABEL,
    TIME,
    UNLABELLED_SCHEMA,
)
from clickodds.sources.text import LINE_SCHEMA
from clickodds.streaming.runtime import read_parquet_stream

TRAIN = "ad_train"
TEST_A = "ad_test_a"
TEST_B = "ad_test_b"
LATE_ROWS = "ad_late_rows"
TEXT_LINES = "ad_text_lines"

# The click log is the union of these tables. Every TEST_B row is also a scoring request.
LOG_TABLES = (TRAIN, TEST_A, TEST_B)

_SCHEMAS = {
    TRAIN: CLICK_SCHEMA,
    TEST_A: UNLABELLED_SCHEMA,
    TEST_B: UNLABELLED_SCHEMA,
    LATE_ROWS: DELIVERY_SCHEMA,
    TEXT_LINES: LINE_SCHEMA,
}


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir}/{name}.parquet"


def read_input(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(sf_dir, name))


def stream_input(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. Braces make the path a glob, so it can match a single file."""
    return read_parquet_stream(
        spark, table_path(sf_dir, "{" + name + "}"), _SCHEMAS[name]
    )


def read_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the three raw logs in one scan. Rows from the unlabelled test tables get a null label."""
    paths = [table_path(sf_dir, name) for name in LOG_TABLES]
    return spark.read.schema(CLICK_SCHEMA).parquet(*paths)


def with_day_numbers(raw_log: DataFrame) -> DataFrame:
    """Add the local `hour` and a sequential `day` number to a raw log."""
    return number_days(add_day_and_hour(raw_log))


def read_keyed_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the log, selecting only the columns needed for sequence and history features."""
    return with_day_numbers(read_log(spark, sf_dir)).select(
        ID, TIME, *ENTITY_COLUMNS, LABEL, DAY
    )


def read_target_day(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Read the target-day clicks, selecting the id, timestamp, entity keys and `columns`."""
    clicks_df = filter_to_day(with_day_numbers(read_log(spark, sf_dir)), TARGET_DAY)
    return clicks_df.select(ID, TIME, *ENTITY_COLUMNS, *columns)


def select_added_columns(result_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Select the id, the timestamp and the columns of `result_df` that are not in `source_df`."""
    source_columns = set(source_df.columns)
    return result_df.select(
        ID, TIME, *(name for name in result_df.columns if name not in source_columns)
    )
