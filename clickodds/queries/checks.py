"""Data quality checks and reports on the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from clickodds.model.matrix import split_by_label
from clickodds.operators import quality
from clickodds.operators.reports import traffic_by_hour
from clickodds.queries.inputs import (
    LOG_TABLES,
    TEST_B,
    TEXT_LINES,
    read_input,
    read_log,
    read_target_day,
    table_path,
)
from clickodds.schema import LABEL
from clickodds.sources.scratch import new_scratch_path
from clickodds.sources.stored import StoredTable
from clickodds.sources.text import (
    FILE_KIND,
    get_invalid_lines,
    parse_line_table,
    profile_line_table,
)


def text_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write invalid text lines and their rejection reasons to a quarantine table and return it."""
    invalid_df = get_invalid_lines(
        parse_line_table(read_input(spark, sf_dir, TEXT_LINES))
    )
    return (
        StoredTable(spark, new_scratch_path(spark, "quarantine"))
        .replace(invalid_df)
        .drop(FILE_KIND)
    )


def text_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the value types of each text file column to detect new columns and malformed data."""
    return profile_line_table(read_input(spark, sf_dir, TEXT_LINES))


def log_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls, unknown-value sentinels and distinct values per numeric column in each log."""
    tables = {name: spark.read.parquet(table_path(sf_dir, name)) for name in LOG_TABLES}
    return quality.profile_numeric_columns(tables)


def repeated_instance_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate click ids. One version means exact duplicates; more mean distinct clicks."""
    logs = {
        name.removeprefix("ad_"): read_input(spark, sf_dir, name) for name in LOG_TABLES
    }
    return quality.find_duplicate_ids(logs)


def request_coverage_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests that would get no score or multiple output rows, without training a model."""
    _, unlabelled_df = split_by_label(read_target_day(spark, sf_dir, LABEL))
    return quality.find_invalid_requests(
        read_input(spark, sf_dir, TEST_B), unlabelled_df
    )


def level_code_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the decoded value of each level code in the log and flag collisions."""
    return quality.check_level_codes(read_log(spark, sf_dir))


def hourly_conversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report traffic, labels and conversion rate by local hour, to pick a target day and holdout."""
    return traffic_by_hour(read_log(spark, sf_dir))
