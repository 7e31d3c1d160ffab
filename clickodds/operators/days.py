"""Filters for a target day and its lookback window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from clickodds.functions.local_time import day_number
from clickodds.schema import DAY


def number_days(log: DataFrame) -> DataFrame:
    """Convert `day` from a day of the month to a day number, in which day 31 precedes day 1."""
    return log.withColumn(DAY, day_number(col(DAY)))


def in_lookback(target_day: int, days: int, day_column: str = DAY) -> Column:
    """Return a predicate for the `days` full days before the target day, which is excluded."""
    return col(day_column).between(target_day - days, target_day - 1)


def filter_to_day(log: DataFrame, target_day: int, day_column: str = DAY) -> DataFrame:
    """Return the clicks on the target day."""
    return log.filter(col(day_column) == target_day)


def filter_to_lookback(
    log: DataFrame, target_day: int, days: int, day_column: str = DAY
) -> DataFrame:
    """Return the clicks in the target day's lookback window."""
    return log.filter(in_lookback(target_day, days, day_column))
