"""Helpers for downcasting numeric columns to narrower storage types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    isnotnull,
    isnull,
    size,
    when,
)
from pyspark.sql.types import DataType, FloatType


def column_maxima(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``feature, max_value`` row per column, computed in a single pass."""
    maxima_df = df.agg(*(F.max(name).alias(name) for name in columns))
    return maxima_df.unpivot([], list(columns), "feature", "max_value")


def downcast_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to narrower numeric types.

    Values that overflow become null instead of wrapping, and are counted in ``overflowed``.
    """
    downcast_values = {
        name: _safe_downcast(col(name), data_type)
        for name, data_type in target_types.items()
    }
    overflow_flags = array(
        *(isnotnull(name) & isnull(value) for name, value in downcast_values.items())
    )
    return df.withColumns(
        {**downcast_values, "overflowed": size(array_remove(overflow_flags, False))}
    )


def _safe_downcast(value: Column, data_type: DataType) -> Column:
    downcast_value = value.try_cast(data_type)
    if isinstance(data_type, FloatType):
        return when(F.abs(downcast_value) != float("inf"), downcast_value)
    return downcast_value
