"""Reshape to long format (one row per input row and key set) to aggregate all key sets at once."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from clickodds.functions.keys import distinct_key_columns, key_set_name
from clickodds.schema import KeySet

KEY_SET = "key_set"
KEY_COLUMN = "key_column"
KEY_VALUE = "key_value"


def _key_set_contains(column: str, key_sets: Sequence[KeySet]) -> Column:
    return col(KEY_SET).isin(
        [key_set_name(keys) for keys in key_sets if column in keys]
    )


def has_non_null_key(key_sets: Sequence[KeySet]) -> Column:
    """Return a predicate for long-format rows with no nulls in their own key set's columns."""
    conditions = (
        isnotnull(name) | ~_key_set_contains(name, key_sets)
        for name in distinct_key_columns(key_sets)
    )
    return reduce(operator.and_, conditions)


def explode_key_sets(
    df: DataFrame,
    key_sets: Sequence[KeySet],
    passthrough_columns: Sequence[Column | str],
    keep_null_keys: bool = False,
) -> DataFrame:
    """Return `key_set`, the key columns (null outside the row's set) and `passthrough_columns`."""
    key_columns = distinct_key_columns(key_sets)
    projected_df = df.select(*key_columns, *passthrough_columns)
    key_set_names = lit([key_set_name(keys) for keys in key_sets])
    exploded_df = projected_df.select(
        explode(key_set_names).alias(KEY_SET), "*"
    ).withColumns(
        {
            name: when(_key_set_contains(name, key_sets), col(name))
            for name in key_columns
        }
    )
    return (
        exploded_df
        if keep_null_keys
        else exploded_df.filter(has_non_null_key(key_sets))
    )


def explode_key_columns(
    df: DataFrame, key_columns: Sequence[str], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to `passthrough_columns`, `key_column` and `key_value`, dropping null keys."""
    unpivoted_df = df.unpivot(
        list(passthrough_columns), list(key_columns), KEY_COLUMN, KEY_VALUE
    )
    return unpivoted_df.filter(isnotnull(KEY_VALUE))
