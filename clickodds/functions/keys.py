"""Helpers for key sets: tuples of column names that form a composite grouping key."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64

from clickodds.schema import KeySet


def all_not_null(columns: Iterable[str]) -> Column:
    """True where none of the columns is null."""
    return reduce(operator.and_, [isnotnull(name) for name in columns] or [lit(True)])


def hash_bucket(columns: Iterable[str], num_buckets: int) -> Column:
    """Hash the columns to a deterministic bucket ID from 0 to `num_buckets - 1`."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def key_set_name(keys: KeySet) -> str:
    """Return the key set's identifier as stored in tables, such as ``user_id+shop_id``."""
    return "+".join(keys)


def feature_prefix(keys: KeySet) -> str:
    """Return the key set's column name prefix, such as ``user_id_shop_id``."""
    return "_".join(keys)


def distinct_key_columns(key_sets: Iterable[KeySet]) -> KeySet:
    """Return the distinct columns across all key sets, in order of first occurrence."""
    return tuple(dict.fromkeys(name for keys in key_sets for name in keys))


def group_by_leading_column(key_sets: Iterable[KeySet]) -> dict[str, list[KeySet]]:
    """Group key sets by their first column, so that each group can share a shuffle."""
    groups: dict[str, list[KeySet]] = {}
    for keys in key_sets:
        groups.setdefault(keys[0], []).append(keys)
    return groups
