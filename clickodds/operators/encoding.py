"""Dictionary encoding of ids as dense codes that preserve their numeric order.

All dictionaries are stored in one table of ``column_name, raw_id, code``. They grow with the log,
so they are built with a distributed sort, applied with joins and never collected to the driver.
"""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, when, zeroifnull

from clickodds.operators.joins import LookupFn, with_join_hint, join_lookup, lookup_each
from clickodds.operators.ordering import with_position
from clickodds.schema import BRAND, ID_COLUMNS, UNKNOWN

COLUMN_NAME = "column_name"
RAW_ID = "raw_id"
CODE = "code"

# In these columns the unknown sentinel maps to itself. Elsewhere it is encoded like any other id.
KEEP_UNKNOWN_COLUMNS = (BRAND,)


def build_dictionaries(
    log: DataFrame,
    columns: Sequence[str] = ID_COLUMNS,
    keep_unknown: Collection[str] = KEEP_UNKNOWN_COLUMNS,
) -> DataFrame:
    """Assign the codes 0, 1, 2, ... to each column's distinct non-null ids in ascending order."""
    return _assign_codes(_distinct_ids(log, columns), keep_unknown)


def build_new_dictionary_entries(
    log: DataFrame,
    dictionaries: DataFrame,
    columns: Sequence[str] = ID_COLUMNS,
    keep_unknown: Collection[str] = KEEP_UNKNOWN_COLUMNS,
) -> DataFrame:
    """Build entries for ids not in `dictionaries`, continuing from each column's highest code."""
    unseen_ids = _distinct_ids(log, columns).join(
        dictionaries, [COLUMN_NAME, RAW_ID], "left_anti"
    )
    # One row per id column, so it is always small enough to broadcast.
    next_codes = dictionaries.groupBy(COLUMN_NAME).agg(
        (F.max(CODE) + 1).alias("first_free")
    )
    new_entries = join_lookup(
        _assign_codes(unseen_ids, keep_unknown), broadcast(next_codes), [COLUMN_NAME]
    )
    offset = zeroifnull(when(col(CODE) != UNKNOWN, col("first_free")))
    return new_entries.select(COLUMN_NAME, RAW_ID, (col(CODE) + offset).alias(CODE))


def encode_ids(
    df: DataFrame,
    dictionaries: DataFrame,
    columns: Sequence[str] = ID_COLUMNS,
    keep_unknown: Collection[str] = KEEP_UNKNOWN_COLUMNS,
    join: LookupFn = lookup_each,
) -> DataFrame:
    """Replace ids with their codes. Null ids stay null, and ids without an entry become null."""
    return _map_ids(df, dictionaries, columns, keep_unknown, RAW_ID, CODE, join)


def decode_ids(
    df: DataFrame,
    dictionaries: DataFrame,
    columns: Sequence[str] = ID_COLUMNS,
    keep_unknown: Collection[str] = KEEP_UNKNOWN_COLUMNS,
) -> DataFrame:
    """Replace codes with their original ids."""
    return _map_ids(df, dictionaries, columns, keep_unknown, CODE, RAW_ID)


def encode_ids_with_unseen_count(
    df: DataFrame, dictionaries: DataFrame, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Apply `encode_ids` and add ``unseen_ids``, the number of ids in the row with no entry."""
    non_null_count = sum(isnotnull(name).cast("int") for name in columns)
    encoded_df = encode_ids(
        df.withColumn("unseen_ids", non_null_count), dictionaries, columns
    )
    return encoded_df.withColumn("unseen_ids", col("unseen_ids") - non_null_count)


def _distinct_ids(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    ids = log.unpivot([], list(columns), COLUMN_NAME, RAW_ID)
    return ids.filter(isnotnull(RAW_ID)).distinct()


def _assign_codes(ids: DataFrame, keep_unknown: Collection[str]) -> DataFrame:
    is_sentinel = col(COLUMN_NAME).isin(*keep_unknown) & (col(RAW_ID) == UNKNOWN)
    ranked_df = with_position(
        ids.withColumn("is_marker", is_sentinel),
        [RAW_ID],
        CODE,
        within=[COLUMN_NAME, "is_marker"],
    )
    code = when(col("is_marker"), UNKNOWN).otherwise(col(CODE))
    return ranked_df.select(COLUMN_NAME, RAW_ID, code.alias(CODE))


def _map_ids(
    df: DataFrame,
    dictionaries: DataFrame,
    columns: Sequence[str],
    keep_unknown: Collection[str],
    source_column: str,
    target_column: str,
    join: LookupFn = lookup_each,
) -> DataFrame:
    dictionary_sizes = Counter(
        dict(dictionaries.groupBy(COLUMN_NAME).count().collect())
    )
    lookup_tables, replacements = {}, {}
    # Codes compress far better than raw ids. Join the large dictionaries last when encoding and
    # first when decoding, so that as many columns as possible are encoded during their shuffles.
    for name in sorted(
        columns,
        key=lambda name: dictionary_sizes[name],
        reverse=target_column == RAW_ID,
    ):
        entries = dictionaries.filter(col(COLUMN_NAME) == name)
        if join is lookup_each:
            entries = with_join_hint(entries, dictionary_sizes[name])
        lookup_tables[(name,)] = entries.select(source_column, target_column).toDF(
            name, f"_new_{name}"
        )
        value = col(f"_new_{name}")
        if name in keep_unknown:
            value = when(col(name) == UNKNOWN, UNKNOWN).otherwise(value)
        replacements[name] = value
    return join(df, lookup_tables).withColumns(replacements).select(*df.columns)
