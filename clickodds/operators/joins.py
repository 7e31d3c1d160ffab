"""Skew-tolerant joins."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    equal_null,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from clickodds.functions.keys import all_not_null
from clickodds.operators.skew import (
    DUPLICATE_KEY,
    SkewedKeys,
    add_deterministic_row_id,
    find_skewed_keys,
    get_shuffle_partitions,
)
from clickodds.schema import ID, SCORE, KeySet

MAX_BROADCAST_ROWS_SETTING = "spark.clickodds.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

LookupFn = Callable[[DataFrame, Mapping[KeySet, DataFrame]], DataFrame]

_SALT = "_salt"
_SALT_ROW_ID = "_salt_serial"


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
) -> DataFrame:
    """Left join `rows` to `lookup_df`, which must have one row per key.

    Unmatched rows get nulls. Null join keys match nothing unless `match_nulls` is set.

    Adaptive execution broadcasts `lookup_df` if it turns out to be small, and splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle; the null-safe
    condition ensures this even for a table that was just aggregated by the same keys.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def lookup_each(
    rows: DataFrame,
    tables: Mapping[KeySet, DataFrame],
    match_nulls: bool = False,
    heavy: Mapping[KeySet, SkewedKeys] | None = None,
) -> DataFrame:
    """Apply `join_lookup` with one table per key set, salting skewed keys.

    Rows with a skewed key are spread over many tasks, and the lookup row is replicated per salt.
    Unless passed as `heavy`, skewed keys (including `DUPLICATE_KEY`) are detected in one pass over
    `rows`.
    """
    has_ids = ID in rows.columns
    if heavy is None:
        heavy = find_skewed_keys(
            rows, [*tables, DUPLICATE_KEY] if has_ids else list(tables)
        )
    salt_source = ID
    if heavy.keys() & tables.keys() and (DUPLICATE_KEY in heavy or not has_ids):
        rows, salt_source = add_deterministic_row_id(rows, _SALT_ROW_ID), _SALT_ROW_ID

    for keys, lookup_df in tables.items():
        # Equal values of different types hash differently, so only salt when the key types match.
        if keys in heavy and all(
            rows.schema[k].dataType == lookup_df.schema[k].dataType for k in keys
        ):
            num_salts = heavy[keys].pieces
            rows = rows.withColumn(_SALT, pmod(F.hash(salt_source), num_salts))
            lookup_df = lookup_df.withColumn(
                _SALT, explode(sequence(lit(0), num_salts - 1))
            )
            rows = join_lookup(rows, lookup_df, [*keys, _SALT], match_nulls)
        else:
            rows = join_lookup(rows, lookup_df, keys, match_nulls)
    return rows.drop(_SALT, _SALT_ROW_ID)


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast threshold in narrow rows. It affects join strategy, never results."""
    return int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, row_weight: int = 1) -> DataFrame:
    """Count `df` and add a broadcast hint if it is within `max_broadcast_rows`.

    Deciding up front avoids shuffling the other side, which adaptive execution may already have
    started by the time it learns the size. `df` should be cheap to read twice. Each of its rows
    counts as `row_weight` narrow rows.
    """
    is_small = df.count() * row_weight <= max_broadcast_rows(df.sparkSession)
    return broadcast(df) if is_small else df


def with_join_hint(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Add a join hint to a narrow lookup table to avoid sorting the other side.

    Use a broadcast join if `row_count` is within `max_broadcast_rows`, or a shuffle hash join if the
    average partition is. Larger tables fall back to a sort-merge join, which can spill.
    """
    broadcast_limit = max_broadcast_rows(lookup_df.sparkSession)
    if row_count <= broadcast_limit:
        return broadcast(lookup_df)
    if row_count <= broadcast_limit * get_shuffle_partitions(lookup_df.sparkSession):
        return lookup_df.hint("shuffle_hash")
    return lookup_df


def semi_join_keys(
    rows: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Return the `rows` that match `keys_df` on all of its columns, using null-safe equality.

    A small `keys_df` is broadcast to avoid shuffling `rows`; a large one goes through a salted
    join. The keys are counted first unless an upper bound is given as `key_count`.
    """
    return _filter_by_keys(rows, keys_df, key_count, wanted=True)


def anti_join_keys(
    rows: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Return the `rows` with no match in `keys_df`, the complement of `semi_join_keys`."""
    return _filter_by_keys(rows, keys_df, key_count, wanted=False)


def _filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key_count: int | None, wanted: bool
) -> DataFrame:
    key_columns = tuple(keys_df.columns)
    if key_count is None:
        keys_df = keys_df.distinct()
        key_count = keys_df.count()
    if key_count <= max_broadcast_rows(rows.sparkSession):
        lookup_df = broadcast(
            keys_df.toDF(*(f"_listed_{name}" for name in key_columns))
        )
        condition = [equal_null(name, f"_listed_{name}") for name in key_columns]
        return rows.join(lookup_df, condition, "left_semi" if wanted else "left_anti")
    lookup_df = keys_df.distinct().withColumn("_listed", lit(True))
    flagged_df = lookup_each(rows, {key_columns: lookup_df}, match_nulls=True)
    return flagged_df.filter(isnotnull("_listed") == wanted).drop("_listed")


def lookup_batch(batch_df: DataFrame, tables: Mapping[KeySet, DataFrame]) -> DataFrame:
    """Apply `lookup_each` to tables far larger than the batch, pre-filtering them to its keys.

    The filter is skipped if there are too many keys to broadcast, as the table would then be
    shuffled twice.
    """
    batch_size = batch_df.count()
    broadcast_limit = max_broadcast_rows(batch_df.sparkSession)
    filtered_tables = {}
    for keys, lookup_df in tables.items():
        keys_df = batch_df.select(*keys)
        key_count = batch_size
        if batch_size > broadcast_limit:
            keys_df = keys_df.distinct()
            key_count = keys_df.count()
        filtered_tables[keys] = (
            semi_join_keys(lookup_df, keys_df, key_count)
            if key_count <= broadcast_limit
            else lookup_df
        )
    return lookup_each(batch_df, filtered_tables)


def join_feature_blocks(
    blocks: Sequence[DataFrame], row_key: Sequence[str]
) -> DataFrame:
    """Full outer join feature blocks on `row_key`, which must be unique and non-null in each block.

    A row missing from a block is kept, with nulls for that block's columns.
    """
    feature_names = [
        name for block in blocks for name in block.columns if name not in row_key
    ]
    if len(feature_names) != len(set(feature_names)):
        raise ValueError("feature blocks share columns besides the row key")
    return reduce(lambda left, right: left.join(right, list(row_key), "full"), blocks)


def join_scores_to_requests(
    requests: DataFrame, scores: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Left join requests to scores on click id, including the scores' `passthrough_columns`.

    Each id fans out to its request count times its score count, so input sizes do not reveal the
    skew. For ids with a large fan-out, the requests are salted and the scores are replicated.
    """
    scores = scores.select(ID, *passthrough_columns, SCORE)
    tagged_df = requests.select(ID, lit(True).alias("asks")).union(
        scores.select(ID, lit(False))
    )
    output_count = count_if("asks") * greatest(count_if(~col("asks")), lit(1))
    skewed_keys = find_skewed_keys(
        tagged_df.groupBy(ID).agg(output_count.alias("lines")),
        [DUPLICATE_KEY],
        weight="lines",
    )
    if skewed_keys:
        num_salts = skewed_keys[DUPLICATE_KEY].pieces
        num_partitions = get_shuffle_partitions(requests.sparkSession)
        salted_df = add_deterministic_row_id(requests, _SALT_ROW_ID).withColumn(
            _SALT, pmod(F.hash(_SALT_ROW_ID), num_salts)
        )
        replicated_df = scores.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        # An explicit partition count stops adaptive execution from coalescing the small inputs.
        joined_df = salted_df.repartition(num_partitions, ID, _SALT).join(
            replicated_df, [ID, _SALT], "left"
        )
    else:
        joined_df = requests.join(scores, ID, "left")
    return joined_df.select(*requests.columns, *passthrough_columns, SCORE)
