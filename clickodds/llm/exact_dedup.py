"""Exact deduplication with an extendible hash index, using only DataFrame operations.

Each document is keyed by a content hash. A directory maps key prefixes to buckets, so each bucket
covers a key range. The directory doubles while any bucket exceeds its capacity, and only those
buckets are split. Each bucket is processed by one task, which chains entries with the same key and
compares their bytes, so hash collisions never merge different texts.

Splitting cannot separate duplicates of the same text. A bucket skewed by duplicates is salted into
overflow pages that are processed independently, and only one entry per text and page is then
compared across pages.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clickodds.llm import corpus
from clickodds.llm.tables import materialize
from clickodds.operators.skew import get_shuffle_partitions

BUCKET_BYTES = 64 << 20
# Use smaller buckets for a small corpus so that each task still gets several.
BUCKETS_PER_TASK = 4
MIN_BUCKET_BYTES = 4096
ENTRY_OVERHEAD_BYTES = 64
KEY_BITS = 62

# Caps the broadcast directory at two million slots, enough for 128 TB at the default bucket size.
MAX_DEPTH = 21

CHAIN_LINK_COLUMNS = ["bucket", "page", "key", "link"]


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per input row: `doc_id`, `text_hash`, `keep_id`, `group_size`, `kept` and the
    `text_sha256` of the whitespace-free text. A group's canonical row has the most code points,
    with ties broken by smallest id (nulls last). Null, empty and blank texts form one group.
    Duplicate rows all count towards `group_size`, and exactly one row per group is marked `kept`.
    Texts are compared in full, other columns are ignored, and an empty corpus returns no rows.

    `bucket_bytes` and `key_bits` tune the index and do not affect the result.
    """
    pages = build_index(docs, bucket_bytes, key_bits)
    overflow_entries = pages.filter("overflows")
    page_heads = _select_canonical(
        overflow_entries.filter("kept"), ["bucket", "key", "content"], col("group_size")
    )
    head_results = page_heads.select(
        *CHAIN_LINK_COLUMNS, "keep_id", "group_size", col("kept").alias("head_kept")
    )
    overflow_results = (
        overflow_entries.drop("keep_id", "group_size")
        .join(head_results, CHAIN_LINK_COLUMNS)
        .withColumn("kept", col("kept") & col("head_kept"))
    )
    columns = ["doc_id", "text_hash", "keep_id", "group_size", "kept", "text_sha256"]
    return (
        pages.filter("NOT overflows")
        .select(columns)
        .union(overflow_results.select(columns))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all their columns."""
    identity = struct("doc_id", "text_hash").alias("identity")
    canonical_keys = find_exact_duplicates(docs).filter("kept").select(identity)
    return corpus.deduplicate_by_key(
        corpus.pack_rows(docs).join(canonical_keys, "identity", "semi"), "identity"
    )


def build_index(docs: DataFrame, bucket_bytes: int, key_bits: int) -> DataFrame:
    """Materialize the index pages: one entry per row, with duplicates marked within each page.

    `link` is the entry's position in the collision chain of distinct texts for its key. `content`
    is stored only when another page may contain the same text.
    """
    entries = _build_entries(docs, key_bits)
    directory, depth = build_directory(entries, bucket_bytes, key_bits)
    partitioned_entries = (
        entries.withColumn("slot", shiftright("key", key_bits - depth))
        .join(broadcast(directory), "slot")
        .withColumn(
            "page", pmod(xxhash64("doc_id", spark_partition_id()), col("pages"))
        )
        .repartition("bucket", "page")
    )
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("content")
    marked_entries = _select_canonical(
        partitioned_entries, ["bucket", "page", "key", "content"], lit(1)
    )
    has_overflow = col("pages") > 1
    pages = marked_entries.withColumn("link", dense_rank().over(chain_window)).select(
        *CHAIN_LINK_COLUMNS,
        "doc_id",
        "text_hash",
        "n_chars",
        "keep_id",
        "group_size",
        "kept",
        sha2("content", 256).alias("text_sha256"),
        has_overflow.alias("overflows"),
        when(has_overflow & col("kept"), col("content")).alias("content"),
    )
    return materialize(pages, "hash-pages")


def build_directory(
    entries: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Materialize the hash directory and return it with its global depth.

    Each row maps a `slot` to a `bucket`, identified by the first key in its range, along with the
    bucket's local `depth` and its number of `pages`.
    """
    spark = entries.sparkSession
    entry_bytes = octet_length("content").cast("long") + ENTRY_OVERHEAD_BYTES
    sizes_by_key = entries.select("key", entry_bytes.alias("size")).groupBy("key")
    key_sizes = materialize(
        sizes_by_key.agg(F.max("size").alias("once"), F.sum("size").alias("all")),
        "keys",
    )
    total_bytes = key_sizes.agg(F.sum("all")).first()[0] or 0
    target_bytes = total_bytes // (BUCKETS_PER_TASK * get_shuffle_partitions(spark))
    capacity = min(bucket_bytes, max(target_bytes, MIN_BUCKET_BYTES))
    max_depth = min((total_bytes // capacity).bit_length() + 1, MAX_DEPTH, key_bits)

    prefix_sizes = _compute_prefix_sizes(key_sizes, max_depth, key_bits)
    oversized_buckets = prefix_sizes.filter(
        f"once > {capacity} AND keys > 1 AND depth < {max_depth}"
    )
    depth = oversized_buckets.agg(F.max("depth") + 1).first()[0] or 0
    slots = spark.range(0, 1, 1, 1).selectExpr(
        "id AS slot", "0 AS depth", "id AS prefix"
    )
    for _ in range(depth):
        slots = _double_directory(slots, oversized_buckets)

    page_count = greatest(ceil((col("all") - col("once")) / capacity), lit(1))
    first_key = expr(f"shiftleft(prefix, {key_bits} - depth)")
    directory = slots.join(prefix_sizes, ["depth", "prefix"], "left").select(
        "slot", first_key.alias("bucket"), "depth", page_count.alias("pages")
    )
    return materialize(directory, "hash-directory"), depth


def _build_entries(docs: DataFrame, key_bits: int) -> DataFrame:
    # Literal replacements operate on bytes and are several times faster than a single regex.
    content = reduce(replace, map(lit, corpus.ASCII_WHITESPACE), corpus.text())
    normalized_docs = docs.select(
        corpus.row_identity(),
        length(corpus.text()).alias("n_chars"),
        content.alias("content"),
    )
    key = shiftrightunsigned(xxhash64("content"), 64 - key_bits)
    return normalized_docs.select("identity.*", "n_chars", "content", key.alias("key"))


def _compute_prefix_sizes(
    key_sizes: DataFrame, max_depth: int, key_bits: int
) -> DataFrame:
    """Compute the key count, deduplicated bytes and total bytes per `depth` and key `prefix`."""
    sums = [F.sum(name).alias(name) for name in ("keys", "once", "all")]
    by_longest_prefix = key_sizes.withColumn("keys", lit(1)).groupBy(
        shiftright("key", key_bits - max_depth).alias("finest")
    )
    prefix_sizes = (
        by_longest_prefix.agg(*sums)
        .withColumn("depth", explode(sequence(lit(0), lit(max_depth))))
        .groupBy(
            "depth", expr(f"shiftright(finest, {max_depth} - depth)").alias("prefix")
        )
        .agg(*sums)
    )
    return materialize(prefix_sizes, "key-ranges")


def _double_directory(slots: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
    """Split each slot in two. Both point to the original bucket unless it must also be split."""
    buckets_to_split = broadcast(
        oversized_buckets.select("depth", "prefix", lit(True).alias("splits"))
    )
    return (
        slots.join(buckets_to_split, ["depth", "prefix"], "left")
        .withColumn("slot", expr("explode(array(2 * slot, 2 * slot + 1))"))
        .selectExpr(
            "slot",
            "if(splits, depth + 1, depth) AS depth",
            "if(splits, slot, prefix) AS prefix",
        )
    )


def _select_canonical(
    entries: DataFrame, group_cols: list[str], row_count: Column
) -> DataFrame:
    """Set `keep_id`, `group_size` and `kept` per group, weighting each entry by `row_count`."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("n_chars"), asc_nulls_last("doc_id"), "text_hash"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.withColumns(
        {
            "keep_id": first("doc_id").over(group_window),
            "group_size": F.sum(row_count).over(group_window),
            "kept": row_number().over(rank_window) == 1,
        }
    )
