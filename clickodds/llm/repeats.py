"""Find fingerprints that occur in more than one document.

A corpus has about as many fingerprints as words, so they are shuffled as packed binary runs at
little more than eight bytes each. Each block of texts is deduplicated before the shuffle and emits
each fingerprint once, which prevents a very common passage from skewing a single task.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from clickodds.llm import blocks
from clickodds.llm.blocks import Batches, map_batches
from clickodds.operators.skew import get_shuffle_partitions

# A task holds one bucket in memory at a time: the distinct fingerprints of this much text. Beyond
# `MAX_TASKS` no partitions are added; each task reads several buckets from a spillable sort.
TEXT_BYTES_PER_BUCKET = 12 << 20
MAX_TASKS = 50_000
MIN_MERGE_SIZE = 1 << 21

RUN_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "settled": pa.bool_(),
        "values": pa.binary(),
        "docs": pa.binary(),
    }
)


class Fingerprints(NamedTuple):
    """Each item's comparison hash (`values`), partition hash (`routes`) and text index (`rows`)."""

    values: np.ndarray
    routes: np.ndarray
    rows: np.ndarray


Fingerprinter = Callable[[pa.Array], Fingerprints]
Run = tuple[np.ndarray, np.ndarray]


def add_repeated_fingerprints(
    texts: DataFrame, fingerprint: Fingerprinter, spare_first: bool
) -> DataFrame:
    """Add a `repeats` column to (`doc_id`, `text`): fingerprints shared with another id, or null.

    With `spare_first`, a fingerprint does not count as repeated in the smallest id that has it.
    The list is unordered and may contain duplicates.
    """
    texts_with_id = texts.where(col("doc_id").isNotNull())
    total_bytes = texts_with_id.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    buckets = max(num_partitions, total_bytes // TEXT_BYTES_PER_BUCKET + 1)
    num_tasks = max(num_partitions, min(buckets, MAX_TASKS))
    schema = from_arrow_schema(RUN_SCHEMA)
    options = {"buckets": buckets, "spare": spare_first}
    repeats = (
        map_batches(
            texts_with_id,
            _partition_fingerprints,
            schema,
            fingerprint=fingerprint,
            **options,
        )
        .transform(
            _map_buckets, num_tasks, partial(_find_bucket_repeats, **options), schema
        )
        .transform(
            _map_buckets,
            num_tasks,
            _group_repeats_by_document,
            "doc_id long, repeats array<long>",
        )
    )
    return texts.join(repeats, "doc_id", "left")


def is_repeated(
    values: np.ndarray, rows: np.ndarray, repeats: pa.ListArray
) -> np.ndarray:
    """Return a mask of the fingerprints that appear in their row's `repeats`."""
    flat_repeats, offsets = blocks.flat(repeats)
    repeat_keys = flat_repeats.view(np.uint64) ^ blocks.mix64(blocks.owners(offsets))
    mask = pc.is_in(pa.array(values ^ blocks.mix64(rows)), pa.array(repeat_keys))
    return mask.to_numpy(zero_copy_only=False)


def _map_buckets(
    runs: DataFrame,
    num_tasks: int,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Assign buckets to tasks round-robin and stream each bucket's runs through `func`."""

    def apply_per_bucket(batches: Batches) -> Batches:
        for bucket in blocks.iter_sorted_groups(batches, "bucket"):
            yield from func(bucket)

    partitioned = runs.repartitionById(num_tasks, "bucket").sortWithinPartitions(
        "bucket"
    )
    return map_batches(partitioned, apply_per_bucket, schema)


def _find_firsts_and_repeats(
    values: np.ndarray, docs: np.ndarray, spare_first: bool
) -> Run:
    """Return the indices of each fingerprint's first occurrence by doc id, and of the repeats."""
    order = np.argsort(values)
    dup_idx = order[~_is_singleton(blocks.run_start_mask(values[order]))]
    dup_idx = dup_idx[np.lexsort((docs[dup_idx], values[dup_idx]))]
    is_first = blocks.run_start_mask(values[dup_idx])
    keep_mask = np.ones(len(values), bool)
    keep_mask[dup_idx[~is_first]] = False
    is_first_in_doc = is_first | blocks.run_start_mask(docs[dup_idx])
    dup_idx = dup_idx[is_first_in_doc]
    is_first = is_first[is_first_in_doc]
    return (
        np.flatnonzero(keep_mask),
        dup_idx[~is_first if spare_first else ~_is_singleton(is_first)],
    )


def _is_singleton(is_run_start: np.ndarray) -> np.ndarray:
    return is_run_start & np.roll(is_run_start, -1)


def _partition_fingerprints(
    batches: Batches, fingerprint: Fingerprinter, buckets: int, spare: bool
) -> Batches:
    for block in blocks.iter_text_blocks(batches):
        block = block.sort_by("doc_id")
        values, partition_hashes, rows = fingerprint(block["text"])
        docs = block["doc_id"].to_numpy()[rows]
        first_idx, repeat_idx = _find_firsts_and_repeats(values, docs, spare)
        yield _serialize_runs(
            values[first_idx],
            docs[first_idx],
            partition_hashes[first_idx],
            buckets,
            settled=False,
        )
        yield _serialize_repeats(values[repeat_idx], docs[repeat_idx], buckets)


def _find_bucket_repeats(batches: Batches, buckets: int, spare: bool) -> Batches:
    """Find one bucket's repeats, keeping only each fingerprint's first document between merges."""
    runs: list[Run] = []

    def merge_runs() -> pa.RecordBatch:
        values, docs = map(np.concatenate, zip(*runs, strict=True))
        runs.clear()
        first_idx, repeat_idx = _find_firsts_and_repeats(values, docs, spare)
        runs.append((values[first_idx], docs[first_idx]))
        return _serialize_repeats(values[repeat_idx], docs[repeat_idx], buckets)

    for batch in batches:
        yield batch.filter(batch["settled"]).cast(RUN_SCHEMA)
        runs.append(_deserialize_runs(batch.filter(pc.invert(batch["settled"]))))
        if sum(len(docs) for _, docs in runs[1:]) > max(
            len(runs[0][1]), MIN_MERGE_SIZE
        ):
            yield merge_runs()
    yield merge_runs()


def _group_repeats_by_document(batches: Batches) -> Batches:
    """Group a bucket's repeats into one row per document."""
    values, docs = map(
        np.concatenate, zip(*map(_deserialize_runs, batches), strict=True)
    )
    order = np.argsort(docs)
    offsets = blocks.run_offsets(blocks.run_start_mask(docs[order]))
    repeats = blocks.to_list_array(values[order].view(np.int64), offsets)
    yield pa.record_batch({"doc_id": docs[order[offsets[:-1]]], "repeats": repeats})


def _serialize_repeats(
    values: np.ndarray, docs: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Serialize confirmed repeats, bucketed by document id rather than by fingerprint."""
    order = np.argsort(docs)
    return _serialize_runs(
        values[order], docs[order], blocks.mix64(docs[order]), buckets, settled=True
    )


def _serialize_runs(
    values: np.ndarray,
    docs: np.ndarray,
    partition_hashes: np.ndarray,
    buckets: int,
    settled: bool,
) -> pa.RecordBatch:
    """Serialize to one row per bucket, encoding `docs` as varint (id delta, count) pairs."""
    bucket_ids = (((partition_hashes >> 32) * np.uint64(buckets)) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    values = values[order]
    docs = docs[order]
    doc_offsets = blocks.run_offsets(
        blocks.run_start_mask(bucket_ids) | blocks.run_start_mask(docs)
    )
    doc_ids = docs[doc_offsets[:-1]]
    bucket_ids = bucket_ids[doc_offsets[:-1]]
    is_bucket_start = blocks.run_start_mask(bucket_ids)
    bucket_offsets = blocks.run_offsets(is_bucket_start)
    deltas = np.where(is_bucket_start, doc_ids, np.diff(doc_ids, prepend=0))
    data, byte_offsets = blocks.encode_varints(
        np.column_stack([deltas, np.diff(doc_offsets)]).ravel()
    )
    columns = {
        "bucket": bucket_ids[is_bucket_start].astype(np.int32),
        "settled": np.full(len(bucket_offsets) - 1, settled),
        "values": blocks.to_string_array(
            values, doc_offsets[bucket_offsets] * values.itemsize, pa.binary()
        ),
        "docs": blocks.to_string_array(
            data, byte_offsets[2 * bucket_offsets], pa.binary()
        ),
    }
    return pa.record_batch(columns, schema=RUN_SCHEMA)


def _deserialize_runs(batch: pa.RecordBatch) -> Run:
    data, byte_offsets = blocks.get_text_buffers(batch["docs"])
    decoded, varint_offsets = blocks.decode_varints(data)
    run_offsets = np.searchsorted(varint_offsets, byte_offsets) // 2
    prefix_sums = blocks.lengths_to_offsets(decoded[::2])
    doc_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[run_offsets[:-1]], np.diff(run_offsets)
    )
    values, _ = blocks.get_text_buffers(batch["values"])
    return values.view(np.uint64), np.repeat(doc_ids, decoded[1::2])
