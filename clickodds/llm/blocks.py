"""NumPy and Arrow helpers for tasks that process text a few megabytes at a time.

Nested lists are stored flattened, with `offsets` holding each list's start index followed by the
total length.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Per-word and per-shingle arrays use about 50 times the memory of the source text.
BLOCK_BYTES = 1 << 20
BATCH_BYTES = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


class Words(NamedTuple):
    """The flattened words of several texts, in order, with per-text offsets."""

    values: pa.Array
    offsets: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size to bound memory in both the JVM and Python workers."""
    spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused memory to the OS on exit, since Python workers are reused by later stages."""
    # Arrow's default allocator would retain a second memory pool alongside NumPy's.
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame,
    function: Callable[..., Batches],
    schema: StructType | str,
    **kwargs
) -> DataFrame:
    """Apply ``function(batches, **kwargs)`` with ``mapInArrow``, keeping memory usage low."""

    def process_partition(batches: Batches) -> Batches:
        with returning_memory():
            yield from function(batches, **kwargs)

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def iter_text_blocks(
    batches: Batches, column: str = "text", size: int | None = None
) -> Batches:
    """Yield batch slices with about `size` bytes (default `BLOCK_BYTES`) in `column`.

    A text larger than the block size is not split.
    """
    for batch in batches:
        if len(batch):
            offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
            num_blocks = round(offsets[-1] / (size or BLOCK_BYTES))
            block_starts = np.flatnonzero(
                run_start_mask(offsets[:-1] * num_blocks // (offsets[-1] + 1))
            )
            for start, end in pairwise([*block_starts, len(batch)]):
                yield batch.slice(start, end - start)


def iter_sorted_groups(batches: Batches, column: str) -> Iterable[Batches]:
    """Lazily group batch slices by `column`. The input must be sorted by that column."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            run_offsets(run_start_mask(batch[column].to_numpy()))
        )
    )
    return (group for _, group in groupby(slices, lambda rows: rows[column][0].as_py()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(start_mask: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets."""
    return np.append(np.flatnonzero(start_mask), len(start_mask))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a zero-copy string or binary array over the bytes of `data`, split at `offsets`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    values = word_lists.flatten()
    non_empty = pc.binary_length(values).to_numpy() > 0
    return Words(
        values.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def split_at_boundaries(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Words:
    """Split texts losslessly. `boundary_fn` takes the bytes and a mask of text starts, and returns
    that mask with the first byte of each additional segment set."""
    data, offsets = get_text_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[:-1] = boundary_fn(data, is_boundary[:-1])
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        to_string_array(data, boundaries, pa.string()),
        np.searchsorted(boundaries, offsets),
    )


def lookup_byte_pairs(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return ``table[previous byte, byte]`` for every byte, wrapping around for the first one."""
    return table.ravel()[np.roll(data, 1).astype(np.uint16) << 8 | data]


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's dictionary code (local to this array) and its 64-bit hash."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    codes = encoded.indices.to_numpy()
    return codes, hashes[codes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit integers as unsigned LEB128 varints and return the bytes and offsets."""
    numbers = numbers.view(np.uint64)
    limits = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
    lengths = np.searchsorted(limits, numbers, "right") + 1
    offsets = lengths_to_offsets(lengths)
    shifts = 7 * concat_ranges(0, lengths).view(np.uint64)
    data = (np.repeat(numbers, lengths) >> shifts).astype(np.uint8) | 0x80
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode bytes written by `encode_varints` and return the integers and their byte offsets."""
    offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    shifted_bits = (data & 0x7F).astype(np.int64) << 7 * concat_ranges(
        0, np.diff(offsets)
    )
    return np.diff(lengths_to_offsets(shifted_bits)[offsets]), offsets


def compress_numbers(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress small numbers, so that their zero high bytes compress well."""
    return zstandard.compress(
        numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1
    )


def decompress_numbers(compressed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return np.frombuffer(
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.tobytes(), dtype
    )
