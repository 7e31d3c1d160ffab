"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into maximum-length chunks, plus one chunk per set bit in the remaining
token count. Each chunk is its own sequence, so sequences never span documents or need padding.
Sequences of equal length form a bucket, from which a trainer samples batches of a fixed token count.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from clickodds.llm import blocks, corpus
from clickodds.llm.blocks import (
    Batches,
    to_string_array,
    map_batches,
    lengths_to_offsets,
    iter_text_blocks,
)
from clickodds.llm.byte_bpe import ByteBpeTokenizer, read_tokenizer_json
from clickodds.llm.tables import materialize
from clickodds.operators.joins import broadcast_if_small
from clickodds.sources.literals import create_local_df

MAX_LENGTH = 2048
END_OF_DOCUMENT = 1

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, task int, place long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    max_length: int = MAX_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into sequences of power-of-two lengths.

    Returns one row per chunk: `doc_id`, `start`, `length`, `doc_tokens`, `ids` as little-endian
    unsigned 32-bit integers, `sequence_id`, and `offset` in the sequence (always 0). Sequence ids
    are consecutive from 0, with buckets ordered by descending length. Within a bucket they follow
    the input order, which avoids shuffling the tokens.

    Null and empty texts produce only `end_id`, and long texts produce more maximum-length chunks.
    Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest text.
    Other columns are ignored, and an empty corpus returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )
    texts = corpus.deduplicate_by_id(docs.select(corpus.doc_id(), corpus.text()))
    chunk_kwargs = {
        "definition": definition,
        "max_length": max_length,
        "end_id": end_id,
    }
    chunks = materialize(
        map_batches(texts, _tokenize_and_chunk, CHUNK_SCHEMA, **chunk_kwargs), "pieces"
    )
    return chunks.join(
        broadcast_if_small(_compute_sequence_id_offsets(chunks)), ["length", "task"]
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        (col("first_id") + col("place")).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )


def decompose_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = token_counts[:, None] // lengths
    chunk_counts[:, 1:] %= 2
    doc_idx, bucket_idx = np.divmod(
        np.repeat(np.arange(chunk_counts.size), chunk_counts.ravel()), len(lengths)
    )
    return doc_idx, lengths[bucket_idx]


def _tokenize_and_chunk(
    batches: Batches, definition: Broadcast, max_length: int, end_id: int
) -> Batches:
    """Tokenize and chunk a partition. `place` is a chunk's index among those of the same length."""
    tokenizer = ByteBpeTokenizer(definition.value)
    partition_id = TaskContext.get().partitionId()
    counts_by_length = {
        max_length >> bucket: 0 for bucket in range(max_length.bit_length())
    }
    for block in iter_text_blocks(batches, size=blocks.BATCH_BYTES):
        ids, offsets = tokenizer.encode(block["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        doc_idx, chunk_lengths = decompose_lengths(token_counts, max_length)
        chunk_offsets = lengths_to_offsets(chunk_lengths)
        positions = np.empty_like(chunk_lengths)
        for length in counts_by_length:
            chunk_idx = np.flatnonzero(chunk_lengths == length)
            positions[chunk_idx] = counts_by_length[length] + np.arange(len(chunk_idx))
            counts_by_length[length] += len(chunk_idx)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "start": chunk_offsets[:-1] - lengths_to_offsets(token_counts)[doc_idx],
                "length": chunk_lengths,
                "doc_tokens": token_counts[doc_idx],
                "ids": to_string_array(ids, chunk_offsets * ids.itemsize, pa.binary()),
                "task": np.full(len(chunk_lengths), partition_id, np.int32),
                "place": positions,
            }
        )


def _compute_sequence_id_offsets(chunks: DataFrame) -> DataFrame:
    """Return the first sequence id for each (`length`, `task`) pair."""
    task_counts = materialize(chunks.groupBy("length", "task").count(), "bucket-shares")
    bucket_sizes = sorted(
        task_counts.groupBy("length").sum("count").collect(), reverse=True
    )
    bucket_starts = zip(
        (length for length, _ in bucket_sizes),
        lengths_to_offsets([size for _, size in bucket_sizes]),
    )
    buckets = create_local_df(
        chunks.sparkSession, bucket_starts, "length long, bucket_start long"
    )
    task_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    first_id = (col("bucket_start") + task_offset).alias("first_id")
    return task_counts.join(broadcast(buckets), "length").select(
        "length", "task", first_id
    )
