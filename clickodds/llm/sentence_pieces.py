"""Encode a corpus as SentencePiece ids and decode ids back to text.

Each distinct word is segmented once by `lattice`. The ids of the most frequent words are broadcast,
so those words never become hot join keys; all other words are looked up with a join.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    floor,
    log2,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
)

from clickodds.llm import blocks, corpus
from clickodds.llm.blocks import Batches, map_batches
from clickodds.llm.lattice import segment_words
from clickodds.llm.piece_model import PieceModel
from clickodds.llm.tables import materialize
from clickodds.operators.skew import get_shuffle_partitions

MAX_COMMON_WORD_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 32

WORD_BYTES_PER_TASK = 1 << 19

ENCODED_SCHEMA = f"{corpus.IDENTITY_FIELD}, codes binary, rare array<string>"


def encode_documents(
    docs: DataFrame, model: PieceModel, max_broadcast_bytes: int = MAX_COMMON_WORD_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` (xxhash64 of its text) and piece `ids`.

    The ids match the SentencePiece library, including its tie-breaking, for texts and words of
    any length.

    Null or empty texts have no ids. Duplicate rows and rows with a null id each get a result, other
    columns are ignored, and an empty corpus yields no rows. `max_broadcast_bytes` limits the
    broadcast size and does not affect the result.
    """
    texts = docs.select(corpus.row_identity(), corpus.text())
    lexicon = build_lexicon(texts, model)
    common = (
        _select_most_frequent(lexicon, max_broadcast_bytes)
        .toArrow()
        .sort_by("word")
        .combine_chunks()
    )
    shared_kwargs = {
        "model": model,
        "common": docs.sparkSession.sparkContext.broadcast(common),
    }
    # Recomputing this for each side of the join is cheaper than materializing it.
    encoded = map_batches(
        texts, _dictionary_encode_words, ENCODED_SCHEMA, **shared_kwargs
    )
    sorted_by_position = sort_array(collect_set(struct("place", "ids")))
    rare_ids_by_doc = (
        encoded.select("identity", posexplode("rare").alias("place", "word"))
        .join(lexicon, "word")
        .repartition("identity")
        .groupBy("identity")
        .agg(sorted_by_position["ids"].alias("rare_ids"))
    )
    return (
        encoded.join(materialize(rare_ids_by_doc, "rare-words"), "identity", "left")
        .select("identity.*", "codes", "rare_ids")
        .transform(
            map_batches,
            _assemble_piece_ids,
            "doc_id long, text_hash long, ids array<int>",
            **shared_kwargs,
        )
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text. Control ids are skipped; null or out-of-range ids count as unknown.

    A null list decodes to an empty string, and invalid UTF-8 bytes become U+FFFD.
    """
    surfaces = model.surfaces
    unknown_id = model.unknown_id
    space_prefixed_ids = model.pieces["id"].filter(
        pc.starts_with(model.pieces["piece"], " ")
    )
    prefix_bytes = (
        np.bincount(space_prefixed_ids, minlength=len(surfaces)) * model.adds_space
    )

    def decode_one(piece_ids: np.ndarray) -> str:
        data, byte_offsets = blocks.get_text_buffers(surfaces.take(piece_ids))
        leading_ids = piece_ids[: np.searchsorted(byte_offsets, 1)]
        return (
            data[prefix_bytes[leading_ids].sum() :].tobytes().decode(errors="replace")
        )

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        piece_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        piece_ids = np.where(
            (piece_ids >= 0) & (piece_ids < len(surfaces)), piece_ids, unknown_id
        )
        offsets = blocks.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return pa.array(
            [decode_one(piece_ids[start:end]) for start, end in pairwise(offsets)],
            pa.string(),
        )

    return decode_batch(ids)


def build_lexicon(texts: DataFrame, model: PieceModel) -> DataFrame:
    """Return every distinct `word` in the texts with its `count` and piece `ids`."""
    counts = (
        texts.select("text")
        .transform(map_batches, _count_words, "word string, count long", model=model)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts = materialize(counts, "word-counts")
    total_bytes = counts.agg(F.sum(octet_length("word"))).first()[0] or 0
    num_tasks = max(
        get_shuffle_partitions(texts.sparkSession), total_bytes // WORD_BYTES_PER_TASK
    )
    words = counts.repartition(num_tasks, "word")
    return materialize(segment_words(words, model), "lexicon")


def _select_most_frequent(lexicon: DataFrame, max_bytes: int) -> DataFrame:
    """Select the most frequent words that fit in `max_bytes`, using a histogram to avoid a sort."""
    count_bin = floor(4 * log2("count"))
    row_bytes = octet_length("word") + 4 * size("ids") + ROW_OVERHEAD_BYTES
    selected_bins = []
    for bin_id, bin_bytes in sorted(
        lexicon.groupBy(count_bin).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        max_bytes -= bin_bytes
        if max_bytes >= 0:
            selected_bins.append(bin_id)
    return lexicon.filter(count_bin.isin(selected_bins)).select("word", "ids")


def _count_words(batches: Batches, model: PieceModel) -> Batches:
    for block in blocks.iter_text_blocks(batches, size=blocks.BATCH_BYTES):
        word_counts = pc.value_counts(model.words(block["text"]).values)
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _dictionary_encode_words(
    batches: Batches, model: PieceModel, common: Broadcast
) -> Batches:
    """Encode each word as its 1-based index in `common`; other words get 0 and go into `rare`."""
    for block in blocks.iter_text_blocks(batches, size=blocks.BATCH_BYTES):
        words = model.words(block["text"])
        codes = (
            pc.index_in(words.values, common.value["word"]).fill_null(-1).to_numpy() + 1
        )
        compressed = [
            blocks.compress_numbers(codes[start:end])
            for start, end in pairwise(words.offsets)
        ]
        rare_offsets = blocks.lengths_to_offsets(codes == 0)[words.offsets]
        rare_words = blocks.to_list_array(words.values.filter(codes == 0), rare_offsets)
        yield pa.record_batch(
            {"identity": block["identity"], "codes": compressed, "rare": rare_words}
        )


def _assemble_piece_ids(
    batches: Batches, model: PieceModel, common: Broadcast
) -> Batches:
    common_ids = common.value["ids"].combine_chunks()
    for block in blocks.iter_text_blocks(batches, "codes"):
        codes_by_doc = [
            blocks.decompress_numbers(compressed, np.int32)
            for compressed in block["codes"].to_pylist()
        ]
        codes = np.concatenate(codes_by_doc) - 1
        rare_ids = block["rare_ids"].flatten().cast(common_ids.type)
        codes[codes < 0] = len(common_ids) + np.arange(len(rare_ids))
        ids, offsets = blocks.flat(pa.concat_arrays([common_ids, rare_ids]).take(codes))
        offsets = offsets[
            blocks.lengths_to_offsets([len(doc_codes) for doc_codes in codes_by_doc])
        ]
        if not model.byte_ids:
            # Collapse consecutive unknown characters into a single unknown piece.
            is_run_start = blocks.run_start_mask(ids) | blocks.run_start_mask(
                blocks.owners(offsets)
            )
            keep_mask = is_run_start | (ids != model.unknown_id)
            ids = ids[keep_mask]
            offsets = blocks.lengths_to_offsets(keep_mask)[offsets]
        key_columns = block.select(["doc_id", "text_hash"])
        yield key_columns.append_column("ids", blocks.to_list_array(ids, offsets))
