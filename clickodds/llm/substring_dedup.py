"""Deduplicate substrings by removing passages that appear in an earlier document.

Each fixed-size sliding window of words gets two Rabin-Karp hashes. One assigns the window to a
Spark task, and the other is a 64-bit fingerprint that distinguishes it from the few million windows
in that task. The false positive probability per window thus stays near 2^-42 at any corpus size.
Overlapping or adjacent repeated windows are merged into maximal intervals, which are removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickodds.llm import blocks, corpus
from clickodds.llm.blocks import Batches, map_batches
from clickodds.llm.repeats import Fingerprints, is_repeated, add_repeated_fingerprints

WINDOW_WORDS = 50

# The bases must be odd to be invertible modulo 2^64.
FINGERPRINT_HASH_BASE = 0x9E3779B97F4A7C15
PARTITION_HASH_BASE = 0xD1342543DE82EF95

RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are compared on the original input. Returns per
    row: `doc_id`, `n_words`, `n_removed`, the `removed` intervals as 0-based, half-open word
    offsets, and `text`: the remaining words joined by single spaces.

    Null or empty texts have no words, texts shorter than a window keep all their words, and long
    texts are processed in full. Repeats within one id are ignored, so duplicate rows get identical
    results. Rows with a null id keep all their words and do not affect other rows. Other columns
    are ignored, and an empty corpus yields no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(corpus.doc_id(), corpus.text())
    with_repeats = add_repeated_fingerprints(
        texts, partial(window_hashes, width=window_words), spare_first=True
    )
    return map_batches(
        with_repeats, _remove_repeated_spans, RESULT_SCHEMA, width=window_words
    )


def window_hashes(texts: pa.Array, width: int) -> Fingerprints:
    """Return the hashes of every window of every text, in order."""
    words = blocks.split_words(texts)
    _, word_hashes = blocks.hash_words(words.values)
    window_counts = _count_windows(words, width)
    starts = blocks.concat_ranges(words.offsets[:-1], window_counts)
    return Fingerprints(
        rabin_karp_hashes(word_hashes, width, FINGERPRINT_HASH_BASE)[starts],
        rabin_karp_hashes(word_hashes, width, PARTITION_HASH_BASE)[starts],
        np.repeat(np.arange(len(texts)), window_counts),
    )


def rabin_karp_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Compute ``sum(values[i + j] * base ** j for j in range(width))`` modulo 2^64 for every i."""

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), factor, np.uint64))

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base), out=prefix_sums[1:])
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return window_sums * powers(pow(base, -1, 1 << 64))[: len(window_sums)]


def merge_windows(
    starts: np.ndarray, rows: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Merge sorted windows into maximal intervals and return their starts, ends and rows."""
    is_span_start = blocks.run_start_mask(rows)
    is_span_start[1:] |= np.diff(starts) > width
    return (
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + width,
        rows[is_span_start],
    )


def _count_windows(words: blocks.Words, width: int) -> np.ndarray:
    return np.maximum(np.diff(words.offsets) - width + 1, 0)


def _remove_repeated_spans(batches: Batches, width: int) -> Batches:
    for block in blocks.iter_text_blocks(batches):
        words = blocks.split_words(block["text"])
        affected_rows = np.flatnonzero(block["repeats"].is_valid())
        fingerprints, _, rows = window_hashes(block["text"].take(affected_rows), width)
        repeat_mask = is_repeated(fingerprints, affected_rows[rows], block["repeats"])
        window_starts = blocks.concat_ranges(
            words.offsets[affected_rows], _count_windows(words, width)[affected_rows]
        )
        starts, ends, span_rows = merge_windows(
            window_starts[repeat_mask], affected_rows[rows[repeat_mask]], width
        )

        keep_mask = np.ones(len(words.values), bool)
        keep_mask[blocks.concat_ranges(starts, ends - starts)] = False
        kept_offsets = blocks.lengths_to_offsets(keep_mask)[words.offsets]
        kept_words = blocks.to_list_array(words.values.filter(keep_mask), kept_offsets)
        doc_starts = words.offsets[span_rows]
        removed = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets - kept_offsets),
                "removed": blocks.to_list_array(
                    removed, np.searchsorted(span_rows, range(len(block) + 1))
                ),
                "text": pc.binary_join(kept_words, " "),
            }
        )
