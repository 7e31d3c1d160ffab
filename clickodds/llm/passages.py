"""Split texts into passages and extract a fixed-length feature vector for each passage."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickodds.llm import blocks

PASSAGE_WORDS = 64
LENGTH_BINS = 16
WORD_BINS = 64

# Two more classes are implicit: all remaining ASCII bytes, then the bytes of multi-byte characters.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
)
CLASS_COUNT = len(BYTE_CLASSES) + 2

REPETITION_AND_SIZE_FEATURES = 5
FEATURE_COUNT = (
    CLASS_COUNT
    + CLASS_COUNT**2
    + LENGTH_BINS
    + WORD_BINS
    + REPETITION_AND_SIZE_FEATURES
)


class Bags(NamedTuple):
    """Passages grouped by document: one `features` row per passage, with per-document `offsets`."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.offsets)[doc_indices]
        rows = blocks.concat_ranges(self.offsets[doc_indices], sizes)
        return Bags(self.features[rows], blocks.lengths_to_offsets(sizes))


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and featurize them.

    An empty text yields one passage. The features are language-independent: relative frequencies
    of byte classes, word shapes, word lengths and hashed words, repetition rates within the passage
    and its document, and passage size.
    """
    words = blocks.split_words(texts)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = blocks.lengths_to_offsets(passage_counts)
    n_passages = offsets[-1]
    doc_idx = blocks.owners(words.offsets)
    passage_in_doc = (
        blocks.concat_ranges(0, word_counts)
        * passage_counts[doc_idx]
        // word_counts[doc_idx]
    )
    passage_idx = offsets[doc_idx] + passage_in_doc

    def sqrt_frequencies(rows: np.ndarray, values: np.ndarray, bins: int) -> np.ndarray:
        hist = np.bincount(rows * bins + values, minlength=n_passages * bins).reshape(
            n_passages, bins
        )
        return np.sqrt(hist / np.maximum(hist.sum(axis=1, keepdims=True), 1))

    data, byte_offsets = blocks.get_text_buffers(words.values)
    classes = _build_byte_class_table()[data]
    lengths = np.diff(byte_offsets)
    shapes = classes[byte_offsets[:-1]] * CLASS_COUNT + classes[byte_offsets[1:] - 1]
    _, hashes = blocks.hash_words(words.values)
    previous = _previous_hashes(hashes, doc_idx)
    trigrams = (
        hashes
        + np.uint64(3) * previous
        + np.uint64(9) * _previous_hashes(previous, doc_idx)
    )
    repeat_masks = (
        hashes == previous,
        _is_repeat_in_scope(hashes, passage_idx),
        _is_repeat_in_scope(trigrams, doc_idx),
    )
    features = [
        sqrt_frequencies(np.repeat(passage_idx, lengths), classes, CLASS_COUNT),
        sqrt_frequencies(passage_idx, shapes, CLASS_COUNT**2),
        sqrt_frequencies(
            passage_idx, np.minimum(lengths, LENGTH_BINS) - 1, LENGTH_BINS
        ),
        sqrt_frequencies(passage_idx, (hashes % WORD_BINS).view(np.int64), WORD_BINS),
        *(sqrt_frequencies(passage_idx, mask, 2)[:, 1] for mask in repeat_masks),
        np.bincount(passage_idx, minlength=n_passages) / PASSAGE_WORDS,
        np.repeat(1 / passage_counts, passage_counts),
    ]
    return Bags(np.column_stack(features).astype(np.float32), offsets)


def _build_byte_class_table() -> np.ndarray:
    table = np.repeat(np.array([CLASS_COUNT - 2, CLASS_COUNT - 1], np.uint8), 128)
    for class_id, chars in enumerate(BYTE_CLASSES):
        table[list(chars.encode())] = class_id
    return table


def _previous_hashes(hashes: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    return np.where(blocks.run_start_mask(doc_idx), np.uint64(0), np.roll(hashes, 1))


def _is_repeat_in_scope(hashes: np.ndarray, scope: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same scope."""
    codes = (
        pa.array(hashes + scope.view(np.uint64)).dictionary_encode().indices.to_numpy()
    )
    return ~blocks.run_start_mask(np.maximum.accumulate(codes))
