"""Byte-level BPE tokenization from a `tokenizers` file, with a per-task cache of word token IDs."""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickodds.llm.blocks import (
    to_list_array,
    split_at_boundaries,
    flat,
    lookup_byte_pairs,
    lengths_to_offsets,
    run_offsets,
)
from clickodds.llm.corpus import ASCII_WHITESPACE

# Frequent words tend to appear first, so the cache stops growing at this size instead of evicting.
CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 4096

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# A word with one leading space and no other whitespace, and the vocabulary symbol for that space.
SPACE_PREFIXED_WORD_PATTERN = r"^ [^\pZ\pC]+$"
SPACE_SYMBOL = "\u0120"
WORDS_PER_TEXT = 256


def read_tokenizer_json(path: str | os.PathLike) -> str:
    """Read a tokenizer's JSON, validating that it pre-tokenizes like GPT-2 without altering text."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        any(config[step] for step in ("normalizer", "truncation", "padding"))
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


class ByteBpeTokenizer:
    """Produces the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split only where the pre-tokenizer's regex would split them regardless of context.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        # Disable the library's word cache: it outlives its tokenizer, so workers leak one per task.
        self._tokenizer.model._resize_cache(0)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

        self._may_be_space = np.zeros(256, bool)
        self._may_be_space[
            list(ASCII_WHITESPACE.encode() + UNICODE_SPACE_LEAD_BYTES)
        ] = True
        self._ends_word = np.zeros((256, 256), bool)
        letters = string.ascii_letters
        non_letters = string.punctuation + string.digits + ASCII_WHITESPACE
        self._ends_word[np.ix_(list(letters.encode()), list(non_letters.encode()))] = (
            True
        )
        for token in self._tokenizer.get_added_tokens_decoder().values():
            token_bytes = list(token.content.encode())
            self._ends_word[token_bytes[:-1], token_bytes[1:]] = False

        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._openers = np.array(
            [
                token_id
                for t, token_id in vocabulary.items()
                if t.startswith(SPACE_SYMBOL)
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the per-text offsets."""
        words = split_at_boundaries(texts, self._cut_before)
        encoded = words.values.dictionary_encode()
        ids, offsets = flat(self._ids_of(encoded.dictionary).take(encoded.indices))
        return ids.astype("<u4", copy=False), offsets[words.offsets]

    def _cut_before(self, data: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        is_boundary = start_mask | lookup_byte_pairs(data, self._ends_word)
        is_boundary[:-1] |= (data[:-1] == ord(" ")) & ~self._may_be_space[data[1:]]
        return is_boundary

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._ids, self._tokenize(uncached_words)])
        if self._words.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words, concatenating space-prefixed ones to amortize the per-text overhead.

        The pre-tokenizer splits them again, and a space-prefixed token marks each word's start.
        """
        is_prefixed = pc.match_substring_regex(
            words, SPACE_PREFIXED_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_prefixed = is_prefixed & (len(self._openers) > 0)
        num_prefixed = np.count_nonzero(is_prefixed)
        groups = to_list_array(
            words.filter(is_prefixed),
            np.r_[0:num_prefixed:WORDS_PER_TEXT, num_prefixed],
        )
        ids, _ = flat(
            self._ask(pc.binary_join(groups, ""), WORDS_PER_CALL // WORDS_PER_TEXT)
        )
        prefixed_ids = to_list_array(ids, run_offsets(np.isin(ids, self._openers)))
        other_ids = self._ask(words.filter(~is_prefixed), WORDS_PER_CALL)
        indices = (
            np.where(
                is_prefixed,
                np.cumsum(is_prefixed),
                num_prefixed + np.cumsum(~is_prefixed),
            )
            - 1
        )
        return pa.concat_arrays([prefixed_ids, other_ids]).take(indices)

    def _ask(self, texts: pa.Array, batch_size: int) -> pa.ListArray:
        ids = []
        for start in range(0, len(texts), batch_size):
            batch = (
                texts[start : start + batch_size]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(lengths),
        )
