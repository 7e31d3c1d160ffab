import mmap
import sys
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickodds.llm import blocks, byte_bpe
from clickodds.llm.byte_bpe import ByteBpeTokenizer, read_tokenizer_json
from clickodds.llm.packing import pack_documents
from clickodds.llm.queries import BYTE_BPE_FILE, get_tokenizer_path
from tests.llm.helpers import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    get_max_text_by_id,
)

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0\u2003\u3000'.,9é😀",
    "  ",
    "it",
    "s",
    "ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(BYTE_BPE_FILE)))


@pytest.fixture(scope="module")
def cached():
    return ByteBpeTokenizer(read_tokenizer_json(get_tokenizer_path(BYTE_BPE_FILE)))


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(TEXTS, min_size=1, max_size=4),
    cache_bytes=st.sampled_from([0, 1 << 20]),
)
def test_per_word_encoding_matches_reference_tokenizer(
    library, cached, texts, cache_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "CACHE_BYTES", cache_bytes)
        ids, offsets = cached.encode(pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_uncached_words_are_batched_into_few_tokenizer_inputs(library):
    tokenizer = ByteBpeTokenizer(read_tokenizer_json(get_tokenizer_path(BYTE_BPE_FILE)))
    tokenizer._tokenizer = spy = Mock(wraps=tokenizer._tokenizer)
    text = " ".join(map("".join, product("abcdéñßжxy", repeat=4)))
    ids, _ = tokenizer.encode(pa.array([text]))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(len(call.args[0]) for call in spy.encode_batch_fast.call_args_list) < 100


def test_whitespace_and_word_combinations_match_reference_tokenizer(library, cached):
    fragments = [*"\n\r\t \xa0\x1c.aé", "'s", "<|endoftext|>"]
    texts = list(map("".join, product(fragments, repeat=4)))
    ids, offsets = cached.encode(pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the resident size from /proc"
)
def test_worker_does_not_leak_memory_across_tasks():
    tokenizer_json = read_tokenizer_json(get_tokenizer_path(BYTE_BPE_FILE))
    texts = pa.array([generate_text(60_000, seed=0, vocabulary=10**6)])

    def measure_rss_after_task() -> int:
        with blocks.returning_memory():
            ByteBpeTokenizer(tokenizer_json).encode(texts)
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    rss_bytes = [measure_rss_after_task() for _ in range(9)]
    assert rss_bytes[-1] - rss_bytes[2] < 40 << 20


@pytest.mark.parametrize("max_length", [2048, 16])
def test_chunks_have_power_of_two_lengths_and_reconstruct_documents(
    spark, library, max_length
):
    rows = [
        *make_edge_case_documents(),
        *((n, generate_text(3 * n, seed=n)) for n in range(60)),
    ]
    packed_df = pack_documents(
        create_documents_df(spark, rows), get_tokenizer_path(BYTE_BPE_FILE), max_length
    )
    chunks = sorted(packed_df.collect(), key=lambda chunk: chunk.sequence_id)
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert all(prev.length >= curr.length for prev, curr in pairwise(chunks))

    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.length.bit_count() == 1
            and chunk.length <= max_length
            and chunk.offset == 0
        )
        chunks_by_doc[chunk.doc_id].append(chunk)
    assert chunks_by_doc.keys() == get_max_text_by_id(rows).keys()
    for doc_id, text in get_max_text_by_id(rows).items():
        expected = [*library.encode(text, add_special_tokens=False).ids, 1]
        ids = []
        for chunk in chunks_by_doc[doc_id]:
            assert (chunk.start, chunk.doc_tokens) == (len(ids), len(expected))
            ids += np.frombuffer(chunk.ids, "<u4").tolist()
        num_full_chunks, remainder = divmod(len(expected), max_length)
        assert (
            ids == expected
            and len(chunks_by_doc[doc_id]) == num_full_chunks + remainder.bit_count()
        )


def test_empty_corpus_returns_no_rows(spark):
    assert pack_documents(
        create_documents_df(spark, []), get_tokenizer_path(BYTE_BPE_FILE)
    ).isEmpty()


def test_rejects_invalid_max_length_and_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_documents_df(spark, []), get_tokenizer_path(BYTE_BPE_FILE), 1000
        )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(get_tokenizer_path("word_bpe_49k.json"))
