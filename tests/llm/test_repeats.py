import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickodds.llm import blocks, corpus, repeats
from tests.llm.helpers import create_documents_df


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_varint_encoding_round_trips(values):
    encoded, offsets = blocks.encode_varints(np.array(values, np.int64))
    decoded, decoded_offsets = blocks.decode_varints(encoded)
    assert decoded.tolist() == values
    assert decoded_offsets.tolist() == offsets.tolist()


def test_sorted_groups_span_batch_boundaries():
    keys_by_batch = ([1, 2], [], [2], [2, 5, 5])
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int32())}) for keys in keys_by_batch
    ]
    groups = [
        pa.concat_batches(list(group))
        for group in blocks.iter_sorted_groups(batches, "key")
    ]
    assert [group["key"].to_pylist() for group in groups] == [[1], [2, 2, 2], [5, 5]]


@pytest.mark.parametrize("spare_first", [False, True])
@pytest.mark.parametrize("bucket_bytes", [20, repeats.TEXT_BYTES_PER_BUCKET])
def test_repeated_fingerprints_match_brute_force_regardless_of_buckets_per_task(
    spark, monkeypatch, bucket_bytes, spare_first
):
    def parse_fingerprints(texts: pa.Array) -> repeats.Fingerprints:
        words = blocks.split_words(texts)
        values = words.values.cast(pa.uint64()).to_numpy()
        return repeats.Fingerprints(
            values, blocks.mix64(values), blocks.owners(words.offsets)
        )

    monkeypatch.setattr(repeats, "TEXT_BYTES_PER_BUCKET", bucket_bytes)
    monkeypatch.setattr(repeats, "MAX_TASKS", 9)
    rng = random.Random(0)
    doc_ids = [2**63 - 1, -(2**63), *rng.sample(range(-(10**12), 10**12), 100), 0]
    values_by_doc = {
        i: [7, *rng.choices(range(3000), k=rng.randrange(40))] for i in doc_ids
    }
    inverted_index = defaultdict(set)
    for i, values in values_by_doc.items():
        for value in values:
            inverted_index[value].add(i)
    expected = [
        (i, value)
        for value, postings in inverted_index.items()
        for i in sorted(postings)[spare_first:]
        if len(postings) > 1
    ]

    docs_df = create_documents_df(
        spark, [(i, " ".join(map(str, values))) for i, values in values_by_doc.items()]
    )
    result_df = repeats.add_repeated_fingerprints(
        docs_df.select(corpus.doc_id(), "text"), parse_fingerprints, spare_first
    )
    actual = [
        (row.doc_id, value)
        for row in result_df.collect()
        for value in row.repeats or ()
    ]
    assert set(actual) == set(expected)
