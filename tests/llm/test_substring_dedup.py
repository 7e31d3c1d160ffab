import numpy as np
import pytest

from clickodds.llm import blocks, repeats
from clickodds.llm.substring_dedup import (
    FINGERPRINT_HASH_BASE,
    rabin_karp_hashes,
    remove_repeated_passages,
)
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def reference_substring_dedup(rows, width: int) -> list[tuple]:
    def sliding_windows(text):
        words = split_words(text)
        return [
            " ".join(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted((i, text or "") for i, text in rows if i is not None):
        for window in sliding_windows(text):
            first_doc_ids.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        removed_positions = set()
        for pos, window in enumerate(sliding_windows(text)):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removed_positions.update(range(pos, pos + width))
        remaining_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(split_words(text)),
                len(removed_positions),
                " ".join(remaining_words),
            )
        )
    return results


@pytest.mark.parametrize("width", [1, 6])
def test_small_vocabulary_matches_reference_across_blocks_and_merges(
    spark, monkeypatch, width
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(repeats, "MIN_MERGE_SIZE", 10)
    rows = [
        ((n * 37) % 150, generate_text(n, seed=n, vocabulary=4)) for n in range(150)
    ]
    result = remove_repeated_passages(create_documents_df(spark, rows), width)
    assert_same_rows(result.drop("removed"), reference_substring_dedup(rows, width))


def test_default_window_matches_reference_with_edge_cases_and_frequent_passage(spark):
    passage = generate_text(80, seed=0)
    rows = [
        (n, f"{generate_text(n, seed=n)}\n\t{passage} {generate_text(20, n + 999)}")
        for n in range(1, 90)
    ]
    rows += [
        *make_edge_case_documents(),
        (950, "same " * 500),
        (951, "same " * 49),
        (952, "same " * 51),
    ]
    result = remove_repeated_passages(create_documents_df(spark, rows))
    assert_same_rows(result.drop("removed"), reference_substring_dedup(rows, 50))


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = [(1, "a b c x d e y f g"), (2, "q a b c d e q f g"), (3, "a b")]
    result = remove_repeated_passages(
        create_documents_df(spark, rows, partitions=1), window_words=2
    )
    removed = {
        row.doc_id: [tuple(span) for span in row.removed] for row in result.collect()
    }
    assert removed == {1: [], 2: [(1, 6), (7, 9)], 3: [(0, 2)]}


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    values = [3, 2**64 - 1, 0, 7, 2**63, 3]
    expected = [
        sum(values[i + j] * FINGERPRINT_HASH_BASE**j for j in range(3)) % 2**64
        for i in range(4)
    ]
    assert (
        rabin_karp_hashes(
            np.array(values, np.uint64), 3, FINGERPRINT_HASH_BASE
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    result = remove_repeated_passages(create_documents_df(spark, rows))
    assert_same_rows(result.drop("removed"), reference_substring_dedup(rows, 50))
