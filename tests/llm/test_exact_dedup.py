from collections import defaultdict
from hashlib import sha256

import pytest

from clickodds.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

DUPLICATE_TEXT = generate_text(30, seed=0)
ROWS = [
    *make_edge_case_documents(),
    *((n, generate_text(30, seed=n)) for n in range(1, 200)),
    *((n, DUPLICATE_TEXT + " " * (n % 3)) for n in range(200, 320)),
    (400, "a b"),
    (401, "ab"),
    (402, "a\tb"),
    (403, "a\u00a0b"),
    (404, "A b"),
]


def reference_exact_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    ]


@pytest.mark.parametrize("index", [{}, {"bucket_bytes": 2000, "key_bits": 3}])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, index):
    groups_df = find_exact_duplicates(create_documents_df(spark, ROWS), **index)
    assert_same_rows(groups_df.drop("text_hash"), reference_exact_dedup(ROWS))


def test_index_splits_buckets_and_uses_overflow_pages_for_hot_keys(spark):
    entries = build_index(
        create_documents_df(spark, ROWS), bucket_bytes=4096, key_bits=62
    ).collect()
    duplicates = [entry for entry in entries if entry.doc_id in range(200, 320)]
    pages = {entry.page for entry in duplicates}
    assert len({entry.bucket for entry in entries}) > 16 and len(pages) > 5
    assert sum(entry.content is not None for entry in duplicates) == len(pages)


def test_drop_exact_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in reference_exact_dedup(ROWS) if row[3]],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
