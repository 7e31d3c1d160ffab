import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from clickodds.llm import blocks, jaccard_join
from clickodds.llm.components import connected_components
from clickodds.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from clickodds.llm.pigeonhole import (
    PartitionScheme,
    SegmentIndex,
    Segments,
    allocate_thresholds,
)
from clickodds.sources.literals import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    find_connected_components,
    create_documents_df,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    get_max_text_by_id,
    split_words,
)


def get_shingles(text: str, width: int) -> set:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    shingles: dict[int, set], threshold: float
) -> list[tuple[int, int]]:
    pairs = []
    for (a, set_a), (b, set_b) in itertools.combinations(shingles.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and Fraction(overlap, len(set_a) + len(set_b) - overlap) >= Fraction(
            str(threshold)
        ):
            pairs.append((a, b))
    return pairs


def reference_jaccard_clusters(rows, width: int, threshold: float) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(text, width)
        for doc_id, text in get_max_text_by_id(rows).items()
    }
    component_ids = find_connected_components(
        shingles, find_similar_pairs(shingles, threshold)
    )
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]


def generate_near_duplicates(count: int, seed: int) -> list[tuple[int, str]]:
    """Generate texts by lightly editing earlier ones, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for n in range(count):
        words = generate_text(rng.choice([1, 3, 5, 12, 40, 70, 150]), seed=n).split()
        if texts and rng.random() < 0.93:
            words = rng.choice(texts).split()
            for _ in range(rng.randrange(4)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randrange(4)] = (
                    generate_text(rng.randrange(4), n).upper().split()
                )
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(count), count), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "threshold"), [(1, 0.3), (1, 0.85), (4, 0.85), (5, 0.8), (2, 1)]
)
def test_index_finds_all_similar_pairs_in_both_directions(width, threshold):
    texts = [text for _, text in generate_near_duplicates(400, seed=width)]
    scheme = PartitionScheme(width, threshold)
    index = SegmentIndex(scheme.segments(scheme.sets(pa.array(texts))))
    candidates = [set(index.candidates(i)) for i in range(len(texts))]
    pairs = find_similar_pairs(
        {n: get_shingles(text, width) for n, text in enumerate(texts)}, threshold
    )
    assert pairs and all(b in candidates[a] and a in candidates[b] for a, b in pairs)
    # Below a threshold of 0.5, the allowed distance exceeds the set size, so few pairs are pruned.
    assert threshold < 0.5 or sum(map(len, candidates)) < len(texts) ** 2 / 2


def test_allocation_skips_high_frequency_segment_by_probing_deletions_in_another():
    segments = Segments(None, np.array([3]), None, np.array([0, 3]), None, None)
    assert allocate_thresholds(
        np.array([1, 500, 2]), np.array([90, 0, 4]), segments
    ).tolist() == [1, 0, 2]


@pytest.mark.parametrize(
    ("width", "threshold", "cell_bytes"), [(4, 0.85, 1 << 20), (2, 0.8, 3000)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, threshold, cell_bytes):
    monkeypatch.setattr(jaccard_join, "CELL_BYTES", cell_bytes)
    # A small block size forces batches to be sliced, as happens with very long texts.
    monkeypatch.setattr(blocks, "BLOCK_BYTES", cell_bytes)
    boundary_words = generate_text(23, seed=-1).split()
    rows = [
        *generate_near_duplicates(500, seed=0),
        *make_edge_case_documents(),
        (600, "É A"),
        (601, "é a"),
    ]
    rows += [
        (602, "É a"),
        (603, " ".join(boundary_words)),
        (604, " ".join(boundary_words[:20])),
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), width, threshold, cell_bytes
    )
    assert_same_rows(groups_df, reference_jaccard_clusters(rows, width, threshold))


def test_large_group_is_linked_without_pairwise_cell_comparison(spark, monkeypatch):
    cell_counts = []
    original_link_cells = jaccard_join._link_cells

    def link_cells_spy(*args):
        linked_df = original_link_cells(*args)
        cell_counts.append(
            [row["count"] for row in linked_df.groupBy("cell").count().collect()]
        )
        return linked_df

    monkeypatch.setattr(jaccard_join, "_link_cells", link_cells_spy)
    rows = [(n, f"{generate_text(100, seed=0)} variant{n % 1500}") for n in range(2000)]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), cell_bytes=50_000
    )
    assert groups_df.filter("component_id = 0").count() == len(rows)
    assert max(cell_counts[0]) < 100 and cell_counts[1] == []


def test_drop_near_duplicates_keeps_lowest_id_per_group_and_preserves_schema(spark):
    rows = [*generate_near_duplicates(60, seed=1), *make_edge_case_documents()]
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    text_by_id = get_max_text_by_id(rows)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (i, text_by_id[i])
        for i, _, root in reference_jaccard_clusters(rows, 5, 0.8)
        if i == root
    ]
    assert_same_rows(deduped_df.select("doc_id", "text").fillna(""), expected)


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((999, n) for n in range(100, 600)),
        (700, 700),
    ]
    roots_df = connected_components(
        create_local_df(spark, [*edges, (None, 1)], "a long, b long")
    )
    expected = find_connected_components(itertools.chain(*edges), edges)
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )
