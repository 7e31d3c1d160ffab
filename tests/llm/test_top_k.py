import math

import numpy as np
import pytest

from clickodds.llm import mtree
from clickodds.llm.top_k import build_index, quantize
from clickodds.sources.literals import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import with_conflicting_columns


def create_vectors_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    return quantize(with_conflicting_columns(df))


def reference_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        rows += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize(("spread", "width"), [(1, 1), (2, 3), (300, 16), (2**29, 4)])
def test_mtree_search_is_exact_with_ties_duplicates_and_large_components(spread, width):
    vectors = np.random.default_rng(0).integers(-spread, spread, (600, width))
    vectors[::3] = vectors[0]
    ids = np.random.default_rng(1).permutation(600)
    result = mtree.search(
        mtree.bulk_load(ids, vectors, page_entries=8), ids[:20], vectors[:20], 5
    )
    expected = reference_top_k(
        dict(zip(ids, vectors.tolist(), strict=True)), ids[:20], 5
    )
    assert list(zip(result.ids.flat, result.scores.flat, strict=True)) == [
        row[2:] for row in expected
    ]


def test_stored_distances_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(100, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (np.tile(centroids, (100, 1)) + rng.normal(0, 5, (10_000, 16))).astype(
        np.int64
    )
    ids = np.arange(len(vectors))
    tree = mtree.bulk_load(ids, vectors, page_entries=32)
    result = mtree.search(tree, ids[:200], vectors[:200], 5)
    dot_products = vectors[:200] @ vectors.T
    np.fill_diagonal(dot_products, mtree.NO_SCORE)
    assert (result.scores == -np.sort(-dot_products)[:, :5]).all()
    assert (
        result.computed < dot_products.size / 5 and np.bincount(tree.page).max() <= 32
    )


@pytest.mark.parametrize(
    ("subtree_values", "block_values"), [(1 << 20, 1 << 20), (300, 200)]
)
def test_top_k_matches_brute_force_with_edge_case_rows(
    spark, subtree_values, block_values
):
    valid_vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(500, 6)).round(1).tolist())
    )
    valid_vectors |= {
        510: [],
        520: [1.0],
        530: [0.0] * 6,
        540: [0.5] * 9,
        550: valid_vectors[0],
    }
    valid_vectors |= dict.fromkeys(range(700, 900), valid_vectors[1])
    invalid_vectors = [None, [None] * 6, [math.nan] * 6, [math.inf, -math.inf], [1e30]]
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (None, [9.0] * 6),
        *zip(range(600, 650, 10), invalid_vectors),
    ]
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(vectors_df, subtree_values)
    quantized = {
        i: [math.floor(256 * x) for x in vector] for i, vector in valid_vectors.items()
    }
    result = index.top_k(vectors_df.filter("vec_id % 10 = 0"), 5, block_values)
    assert_same_rows(
        result, reference_top_k(quantized, [i for i in quantized if i % 10 == 0], 5)
    )


def test_covering_radii_prune_most_subtrees(spark):
    circle_df = create_vectors_df(
        spark, [(n, [math.sin(n / 100), math.cos(n / 100)]) for n in range(628)]
    )
    index = build_index(circle_df, subtree_values=500)
    visits_df = index.visits(
        circle_df.selectExpr("*", f"{250**2}L AS floor"), at_home=False
    )
    assert 0 < visits_df.count() < 628 * index.root.subtree_offsets[-1] / 5


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    vectors_df = create_vectors_df(spark, [(n, [n - 1.0]) for n in range(count)])
    expected = reference_top_k(
        {n: [256 * (n - 1)] for n in range(count)}, range(count), 5
    )
    assert_same_rows(build_index(vectors_df).top_k(vectors_df, 5), expected)
