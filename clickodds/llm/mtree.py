"""An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) for integer maximum inner product search.

The inner product is not a metric, so each vector x is augmented with the coordinate
sqrt(R^2 - |x|^2), where R is the maximum norm in the tree. The squared distance to a query q is
then |q|^2 + R^2 - 2 q.x, so the nearest vectors have the highest inner products. Distances are
used only for pruning; results are ranked by exact integer scores.
"""

import heapq
import itertools
from collections import deque
from typing import NamedTuple

import numpy as np

PAGE_ENTRIES = 128
FANOUT = 16

NO_CHILD = -1
NO_SCORE = -(2**63) + 1

# Both are relative to the maximum distance: the tolerance for rounding errors, and the bin width
# used to batch queries at a similar distance from a page into a single visit.
ROUNDING_TOLERANCE = 1e-5
QUEUE_STEP = 0.1


class Neighbours(NamedTuple):
    """Top-k results per query, best first and padded with `NO_SCORE`. `computed` counts products."""

    ids: np.ndarray
    scores: np.ndarray
    computed: int


class MTree(NamedTuple):
    """The entries of all pages, sorted by `page`; page 0 is the root.

    Each internal entry points to a `child` page whose subtree lies within the entry's covering
    `radius`. Every entry stores the distance to its parent routing entry.
    """

    page: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    child: np.ndarray


class Ruler(NamedTuple):
    """Converts scores to distances for a batch of queries. `reach` is |q|^2 + R^2."""

    reach: np.ndarray

    @classmethod
    def of(cls, queries: np.ndarray, max_squared_norm: float) -> "Ruler":
        return cls(_squared_norms(queries) + max_squared_norm)

    def longest(self) -> np.ndarray:
        return np.sqrt(2 * self.reach) + 1

    def distance(self, scores: np.ndarray) -> np.ndarray:
        return _root(self.reach - 2.0 * scores)

    def radius(self, scores: np.ndarray) -> np.ndarray:
        """Return a radius covering all vectors that score at least `scores`, despite rounding."""
        return self.distance(scores) + ROUNDING_TOLERANCE * self.longest()


def inner_products(
    left: np.ndarray, right: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Compute pairwise inner products of rows, treating the narrower matrix as zero-padded."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width].astype(dtype) @ right[:, :width].astype(dtype).T


def pairwise_distances(
    left: np.ndarray, right: np.ndarray, max_squared_norm: float
) -> np.ndarray:
    """Compute pairwise distances between indexed vectors in the augmented space."""
    augmented_term = np.outer(
        *(_root(max_squared_norm - _squared_norms(side)) for side in (left, right))
    )
    return _root(2 * (max_squared_norm - inner_products(left, right) - augmented_term))


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES
) -> MTree:
    """Build the tree top-down: sample routing objects and assign each vector to the nearest."""
    max_squared_norm = _squared_norms(vectors).max()
    rng = np.random.default_rng(0)
    pages = []
    queue = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
    while queue:
        rows, dist_to_parent = queue.popleft()
        if len(rows) <= page_entries:
            pages.append(
                (
                    rows,
                    np.zeros(len(rows)),
                    dist_to_parent,
                    np.full(len(rows), NO_CHILD),
                )
            )
            continue
        num_pivots = min(FANOUT, page_entries, 2 * len(rows) // page_entries)
        pivots = rng.choice(len(rows), num_pivots, replace=False)
        distances = pairwise_distances(
            vectors[rows], vectors[rows[pivots]], max_squared_norm
        )
        nearest = distances.argmin(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(rows):
            # Duplicate vectors all map to the same pivot, so split the rows evenly to avoid skew.
            nearest[np.argsort(distances[:, 0])] = (
                np.arange(len(rows)) * num_pivots // len(rows)
            )
        used_pivots = np.unique(nearest)
        subtrees = [
            (rows[nearest == entry], distances[nearest == entry, entry])
            for entry in used_pivots
        ]
        children = len(pages) + len(queue) + 1 + np.arange(len(used_pivots))
        radii = np.array([dist_to_pivot.max() for _, dist_to_pivot in subtrees])
        pages.append(
            (
                rows[pivots[used_pivots]],
                radii,
                dist_to_parent[pivots[used_pivots]],
                children,
            )
        )
        queue.extend(subtrees)
    rows, radius, parent_distance, child = map(np.concatenate, zip(*pages, strict=True))
    page = np.repeat(np.arange(len(pages)), [len(entries[0]) for entries in pages])
    return MTree(page, ids[rows], vectors[rows], radius, parent_distance, child)


def search(
    tree: MTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    min_scores: np.ndarray | int = NO_SCORE,
) -> Neighbours:
    """Run a best-first top-k search for a batch of queries. Scores below `min_scores` may be pruned.

    The vector with the same id as a query is excluded from that query's results.
    """
    reach = Ruler.of(queries, _squared_norms(tree.vectors).max()).reach
    num_queries = len(queries)
    # float64 multiplication is faster, and is exact as long as no sum can exceed 2^53.
    exact_dtype = np.float64 if reach.max() < 2**53 else np.int64
    page_starts = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
    top_k = Neighbours(
        np.zeros((num_queries, k), np.int64), np.full((num_queries, k), NO_SCORE), 0
    )
    min_scores = np.broadcast_to(min_scores, num_queries)

    tiebreaker, num_computed = itertools.count(), 0
    queue = [
        (
            0.0,
            next(tiebreaker),
            0,
            np.arange(num_queries),
            np.zeros(num_queries),
            np.zeros(num_queries),
        )
    ]
    while queue:
        _, _, page, active, dist_to_parent, lower_bound = heapq.heappop(queue)
        entries = np.arange(page_starts[page], page_starts[page + 1])
        search_radius = Ruler(reach[active]).radius(
            np.maximum(top_k.scores[active, -1], min_scores[active])
        )
        # Prune entries with the triangle inequality, using only precomputed distances.
        entry_bounds = (
            np.abs(dist_to_parent[:, None] - tree.parent_distance[entries])
            - tree.radius[entries]
        )
        is_candidate = (
            np.maximum(entry_bounds, lower_bound[:, None]) <= search_radius[:, None]
        )
        has_candidates = is_candidate.any(axis=1)
        entries = entries[is_candidate.any(axis=0)]
        if not len(entries):
            continue
        active = active[has_candidates]
        search_radius = search_radius[has_candidates]
        scores = inner_products(
            queries[active], tree.vectors[entries], exact_dtype
        ).astype(np.int64)
        num_computed += scores.size
        if tree.child[entries[0]] == NO_CHILD:
            scores[query_ids[active, None] == tree.ids[entries]] = NO_SCORE
            _update_top_k(top_k, active, tree.ids[entries], scores)
            continue
        converter = Ruler(reach[active])
        for entry, distance in zip(entries, converter.distance(scores.T), strict=True):
            lower_bound = np.maximum(distance - tree.radius[entry], 0)
            steps = np.where(
                lower_bound <= search_radius,
                np.ceil(lower_bound / (QUEUE_STEP * converter.longest())),
                -1,
            )
            for step in np.unique(steps[steps >= 0]):
                query_batch = (
                    active[steps == step],
                    distance[steps == step],
                    lower_bound[steps == step],
                )
                heapq.heappush(
                    queue, (step, next(tiebreaker), tree.child[entry], *query_batch)
                )
    return top_k._replace(computed=num_computed)


def _update_top_k(
    top_k: Neighbours, active: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> None:
    needs_update = (scores >= top_k.scores[active, -1:]).any(axis=1)
    active = active[needs_update]
    scores = scores[needs_update]
    ids = np.hstack([top_k.ids[active], np.broadcast_to(ids, scores.shape)])
    scores = np.hstack([top_k.scores[active], scores])
    order = np.lexsort((ids, -scores))[:, : top_k.ids.shape[1]]
    top_k.ids[active] = np.take_along_axis(ids, order, axis=1)
    top_k.scores[active] = np.take_along_axis(scores, order, axis=1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _root(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares, 0))
