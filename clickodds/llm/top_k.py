"""Exact top-k inner product search over a distributed M-tree.

The root page holds a bounded number of routing objects and is broadcast. The vectors nearest to a
routing object form its *region*, stored in the shared folder as one or more size-bounded subtrees.
A query first searches its *home* subtree, one of the subtrees in its nearest region. The k-th best
score there defines a search radius, and only regions that overlap this radius are searched next.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from clickodds.llm import blocks, mtree
from clickodds.llm.blocks import Batches, map_batches
from clickodds.llm.tables import skew_join, materialize
from clickodds.sources.literals import create_local_df

QUANTIZATION_SCALE = 256

# Below this squared norm, no inner product overflows a 64-bit integer.
MAX_SQUARED_NORM = 2.0**62

# Maximum number of vector components in the root page, a subtree and a query block.
ROOT_VALUES = 1 << 20
SUBTREE_VALUES = 1 << 20
BLOCK_VALUES = 1 << 20
ROW_OVERHEAD_VALUES = 16

ROUTING_BATCH_ROWS = 128

PAGE_SCHEMA = (
    "subtree long, page long, vec_id long, vector array<long>, "
    "radius double, parent_distance double, child long"
)
MATCH_SCHEMA = "query_id long, vec_id long, score long"


class RootPage(NamedTuple):
    """The routing object, covering radius and subtree offset of each region."""

    vectors: np.ndarray
    radius: np.ndarray
    subtree_offsets: np.ndarray
    top_squared_norm: float


@dataclass(frozen=True)
class VectorIndex:
    """A distributed M-tree: the root page, plus the entries of all other `pages` by `subtree`."""

    root: RootPage
    pages: DataFrame

    def top_k(
        self, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES
    ) -> DataFrame:
        """Return each query's top `k` matches as `query_id`, `rank` (1-based), `vec_id`, `score`.

        `queries` must be the output of `quantize`, and `score` is the inner product. A query never
        matches its own id, and ties are broken by the smaller id. If there are fewer than `k`
        candidates, all are returned. Queries are deduplicated by id, keeping the greatest vector.
        The result is empty if there are no queries or no indexed vectors.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = materialize(_deduplicate_by_id(queries), "queries")
        unbounded_queries = queries.withColumn("floor", lit(mtree.NO_SCORE))
        home_matches = self._search(
            self.visits(unbounded_queries, at_home=True), k, block_values
        )
        home_matches = materialize(home_matches, "first-neighbours")
        min_scores = home_matches.groupBy(col("query_id").alias("vec_id")).agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        bounded_queries = queries.join(min_scores, "vec_id", "left")
        bounded_queries = bounded_queries.withColumn(
            "floor", coalesce("floor", lit(mtree.NO_SCORE))
        )
        matches = home_matches.union(
            self._search(self.visits(bounded_queries, at_home=False), k, block_values)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return matches.select("query_id", rank, "vec_id", "score").filter(
            col("rank") <= k
        )

    def visits(self, queries: DataFrame, at_home: bool) -> DataFrame:
        """Route each query to its home `subtree`, or to all others that could score >= `floor`."""
        schema = "vec_id long, vector array<long>, floor long, subtree long"
        return map_batches(
            queries, _route_queries, schema, root=self.root, at_home=at_home
        )

    def _search(
        self, routed_queries: DataFrame, k: int, block_values: int
    ) -> DataFrame:
        """Return the top `k` per query and subtree, replicating hot subtrees per query block."""
        subtree_load = routed_queries.groupBy("subtree").agg(
            count("*").alias("visitors"),
            ceil(F.sum(_estimate_row_size()) / block_values).alias("blocks"),
        )
        subtree_load = materialize(subtree_load, "subtree-visitors")
        query_block = pmod(F.hash("vec_id"), col("blocks"))
        queries = skew_join(
            routed_queries, subtree_load, "subtree", "visitors"
        ).withColumn("block", query_block)
        all_blocks = explode(sequence(lit(0), col("blocks") - 1))
        pages = self.pages.join(subtree_load, "subtree").withColumn("block", all_blocks)
        queries, pages = (
            df.drop("visitors", "blocks").groupBy("subtree", "block")
            for df in (queries, pages)
        )
        return queries.cogroup(pages).applyInArrow(
            partial(_search_subtree, k=k), MATCH_SCHEMA
        )


def quantize(embeddings: DataFrame, scale: int = QUANTIZATION_SCALE) -> DataFrame:
    """Return `vec_id` and a `vector` holding floor(scale * x) for each component x of `embedding`.

    Rows are dropped if they have a null id, a null vector, a null or non-finite component, or a
    norm large enough for scores to overflow. Other columns are ignored.
    """

    def scale_component(x: Column) -> Column:
        return scale * x.cast("double")

    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + scale_component(x) ** 2
    )
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    vector = transform("embedding", lambda x: floor(scale_component(x)))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(
    vectors: DataFrame, subtree_values: int = SUBTREE_VALUES
) -> VectorIndex:
    """Index all vectors returned by `quantize`. Only the root's routing objects are sampled.

    Shorter vectors are treated as zero-padded. Rows are deduplicated by id, keeping the greatest
    vector. An oversized region is hash-partitioned into subtrees, even if its vectors are identical.
    """
    vectors = materialize(_deduplicate_by_id(vectors), "vectors")
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
    )
    stats = vectors.agg(
        count("*"),
        F.sum(_estimate_row_size()),
        F.max(_estimate_row_size()),
        F.max(squared_norm),
    )
    row_count, total_size, max_row_size, max_squared_norm = (
        stat or 1 for stat in stats.first()
    )
    num_regions = min(
        math.ceil(2 * total_size / subtree_values),
        math.ceil(ROOT_VALUES / max_row_size),
    )
    routing = _sample_vectors(vectors, num_regions, out_of=row_count)

    schema = "vec_id long, vector array<long>, region long, distance double"
    assigned_df = materialize(
        map_batches(
            vectors, _assign_regions, schema, routing=routing, top=max_squared_norm
        ),
        "regions",
    )
    num_subtrees = ceil(F.sum(_estimate_row_size()) / subtree_values).alias("subtrees")
    regions = (
        assigned_df.groupBy("region")
        .agg(F.max("distance"), num_subtrees)
        .toArrow()
        .sort_by("region")
    )
    region_ids, radius, subtree_counts = (
        column.to_numpy() for column in regions.columns
    )
    root = RootPage(
        routing[region_ids],
        radius,
        blocks.lengths_to_offsets(subtree_counts),
        max_squared_norm,
    )

    ranges = zip(region_ids, root.subtree_offsets[:-1], subtree_counts, strict=True)
    ranges = create_local_df(
        vectors.sparkSession, ranges, "region long, first long, subtrees long"
    )
    subtree = col("first") + pmod(xxhash64("vec_id"), col("subtrees"))
    members = assigned_df.join(broadcast(ranges), "region").withColumn(
        "subtree", subtree
    )
    pages = members.groupBy("subtree").applyInArrow(_build_subtree, PAGE_SCHEMA)
    return VectorIndex(root, materialize(pages, "m-tree"))


def _estimate_row_size() -> Column:
    return size("vector") + ROW_OVERHEAD_VALUES


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _sample_vectors(vectors: DataFrame, sample_size: int, out_of: int) -> np.ndarray:
    """Sample the vectors with the smallest id hashes. A loose prefilter avoids sorting all rows."""
    unit_hash = xxhash64("vec_id", lit("routing")) / 2.0**64 + 0.5
    candidates = vectors.filter(unit_hash <= (2 * sample_size + 100) / out_of)
    return _to_padded_matrix(
        candidates.orderBy(unit_hash, "vec_id").limit(sample_size).toArrow()["vector"]
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the length of the longest."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), ROUTING_BATCH_ROWS):
            yield batch.slice(start, ROUTING_BATCH_ROWS)


def _assign_regions(batches: Batches, routing: np.ndarray, top: float) -> Batches:
    for batch in _split_batches(batches):
        distances = mtree.pairwise_distances(
            _to_padded_matrix(batch["vector"]), routing, top
        )
        with_region = batch.append_column("region", pa.array(distances.argmin(axis=1)))
        yield with_region.append_column("distance", pa.array(distances.min(axis=1)))


def _route_queries(batches: Batches, root: RootPage, at_home: bool) -> Batches:
    offsets = root.subtree_offsets[:-1]
    counts = np.diff(root.subtree_offsets)
    for batch in _split_batches(batches if len(counts) else ()):
        queries = _to_padded_matrix(batch["vector"])
        metric = mtree.Ruler.of(queries, root.top_squared_norm)
        distances = metric.distance(mtree.inner_products(queries, root.vectors).T)
        nearest_region = distances.argmin(axis=0)
        id_hash = (blocks.mix64(batch["vec_id"].to_numpy()) >> 1).view(np.int64)
        row_idx = np.arange(len(batch))
        subtree = offsets[nearest_region] + id_hash % counts[nearest_region]
        if not at_home:
            search_radius = metric.radius(batch["floor"].to_numpy())
            region, row_idx = np.nonzero(
                distances - root.radius[:, None] <= search_radius
            )
            row_idx = np.repeat(row_idx, counts[region])
            candidate_subtrees = blocks.concat_ranges(offsets[region], counts[region])
            is_unvisited = candidate_subtrees != subtree[row_idx]
            row_idx = row_idx[is_unvisited]
            subtree = candidate_subtrees[is_unvisited]
        chunk_size = max(BLOCK_VALUES // (queries.shape[1] + ROW_OVERHEAD_VALUES), 1)
        for start in range(0, len(row_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            yield batch.take(row_idx[chunk]).append_column(
                "subtree", pa.array(subtree[chunk])
            )


def _build_subtree(members: pa.Table) -> pa.Table:
    members = members.sort_by("vec_id")
    tree = mtree.bulk_load(
        members["vec_id"].to_numpy(), _to_padded_matrix(members["vector"])
    )
    num_entries, dim = tree.vectors.shape
    return pa.table(
        {
            "subtree": pa.repeat(members["subtree"][0], num_entries),
            "page": tree.page,
            "vec_id": tree.ids,
            "vector": blocks.to_list_array(
                tree.vectors.ravel(), np.arange(num_entries + 1) * dim
            ),
            "radius": tree.radius,
            "parent_distance": tree.parent_distance,
            "child": tree.child,
        }
    )


def _search_subtree(queries: pa.Table, entries: pa.Table, *, k: int) -> pa.Table:
    columns = ["query_id", "vec_id", "score"]
    if not len(queries):
        return pa.table([np.empty(0, np.int64)] * len(columns), columns)
    entries = entries.sort_by("page")
    tree_fields = {
        n: entries[n].to_numpy() for n in ("page", "radius", "parent_distance", "child")
    }
    vectors = _to_padded_matrix(entries["vector"])
    tree = mtree.MTree(ids=entries["vec_id"].to_numpy(), vectors=vectors, **tree_fields)
    query_ids = queries["vec_id"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    results = mtree.search(
        tree, query_ids, _to_padded_matrix(queries["vector"]), k, min_scores
    )
    is_match = (results.scores != mtree.NO_SCORE) & (
        results.scores >= min_scores[:, None]
    )
    return pa.table(
        [
            query_ids.repeat(is_match.sum(axis=1)),
            results.ids[is_match],
            results.scores[is_match],
        ],
        columns,
    )
