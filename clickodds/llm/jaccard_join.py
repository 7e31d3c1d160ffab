"""Exact Jaccard similarity self-join on word shingles, returning connected components.

See `pigeonhole` for the candidate filter. It is applied in four steps:

1. Count the signatures of all segment subsets across the corpus. A document whose unshared
   segments exhaust its allowance cannot have a match, which prunes most documents.
2. The remaining documents, the *candidates*, use their remaining allowance to select their rarest
   signatures. The ordering is global, so two similar documents select at least one in common.
3. Assign each candidate to a size-bounded *cell* with the least novel document in its selected
   posting lists (the `host`). A task indexes the cell's subsets and one-deletion neighbourhoods,
   performs cost-based allocation and verifies the pairs.
4. Candidates connected to the same host form a *cluster* (the `clan` column). Clusters that still
   share a selected signature are compared in a second round of cells. This finds every link
   without enumerating all pairs in a large group of duplicates.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from clickodds.llm import blocks, corpus
from clickodds.llm.blocks import Batches, map_batches
from clickodds.llm.components import connected_components
from clickodds.llm.pigeonhole import PartitionScheme, merge_similar_labels
from clickodds.llm.repeats import is_repeated, add_repeated_fingerprints
from clickodds.llm.tables import skew_join, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

CELL_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 128

PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, bytes long, novelty float, text string, "
    "placements array<struct<allowance: long, shared: array<long>>>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    shingles, or its full word sequence if that is shorter than one shingle. Two documents are
    linked if the Jaccard similarity of their sets is at least `threshold`.

    Null, empty and blank texts have an empty set and no links; long texts are not truncated. Rows
    with a null id are dropped, and duplicate ids keep the lexicographically greatest text. Other
    columns are ignored, and an empty corpus returns no rows. `cell_bytes` does not affect the result.
    """
    scheme = PartitionScheme(shingle_words, threshold)
    texts = corpus.deduplicate_by_id(docs.select(corpus.doc_id(), corpus.text()))
    with_repeats = add_repeated_fingerprints(
        texts, scheme.fingerprints, spare_first=False
    )
    profiles = materialize(
        map_batches(with_repeats, _profile_documents, PROFILE_SCHEMA, scheme=scheme),
        "sets",
    )
    candidates = profiles.filter(col("novelty").isNotNull())

    signatures = _choose_signatures(candidates)
    first_pass = _link_cells(
        _build_leader_cells(candidates, signatures, cell_bytes), candidates, scheme
    )
    second_pass = _link_cells(
        _build_cross_cluster_cells(first_pass, signatures, cell_bytes),
        candidates,
        scheme,
    )
    edges = first_pass.select("doc_id", "root").union(
        second_pass.select("doc_id", "root")
    )
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    return profiles.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate group, with all its columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    packed_df = corpus.pack_rows(docs).select("identity.doc_id", "row")
    return corpus.deduplicate_by_key(
        packed_df.join(canonical_ids, "doc_id", "semi"), "doc_id"
    )


def _profile_documents(batches: Batches, scheme: PartitionScheme) -> Batches:
    """Compute each set's size. For candidates, also emit the text, shared signatures, remaining
    allowances and `novelty`: the minimum fraction of an allowance used by unshared segments.
    """
    for block in blocks.iter_text_blocks(batches):
        shingle_sets = scheme.sets(block["text"])
        segments = scheme.segments(shingle_sets)
        placement_idx = blocks.owners(segments.offsets)
        is_shared = is_repeated(
            segments.signatures, segments.placed_set[placement_idx], block["repeats"]
        )
        unshared_counts = np.bincount(
            placement_idx[~is_shared], minlength=len(segments.placed_set)
        )
        is_active = unshared_counts < segments.allowance
        novelty = np.ones(len(block), np.float32)
        np.minimum.at(
            novelty, segments.placed_set, unshared_counts / segments.allowance
        )
        active_counts = np.bincount(
            segments.placed_set[is_active], minlength=len(block)
        )

        signatures = blocks.to_list_array(
            segments.signatures[is_shared & is_active[placement_idx]].view(np.int64),
            blocks.lengths_to_offsets(
                (np.diff(segments.offsets) - unshared_counts)[is_active]
            ),
        )
        remaining_allowance = (segments.allowance - unshared_counts)[is_active]
        placements = pa.StructArray.from_arrays(
            [remaining_allowance, signatures], ["allowance", "shared"]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(shingle_sets.offsets),
                "bytes": pc.add(pc.binary_length(block["text"]), ROW_OVERHEAD_BYTES),
                "novelty": pa.array(novelty, mask=active_counts == 0),
                "text": block["text"].take(
                    pa.array(np.arange(len(block)), mask=active_counts == 0)
                ),
                "placements": blocks.to_list_array(
                    placements, blocks.lengths_to_offsets(active_counts)
                ),
            }
        )


def _choose_signatures(candidates: DataFrame) -> DataFrame:
    """Select each candidate's rarest signatures, with each posting list's least novel `leader`."""
    postings = candidates.select("doc_id", "novelty", posexplode("placements")).select(
        "doc_id",
        "novelty",
        "pos",
        "col.allowance",
        explode("col.shared").alias("signature"),
    )
    posting_stats = postings.groupBy("signature").agg(
        count("*").alias("length"), F.min(struct("novelty", "doc_id")).alias("leader")
    )
    rarity_window = Window.partitionBy("doc_id", "pos").orderBy("length", "signature")
    signatures = (
        skew_join(
            postings.drop("novelty"),
            materialize(posting_stats, "lists"),
            "signature",
            "length",
        )
        .withColumn("place", row_number().over(rarity_window))
        .filter("place <= allowance AND length > 1")
    )
    return materialize(
        signatures.select("doc_id", "signature", "leader"), "chosen-signatures"
    )


def _build_leader_cells(
    candidates: DataFrame, signatures: DataFrame, cell_bytes: int
) -> DataFrame:
    """Assign each candidate as a `guest` of one cell, hosted by its best leader or by itself."""
    leaders = signatures.groupBy("doc_id").agg(F.min("leader").alias("leader"))
    pairs = candidates.join(leaders, "doc_id", "left").select(
        coalesce("leader.doc_id", "doc_id").alias("host"),
        col("doc_id").alias("guest"),
        "bytes",
    )
    return (
        _assign_cells(pairs, cell_bytes)
        .withColumn("doc_id", explode(array("host", "guest")))
        .groupBy("cell", "host", "doc_id")
        .agg(
            F.max(when(col("doc_id") == col("guest"), col("bytes"))).alias(
                "guest_bytes"
            )
        )
        .withColumns({"label": col("doc_id"), "origin": col("doc_id")})
    )


def _build_cross_cluster_cells(
    first_pass: DataFrame, signatures: DataFrame, cell_bytes: int
) -> DataFrame:
    """Co-locate parts of different cells whose clusters share a selected signature.

    Each cell has two parts: the `guest` documents connected to its `host`, which belong to the
    host's cluster, and the remaining documents, which form a separate cluster.
    """
    host_root = F.max(when(col("doc_id") == col("host"), col("root")))
    members = (
        first_pass.withColumn(
            "connected", col("root") == host_root.over(Window.partitionBy("cell"))
        )
        .filter(col("guest_bytes").isNotNull())
        .selectExpr(
            "doc_id",
            "guest_bytes",
            "cell AS origin",
            "if(connected, host, root) AS label",
            "xxhash64(cell, connected) AS part",
            "if(connected, xxhash64(host), xxhash64(cell, connected)) AS clan",
        )
    )
    members = materialize(members, "clans")
    parts = (
        members.groupBy("clan", "part", "origin")
        .agg(F.sum("guest_bytes").alias("bytes"))
        .select("clan", struct("bytes", "part", "origin"))
    )
    cluster_signatures = (
        signatures.join(members, "doc_id").select("signature", "clan").distinct()
    )
    pairs = (
        cluster_signatures.join(
            cluster_signatures.toDF("signature", "other_clan"), "signature"
        )
        .filter("clan < other_clan")
        .select("clan", "other_clan")
        .distinct()
        .join(parts.toDF("clan", "one"), "clan")
        .join(parts.toDF("other_clan", "other"), "other_clan")
        .filter("one.origin != other.origin")
        .selectExpr("greatest(one, other) AS larger", "least(one, other) AS smaller")
        .selectExpr("larger.part AS host", "smaller.part AS guest", "smaller.bytes")
    )
    assignments = _assign_cells(pairs, cell_bytes).selectExpr(
        "cell", "explode(array(host, guest)) AS part"
    )
    return (
        assignments.distinct()
        .join(members, "part")
        .select("cell", "doc_id", "label", "origin")
    )


def _assign_cells(pairs: DataFrame, cell_bytes: int) -> DataFrame:
    """Assign a `cell` to each (`host`, `guest`, `bytes`) row, salting hosts by their total bytes."""
    pairs = materialize(pairs, "visits")
    host_stats = pairs.groupBy("host").agg(
        count("*").alias("guests"), ceil(F.sum("bytes") / cell_bytes).alias("cells")
    )
    pairs_with_stats = skew_join(
        pairs, materialize(host_stats, "hosts"), "host", "guests"
    )
    return pairs_with_stats.withColumn(
        "cell", xxhash64("host", pmod(xxhash64("guest"), col("cells")))
    )


def _link_cells(
    assignments: DataFrame, candidates: DataFrame, scheme: PartitionScheme
) -> DataFrame:
    """Add a `root` column: the smallest id each document is connected to within its cell."""
    cells = assignments.join(candidates.select("doc_id", "text"), "doc_id").select(
        *assignments.columns, "text"
    )
    schema = assignments.withColumn("root", col("doc_id")).schema.toNullable()
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return materialize(
        map_batches(sorted_cells, _link_within_cells, schema, scheme=scheme),
        "cell-links",
    )


def _link_within_cells(batches: Batches, scheme: PartitionScheme) -> Batches:
    for batch in _rebatch_by_cell(batches):
        ids, labels, origins = (
            batch[name].to_numpy() for name in ("doc_id", "label", "origin")
        )
        labels = merge_similar_labels(batch["text"], scheme, labels, origins)
        _, group_idx = np.unique(labels, return_inverse=True)
        min_ids = np.full(len(ids), ids.max())
        np.minimum.at(min_ids, group_idx, ids)
        yield batch.drop_columns("text").append_column(
            "root", pa.array(min_ids[group_idx])
        )


def _rebatch_by_cell(batches: Batches) -> Batches:
    """Rebatch rows sorted by cell so that no cell spans batches. Small cells share a batch."""
    pending, pending_bytes, last_cell = [], 0, None
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        byte_offsets = blocks.lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(blocks.run_start_mask(cell_ids)), len(cell_ids)]
        ):
            if pending_bytes >= CELL_BYTES // 2 and cell_ids[start] != last_cell:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
            pending.append(batch.slice(start, end - start))
            pending_bytes = pending_bytes + byte_offsets[end] - byte_offsets[start]
            last_cell = cell_ids[start]
    if pending:
        yield pa.concat_batches(pending)
