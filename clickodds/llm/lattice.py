"""Subword segmentation with a relational lattice, using only DataFrame operations.

Every substring up to the maximum piece length is joined to the piece table. The matches form the
word's lattice edges. A Viterbi forward pass keeps the best edge into each position, and
backtracking recovers the path. The best edge depends on the model type: for unigram it has the
highest total score, and for BPE it is the last piece produced by merging the word's prefix.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from clickodds.llm.piece_model import PieceModel
from clickodds.operators.joins import broadcast_if_small


class UnigramRule:
    """Edge selection for unigram models. A node's `memo` is the score of the best path to it."""

    @staticmethod
    def empty() -> Column:
        return lit(0.0)

    @staticmethod
    def of_character(edge: Column, prev_node: Column) -> Column:
        return prev_node.memo + edge.score

    @staticmethod
    def of_winner(edge: Column, node: Column, nodes: Column) -> Column:
        return get(nodes, edge.end - edge.length).memo + edge.score

    @classmethod
    def wins(cls, edge: Column, node: Column, nodes: Column) -> Column:
        return cls.of_winner(edge, node, nodes) >= node.memo


class BpeMergeRule:
    """Edge selection for BPE models, which merge adjacent symbols in descending score order.

    Each merge extends the symbol ending at a node to the left. For each shorter length, the node's
    `memo` stores the score of the merge that consumed the symbol of that length, or infinity if it
    never existed. An edge is selected if its left symbol still exists when its merge is applied.
    """

    @staticmethod
    def empty() -> Column:
        return array().cast("array<double>")

    @classmethod
    def of_character(cls, edge: Column, prev_node: Column) -> Column:
        return cls.empty()

    @staticmethod
    def of_winner(edge: Column, node: Column, nodes: Column) -> Column:
        padding = array_repeat(lit(math.inf), edge.length - node.length - 1)
        return concat(node.memo, array(edge.score), padding)

    @staticmethod
    def wins(edge: Column, node: Column, nodes: Column) -> Column:
        left_node = get(nodes, node.end - node.length)
        left_length = edge.length - node.length
        return (left_node.length == left_length) | (
            get(left_node.memo, left_length - 1) < edge.score
        )


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece `ids` to a DataFrame with one row per distinct, non-empty `word`.

    If the input is already partitioned by `word`, grouping the edges requires no shuffle.
    """
    rule = BpeMergeRule if model.is_bpe else UnigramRule
    edges = sort_array(collect_list(struct("end", "length", "id", "score")))
    lattices = (
        build_lattice_edges(words, model)
        .groupBy(words.columns)
        .agg(edges.alias("edges"))
    )
    ids = _backtrack(_forward_pass(col("edges"), rule), model)
    return lattices.select(*words.columns, ids.alias("ids"))


def build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Find all pieces in each `word` by `end` and `length`. Unknown characters get a null `id`."""
    pieces = words.sparkSession.createDataFrame(model.pieces)
    max_piece_length = max(map(len, model.pieces["piece"].to_pylist()))
    lengths = sequence(lit(1), least("end", lit(max_piece_length)))
    return (
        words.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn("length", explode(lengths))
        .withColumn("piece", expr("substring(word, end - length + 1, length)"))
        .join(broadcast_if_small(pieces), "piece", "left")
        .filter("id IS NOT NULL OR length = 1")
        .withColumn("score", coalesce("score", lit(model.unknown_score)))
        .drop("piece")
    )


def _forward_pass(edges: Column, rule: type[UnigramRule | BpeMergeRule]) -> Column:
    """Return the best edge into each position. `edges` must be sorted by end, then by length."""

    def make_node(edge: Column, memo: Column) -> Column:
        fields = (edge[name].alias(name) for name in ("end", "length", "id"))
        return struct(*fields, memo.alias("memo"))

    def make_state(nodes: Column, edge: Column, memo: Column) -> Column:
        return struct(nodes.alias("nodes"), make_node(edge, memo).alias("open"))

    def finalize_nodes(acc: Column) -> Column:
        return concat(acc.nodes, array(acc.open))

    def relax(acc: Column, edge: Column) -> Column:
        node, nodes = acc.open, acc.nodes
        advanced_state = make_state(
            finalize_nodes(acc), edge, rule.of_character(edge, node)
        )
        improved_state = make_state(nodes, edge, rule.of_winner(edge, node, nodes))
        is_better = rule.wins(edge, node, nodes)
        return (
            when(edge.length == 1, advanced_state)
            .when(is_better, improved_state)
            .otherwise(acc)
        )

    start_node = make_node(expr("struct(0 AS end, 0 AS length, 0 AS id)"), rule.empty())
    return aggregate(
        edges,
        make_state(array_repeat(start_node, 0), start_node, start_node.memo),
        relax,
        finalize_nodes,
    )


def _backtrack(nodes: Column, model: PieceModel) -> Column:
    def make_path(start: Column, ids: Column) -> Column:
        return struct(start.alias("start"), ids.alias("ids"))

    def extend_path(acc: Column, node: Column) -> Column:
        unknown_ids = _encode_unknown(substr("word", node.end, lit(1)), model)
        ids = when(node.id.isNull(), unknown_ids).otherwise(array(node.id))
        extended_path = make_path(node.end - node.length, concat(ids, acc.ids))
        return when((node.end == acc.start) & (node.end > 0), extended_path).otherwise(
            acc
        )

    empty_path = make_path(length("word"), array().cast("array<int>"))
    return aggregate(reverse(nodes), empty_path, extend_path, lambda acc: acc.ids)


def _encode_unknown(character: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return array(lit(model.unknown_id))
    byte_to_id = expr(f"array({', '.join(map(str, model.byte_ids))})")
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda hex_byte: get(byte_to_id, conv(hex_byte, 16, 10).cast("int"))
    )
