"""Pseudonymize PII with surrogates that keep a corpus readable and consistent.

Surrogates are assigned corpus-wide: all mentions of an entity get the same surrogate, no two
entities share one, and none equals a real value found elsewhere in the corpus. Given names are
exempt from the last rule: they are permuted among names of the same script and gender.

The entity-to-surrogate mapping tables are stored in the shared directory while the application
runs. They are as sensitive as the key.
"""

import itertools

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    row_number,
    sort_array,
    struct,
)

from clickodds.llm import corpus
from clickodds.llm.blocks import Batches, map_batches
from clickodds.llm.entities import PREFILTER_PATTERN, find_mentions
from clickodds.llm.surrogates import (
    normalize_entity,
    generate_surrogate,
    format_surrogate,
)
from clickodds.llm.tables import skew_join, materialize

SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
MENTION_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "entity": pa.string()}
)

MENTION_SCHEMA = f"{corpus.IDENTITY_FIELD}, start int, end int, entity string"
RESULT_SCHEMA = (
    "doc_id long, text string, spans array<struct<start: int, end: int, kind: string>>"
)


def pseudonymize_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text`, and the surrogate `spans` in the new text.

    Replaces names; email, IP and street addresses; and phone, card, bank account and social
    security numbers. A surrogate preserves the format, script and gender of the original, and is
    lengthened only when the corpus leaves too few unused values of that format. If two entities
    collide on a surrogate, the one that sorts first keeps it. The result is deterministic for a
    given key and corpus.

    Texts without PII, including null and empty ones, are unchanged; long texts are scanned in full.
    Duplicate rows and rows with a null id each produce an output row, other columns are ignored,
    and an empty corpus returns no rows.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    texts = docs.select(corpus.row_identity(), "text")
    mentions = materialize(
        map_batches(texts, _detect_mentions, MENTION_SCHEMA), "mentions"
    )
    surrogates = assign_surrogates(mentions.groupBy("entity").count(), key)
    edits = (
        skew_join(mentions, surrogates, "entity", "count")
        .groupBy("identity")
        .agg(
            sort_array(collect_set(struct("start", "end", "surrogate"))).alias("edits")
        )
    )
    with_edits = texts.join(edits, "identity", "left").select(
        "identity.doc_id", "text", "edits"
    )
    return map_batches(with_edits, _rewrite_texts, RESULT_SCHEMA)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a `surrogate` column to a table of distinct `entity` values, retrying on collisions."""
    pending = materialize(entities, "entities")
    real_values = pending.filter(~col("entity").startswith("given_name:"))
    reserved = real_values.select(col("entity").alias("surrogate"))
    collision_window = Window.partitionBy("surrogate").orderBy("entity")
    assigned = None
    for attempt in itertools.count():
        candidates = (
            pending.withColumn("surrogate", _surrogate_candidate(key, attempt))
            .join(reserved.withColumn("taken", lit(True)), "surrogate", "left")
            .withColumn(
                "free",
                col("taken").isNull() & (row_number().over(collision_window) == 1),
            )
        )
        candidates = materialize(candidates, "surrogates")
        accepted = candidates.filter("free").select(*entities.columns, "surrogate")
        assigned = accepted if assigned is None else assigned.union(accepted)
        pending = candidates.filter("NOT free").select(entities.columns)
        if pending.isEmpty():
            return assigned
        reserved = reserved.union(accepted.select("surrogate"))


def _surrogate_candidate(key: bytes, attempt: int) -> Column:
    @arrow_udf("string")
    def surrogate_udf(entities: pa.Array) -> pa.Array:
        return pa.array(
            [
                generate_surrogate(key, entity, attempt)
                for entity in entities.to_pylist()
            ]
        )

    return surrogate_udf("entity")


def _detect_mentions(batches: Batches) -> Batches:
    for batch in batches:
        candidates = batch.filter(
            pc.match_substring_regex(batch["text"], PREFILTER_PATTERN)
        )
        mentions = pa.array(
            map(_find_entities, candidates["text"].to_pylist()), pa.list_(MENTION_TYPE)
        )
        identities = candidates["identity"].take(mentions.value_parent_indices())
        yield pa.RecordBatch.from_struct_array(mentions.flatten()).add_column(
            0, "identity", identities
        )


def _find_entities(text: str) -> list[tuple[int, int, str]]:
    return [
        (m.start, m.end, normalize_entity(m.kind, text[m.start : m.end]))
        for m in find_mentions(text)
    ]


def _rewrite_texts(batches: Batches) -> Batches:
    for batch in batches:
        has_edits = batch["edits"].is_valid()
        texts, spans = [], [[]] * len(batch)
        for row in pc.indices_nonzero(has_edits).to_pylist():
            text, spans[row] = _apply_edits(
                batch["text"][row].as_py(), batch["edits"][row].as_py()
            )
            texts.append(text)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.replace_with_mask(
                    batch["text"], has_edits, pa.array(texts, pa.string())
                ),
                "spans": pa.array(spans, pa.list_(SPAN_TYPE)),
            }
        )


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for edit in edits:
        prefix = text[read_pos : edit["start"]]
        replacement = format_surrogate(
            edit["surrogate"], like=text[edit["start"] : edit["end"]]
        )
        parts += [prefix, replacement]
        read_pos = edit["end"]
        write_pos = write_pos + len(prefix) + len(replacement)
        spans.append(
            (
                write_pos - len(replacement),
                write_pos,
                edit["surrogate"].partition(":")[0],
            )
        )
    return "".join(parts) + text[read_pos:], spans
