"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickodds.sources.literals import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row identity key bucket page place count word ids score start length kept host label "
    "repeats secrets gaps new_text rule verdict vector shard a.b"
).split()

Document = tuple[int | None, str | None]


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = "ka le mi no ru sa te vi zo pé".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, duplicate rows, and duplicate and null ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\v\f"),
        (904, generate_text(60_000, seed=904)),
        (905, generate_text(70, seed=905)),
        (905, generate_text(70, seed=905)),
        (906, "One id,"),
        (906, "two texts 😀\u00a0\0"),
        (None, generate_text(70, seed=905)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a corpus from ``(doc_id, text[, source])`` rows, adding `CONFLICTING_COLUMNS`."""
    full_rows = [
        (i, text, (*rest, None)[0], text and len(text) or None)
        for i, text, *rest in rows
    ]
    df = create_local_df(
        spark, full_rows, "doc_id long, text string, source string, n_chars long"
    )
    return with_conflicting_columns(df).coalesce(partitions)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def get_max_text_by_id(rows: Iterable[Document]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id."""
    return dict(sorted((i, text or "") for i, text in rows if i is not None))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
