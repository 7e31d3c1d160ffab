"""Corpus schema helpers. A corpus has an integer `doc_id`, a `text`, and any other columns.

Operators select the columns they need before adding their own, and pack full rows into a single
struct, so input column names cannot collide with internal ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\v\f\r"

IDENTITY_FIELD = "identity struct<doc_id: long, text_hash: long>"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def row_identity() -> Column:
    """Return a key for joining results back to source rows, even with null or duplicate ids."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("identity")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into its `identity` key and a `row` struct of all its columns."""
    return docs.select(row_identity(), struct("*").alias("row"))


def unpack_rows_with_text(packed_df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack `pack_rows` output, updating `text` and `n_chars` where `new_text` is not null."""
    new_text_col = col("new_text")
    row = col("row").withField("text", coalesce(new_text_col, col("row.text")))
    if "n_chars" in packed_df.schema["row"].dataType.names:
        row = row.withField(
            "n_chars", coalesce(length(new_text_col), col("row.n_chars"))
        )
    return (
        packed_df.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_by_key(packed_df: DataFrame, key: str) -> DataFrame:
    """Unpack `pack_rows` output, keeping the max row per `key` by text, then by other columns."""
    tiebreaker = to_json(col("row").dropFields("text"))
    window = Window.partitionBy(key).orderBy(desc("row.text"), tiebreaker.desc())
    return (
        packed_df.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and keep the row with the lexicographically greatest text per id.

    Checks the ids first to avoid shuffling the texts when there are no duplicates.
    """
    non_null_docs = docs.filter(col("doc_id").isNotNull())
    if non_null_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return non_null_docs
    return deduplicate_by_key(pack_rows(non_null_docs), "identity.doc_id")
