"""Predefined queries over a directory of `documents`, `labels`, `embeddings` and `pages` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clickodds.llm.exact_dedup import find_exact_duplicates
from clickodds.llm.jaccard_join import find_near_duplicate_groups
from clickodds.llm.packing import pack_documents
from clickodds.llm.piece_model import read_piece_model
from clickodds.llm.pii import pseudonymize_pii
from clickodds.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from clickodds.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from clickodds.llm.sentence_pieces import decode, encode_documents
from clickodds.llm.substring_dedup import remove_repeated_passages
from clickodds.llm.top_k import build_index, quantize
from clickodds.llm.url_filter import filter_urls, create_rule_table
from clickodds.llm.url_rules import (
    ALLOW,
    BLOCK,
    PATTERN,
    SITE,
    BLOCKLIST_RULES,
    site_rule,
)
from clickodds.queries.inputs import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Spark redacts config keys containing "secret" from its logs. The default key is public, so anyone
# could check guessed values against its surrogates: set your own key for real data.
SURROGATE_KEY_CONF = "spark.clickodds.surrogateSecret"
DEMO_SURROGATE_KEY = "for trying things out"

SITE_RULES = (
    site_rule(ALLOW, "com/"),
    site_rule(BLOCK, "example.com/en/"),
    site_rule(ALLOW, "www.example.com/en/"),
    site_rule(BLOCK, "net/es/"),
    site_rule(BLOCK, "net/fr/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file under the TOKENIZER_DIR environment variable's path."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model = read_piece_model(get_tokenizer_path(PIECE_MODEL_FILE))
    docs = read_table(spark, sf_dir, "documents").fillna("", "text")
    round_trip = xxhash64(decode("ids", model)) == col("text_hash")
    return encode_documents(docs, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_ids"),
        "ids",
        round_trip.alias("round_trip"),
    )


def top_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the top 5 by integer inner product, using every 50th id as a query."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"))
    return build_index(vectors).top_k(vectors.filter("vec_id % 50 = 0"), k=5)


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "text_hash"
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its site `rule`, falling back to a blocklist `pattern`."""
    rules = create_rule_table(spark, SITE_RULES + BLOCKLIST_RULES)
    return filter_urls(read_table(spark, sf_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        when(col("rule_kind") == SITE, col("rule")).alias("rule"),
        "verdict",
        when(col("rule_kind") == PATTERN, col("rule")).alias("pattern"),
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind, match spans, and which appear live."""

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column | str) -> Column:
        fields = ("match_start", "kind_order", "kind", "end")
        spans = transform(
            secrets, lambda s: struct(*(s[name].alias(name) for name in fields))
        )
        formatted = transform(
            sort_array(spans), lambda s: concat_ws(":", s.kind, s.match_start, s.end)
        )
        return array_join(formatted, ",")

    live_secrets = F.filter("secrets", lambda s: s.live)
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            count_secrets(pattern.name)
            for pattern in SECRET_PATTERNS
            if pattern.certain
        ),
        sha2(format_spans(F.filter("secrets", lambda s: s.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        format_spans(live_secrets).alias("live_spans"),
        (size("secrets") - size(live_secrets)).cast("long").alias("n_examples"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text hash."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their spans."""
    key = spark.conf.get(SURROGATE_KEY_CONF, DEMO_SURROGATE_KEY).encode()
    pseudonymized = pseudonymize_pii(read_table(spark, sf_dir, "documents"), key)
    return pseudonymized.withColumn("n_replaced", size("spans").cast("long"))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with a third of the labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=4, threshold=0.85)


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens, with a checksum of each chunk's ids."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(BYTE_BPE_FILE)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
