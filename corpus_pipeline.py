"""Turn raw documents into training sequences: filter, deduplicate, mask secrets and pack.

Each stage consumes the previous stage's output. `sf_dir` contains `documents.parquet` and
`labels.parquet`. Usage: ``python corpus_pipeline.py <sf_dir> <output>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickodds.llm.exact_dedup import drop_exact_duplicates
from clickodds.llm.jaccard_join import drop_near_duplicates
from clickodds.llm.packing import pack_documents
from clickodds.llm.quality import drop_low_quality, fit_quality_model
from clickodds.llm.queries import BYTE_BPE_FILE, read_table, get_tokenizer_path
from clickodds.llm.secret_scan import mask_live_secrets
from clickodds.llm.tables import materialize
from clickodds.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop the documents it rejects."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that appear to be live. No documents are dropped."""
    return mask_live_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into sequences of power-of-two lengths up to 2048."""
    return pack_documents(docs, get_tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "sf_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, one subfolder per length"
    )
    args = parser.parse_args()
    sequences_df = run(build_session("corpus pipeline"), args.sf_dir)
    sequences_df.write.partitionBy("length").parquet(args.output)


if __name__ == "__main__":
    main()
