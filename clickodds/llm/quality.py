"""Document quality classifier that uses attention pooling over all passages of a document.

Spark extracts passage features from a bounded sample of labelled documents, the small network in
`attention` is trained on them, and Spark then scores the full corpus in one pass without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, octet_length, xxhash64

from clickodds.llm import attention, blocks, corpus
from clickodds.llm.attention import AttentionModel
from clickodds.llm.blocks import Batches, map_batches
from clickodds.llm.passages import FEATURE_COUNT, Bags, extract_passage_features
from clickodds.sources.literals import create_local_df

MAX_TRAINING_DOCUMENTS = 8000
MAX_TRAINING_BYTES = 24 << 20
MIN_SCORE = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> AttentionModel:
    """Train on the texts in `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Whole documents are sampled in id hash order, up to `max_documents` and `max_bytes` of text.
    Other label values, conflicting labels and null ids are ignored. Rows are deduplicated by id,
    keeping the lexicographically greatest text. With no labels, the model always scores 0.5.
    """
    texts = docs.select(corpus.doc_id(), corpus.text())
    label_by_id = _sample_training_labels(texts, labels, max_documents, max_bytes)
    sampled_ids = create_local_df(
        docs.sparkSession, [(doc_id,) for doc_id in label_by_id], "doc_id long"
    )
    feature_table = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .transform(map_batches, _extract_features, "doc_id long, features binary")
        .toArrow()
        .sort_by("doc_id")
    )
    data, byte_offsets = blocks.get_text_buffers(
        feature_table["features"].combine_chunks()
    )
    features = data.view(np.float16).reshape(-1, FEATURE_COUNT)
    bags = Bags(features, byte_offsets // (FEATURE_COUNT * features.itemsize))
    return attention.fit(
        bags, np.array([label_by_id[i] for i in feature_table["doc_id"].to_pylist()])
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1], and per-passage `attention` weights.

    The score depends only on the text, which is never truncated; null text is treated as empty.
    Duplicate rows and rows with a null id are each scored, and an empty corpus returns no rows.
    """
    blocks.limit_arrow_batch_size(docs.sparkSession)
    scored = docs.select(corpus.doc_id(), _predict_quality(model).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: AttentionModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving all columns."""
    blocks.limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(_predict_quality(model)["score"] >= min_score)


def _sample_training_labels(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> dict[int, float]:
    valid_labels = (
        labels.select(corpus.doc_id(), "quality")
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")))
    sample = (
        valid_labels.join(sizes, "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    label_by_id = {}
    for doc_id, label, size in sample.collect():
        if size <= max_bytes:
            label_by_id[doc_id] = label
            max_bytes -= size
    return label_by_id


def _extract_features(batches: Batches) -> Batches:
    for block in blocks.iter_text_blocks(batches):
        bags = extract_passage_features(block["text"])
        rows = np.ascontiguousarray(bags.features, np.float16)
        features = blocks.to_string_array(
            rows.ravel(), bags.offsets * rows[0].nbytes, pa.binary()
        )
        yield pa.record_batch({"doc_id": block["doc_id"], "features": features})


def _predict_quality(model: AttentionModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = []
        for block in blocks.iter_text_blocks([pa.record_batch({"text": texts})]):
            bags = extract_passage_features(block["text"])
            result = model.forward(bags)
            columns = [
                result.score,
                blocks.to_list_array(result.attention, bags.offsets),
            ]
            predictions.append(
                pa.StructArray.from_arrays(columns, ["score", "attention"])
            )
        return pa.concat_arrays(predictions)

    @arrow_udf("struct<score: double, attention: array<double>>")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with blocks.returning_memory():
            yield from map(predict_batch, batches)

    return predict_udf(corpus.text())
