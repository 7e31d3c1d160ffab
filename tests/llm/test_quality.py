import numpy as np
import pyarrow as pa
import pytest

from clickodds.llm import attention
from clickodds.llm.attention import AttentionModel
from clickodds.llm.passages import PASSAGE_WORDS, extract_passage_features
from clickodds.llm.quality import drop_low_quality, fit_quality_model, score_quality
from clickodds.sources.literals import create_local_df
from tests.llm.helpers import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

NUM_PASSAGES = 6


def get_corrupted_passage_index(doc_id: int) -> int | None:
    return doc_id // 2 % NUM_PASSAGES if doc_id % 2 else None


def text_of(doc_id: int) -> str:
    """Generate a synthetic document, with one corrupted passage if `doc_id` is odd."""
    passages = [
        generate_text(PASSAGE_WORDS, seed=doc_id * NUM_PASSAGES + n)
        for n in range(NUM_PASSAGES)
    ]
    if (index := get_corrupted_passage_index(doc_id)) is not None:
        passages[index] = passages[index].upper().replace(" ", "$$$ ")
    return "\n".join(passages)


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark, [*((n, text_of(n)) for n in range(200)), *make_edge_case_documents()]
    )
    edge_case_labels = [
        (901, 0),
        (902, None),
        (None, 1),
        (905, 1),
        (905, 1),
        (906, 0),
        (906, 1),
        (999, 1),
    ]
    return fit_quality_model(
        docs_df,
        create_labels_df(
            spark, [(n, 1 - n % 2) for n in range(200)] + edge_case_labels
        ),
    )


def test_attention_identifies_corrupted_passage_in_unseen_documents(spark, model):
    docs_df = create_documents_df(spark, [(n, text_of(n)) for n in range(1000, 1100)])
    for row in score_quality(docs_df, model).collect():
        assert (row.score < 0.5) == (
            get_corrupted_passage_index(row.doc_id) is not None
        )
        assert row.score >= 0.5 or np.argmax(
            row.attention
        ) == get_corrupted_passage_index(row.doc_id)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(1000, 1100, 2)
    )


def test_scores_every_edge_case_row(spark, model):
    rows = score_quality(
        create_documents_df(spark, make_edge_case_documents()), model
    ).collect()
    score_by_id = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(make_edge_case_documents()) and score_by_id[
        901
    ] == pytest.approx(score_by_id[902])
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in rows
    )
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labelled", "bound", "score"),
    [
        (0, {}, 0.5),
        (8, {}, 0.9),
        (8, {"max_documents": 2}, 0.75),
        (8, {"max_bytes": 4}, 2 / 3),
    ],
)
def test_single_class_model_predicts_smoothed_prior_of_capped_sample(
    spark, labelled, bound, score
):
    docs_df = create_documents_df(spark, [(n, "text") for n in range(8)])
    fitted_model = fit_quality_model(
        docs_df, create_labels_df(spark, [(n, 1) for n in range(labelled)]), **bound
    )
    assert score_quality(docs_df, fitted_model).first().score == pytest.approx(score)


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b a", "a b a", "", generate_text(200, seed=0, vocabulary=5)]
    unbatched_features = np.vstack(
        [extract_passage_features(pa.array([text])).features for text in texts]
    )
    assert (
        extract_passage_features(pa.array(texts)).features == unbatched_features
    ).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = extract_passage_features(pa.array(map(text_of, range(4))))
    labels = np.array([1, 0, 1, 0])
    shapes = [weights.shape for weights in attention.fit(bags, labels, steps=0)]
    base_model = AttentionModel(*(rng.normal(0, 0.4, shape) for shape in shapes))

    def compute_loss(name: str, delta: np.ndarray) -> float:
        score = (
            base_model._replace(**{name: getattr(base_model, name) + delta})
            .forward(bags)
            .score
        )
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, grad in base_model.gradient(bags, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, grad.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (grad * delta).sum(), 1e-4
        )
