"""Tests for the predefined queries and the corpus pipeline, run against the sample tables."""

import zlib

import duckdb
import pytest

import corpus_pipeline
from clickodds.llm import queries, queries_sql
from clickodds.llm.secret_scan import MASK
from clickodds.llm.tables import materialize
from tests.helpers import assert_same_rows, get_data_dir
from tests.llm.helpers import create_documents_df, make_edge_case_documents

REFERENCE_SQL_BY_QUERY = {
    queries.top_k_search: queries_sql.TOP_K_INNER_PRODUCTS_SQL,
    queries.exact_dedup: queries_sql.EXACT_DUPLICATES_SQL,
    queries.url_filter: queries_sql.URL_VERDICTS_SQL,
    queries.secret_scan: queries_sql.SECRET_SPANS_SQL,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.jaccard_join: queries_sql.JACCARD_COMPONENTS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, sample_tables).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_sentence_piece_encoding_round_trips(spark):
    rows = (
        queries.sentence_pieces(spark, get_data_dir("sf0.001"))
        .select("round_trip")
        .collect()
    )
    assert rows and all(row.round_trip for row in rows)


def test_quality_classifier_is_accurate_on_held_out_documents(spark, sample_tables):
    labels_df = queries.read_table(spark, sample_tables, "labels")
    rows = (
        queries.quality_classifier(spark, sample_tables)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


@pytest.mark.parametrize(
    ("query", "table", "finding"),
    [
        (queries.url_filter, "pages", "verdict = 'block' AND rule = 'net/fr/'"),
        (
            queries.secret_scan,
            "documents",
            "n_assign > 0 AND base_sha256 = sha2(spans, 256)",
        ),
        (queries.pii_surrogates, "documents", "n_replaced > 0"),
    ],
)
def test_query_returns_one_row_per_input_row(
    spark, sample_tables, query, table, finding
):
    num_rows, num_flagged = (
        query(spark, sample_tables)
        .selectExpr("count(*)", f"count_if({finding})")
        .first()
    )
    assert (
        num_rows == queries.read_table(spark, sample_tables, table).count()
        and 0 < num_flagged < num_rows / 2
    )


def test_each_pipeline_stage_applies_its_transformation(spark):
    data_dir = get_data_dir("sf0.001")
    sample_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    labelled_df = sample_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    good_doc = (
        labelled_df.filter("quality = 1 AND length(text) > 3000")
        .orderBy("doc_id")
        .first()
    )
    # Synthetic rows: an exact duplicate, a near duplicate with a credential and a low-quality text.
    injected_rows = [
        (5001, good_doc.text),
        (-1, f"{good_doc.text} password=made-up-for-the-test"),
        (5002, good_doc.text.upper().replace(" ", "!! ")),
    ]
    docs_df = create_documents_df(
        spark, [*sample_df.collect(), *injected_rows, *make_edge_case_documents()]
    )
    expected_dtypes = docs_df.dtypes
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == expected_dtypes
        texts_by_stage[name] = dict(docs_df.select("doc_id", "text").collect())
    assert texts_by_stage["quality_classifier"].keys() & {5001, 5002} == {5001}
    assert texts_by_stage["exact_dedup"].keys() & {-1, 5001} == {-1}
    assert texts_by_stage["jaccard_join"].keys() & {-1, good_doc.doc_id} == {-1}
    assert texts_by_stage["secret_scan"][-1].endswith(f"password={MASK}")
    packed_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .select("doc_id")
        .collect()
    )
    assert {row.doc_id for row in packed_rows} == texts_by_stage["jaccard_join"].keys()


def test_pipeline_runs_on_empty_tables(spark, sample_tables, tmp_path):
    for name in ("documents", "labels"):
        df = queries.read_table(spark, sample_tables, name)
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
