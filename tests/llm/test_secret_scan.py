"""Tests for secret scanning and masking. All credentials are fake."""

import hashlib
import random
import re

import duckdb

from clickodds.llm.queries import secret_scan
from clickodds.llm.queries_sql import SECRET_SPANS_SQL
from clickodds.llm.secret_scan import mask_live_secrets, scan_secrets
from tests.helpers import assert_same_rows
from tests.llm.helpers import create_documents_df, make_edge_case_documents

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]

FRAGMENTS = (
    "token= Api_Key': \"passwd:short AKIA ABCDEFG 01234567 abcdef ſecret= 😀é".split()
)
FRAGMENTS += [" ", "\n"]
TUTORIAL_KEY = "AKIA" + "TUTORIAL" * 2
FAKE_SECRET = "made_Up4Tests_made_Up4Tests"


def reference_secret_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_spans_match_python_reference_on_fuzzed_texts(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(200)]
    rows += [
        *make_edge_case_documents(),
        rows[0],
        (None, rows[1][1]),
        (2, f"😀 {TUTORIAL_KEY} " * 3000),
    ]
    actual = [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.secrets if s.certain])
        for row in scan_secrets(create_documents_df(spark, rows)).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]
    )


def reference_secret_report(text: str | None) -> tuple:
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in matches)
    counts = (sum(span[2] == kind for span in matches) for kind, *_ in REFERENCE_RULES)
    return (*counts, hashlib.sha256(spans.encode()).hexdigest())


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    rng = random.Random(1)
    texts = [f"😀 Token = '{'ab12' * 4}'", f"{'0' * 15}api_key={'Z' * 12}", None, ""]
    texts += ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)]
    table_path = f"{tmp_path}/documents.parquet"
    create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", "text", "source"
    ).write.parquet(table_path)
    report = sorted(secret_scan(spark, str(tmp_path)).collect())
    assert report[0].spans == "assign:2:27,hex:11:27"
    assert [row[1:5] for row in report] == [
        reference_secret_report(text) for text in texts
    ]
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{table_path}/*.parquet'")
        assert_same_rows(report, connection.sql(SECRET_SPANS_SQL).fetchall())


def test_example_secrets_are_classified_by_owner_count_not_repository_count(spark):
    rows = [
        (n, f"{TUTORIAL_KEY} x{FAKE_SECRET}", f"owner{n % 3}/repo{n % 6}")
        for n in range(300)
    ]
    rows += [
        (300 + n, f"{FAKE_SECRET} secret={FAKE_SECRET}", f"leaky/repo{n}")
        for n in range(5)
    ]
    rows += [(400, "f" * 16, None)]
    secrets_by_doc = {
        row.doc_id: [(s.kind, s.repositories, s.owners, s.live) for s in row.secrets]
        for row in scan_secrets(create_documents_df(spark, rows)).collect()
    }
    assert secrets_by_doc[0] == secrets_by_doc[299] == [("access", 6, 3, False)]
    assert secrets_by_doc[300] == [("opaque", 5, 1, True), ("assign", 5, 1, True)]
    assert secrets_by_doc[400] == [("hex", 1, 1, True)]


def test_masks_only_live_secrets(spark):
    leaked = f"é token = '{'ab12' * 5}' and {'cd34' * 4}"
    masked = "é token = '<SECRET>' and <SECRET>"
    clean_rows = [
        *make_edge_case_documents(),
        *((n, TUTORIAL_KEY, f"owner{n}") for n in range(3)),
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, (7, leaked), (7, leaked), (None, leaked)]
    )
    result_df = mask_live_secrets(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df,
        create_documents_df(
            spark, [*clean_rows, (7, masked), (7, masked), (None, masked)]
        ),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert scan_secrets(create_documents_df(spark, [])).isEmpty()
