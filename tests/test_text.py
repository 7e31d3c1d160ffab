"""Tests for reading text logs. All input lines are synthetic, and many are deliberately malformed."""

import gzip

import pytest
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from clickodds.plans.ingest import ingest_text, prepare_text
from clickodds.schema import CLICK_SCHEMA, UNLABELLED_SCHEMA
from clickodds.sources.literals import create_local_df
from clickodds.sources.stored import StoredTable
from clickodds.sources.text import (
    get_invalid_lines,
    get_valid_lines,
    parse_line_table,
    read_text_files,
)
from tests.helpers import (
    to_text_lines,
    assert_same_rows,
    create_df,
    generate_messy_clicks,
    session_settings,
    write_text,
)

SCHEMA = (
    StructType()
    .add("instance_id", LongType())
    .add("context_timestamp", LongType())
    .add("level", IntegerType())
    .add("rate", DoubleType())
    .add("tag", StringType())
)
HEADER = " ".join(SCHEMA.names)

VALID_LINES = {
    "9007199254740993 1 2 0.5 a": (9007199254740993, 1, 2, 0.5, "a"),
    " \t1  2\t\t-3\r4 b \r": (1, 2, -3, 4.0, "b"),
    "007 -0 NULL NULL NULL": (7, 0, None, None, None),
    '1 2 2147483647 -1.5E+3 "x': (1, 2, 2**31 - 1, -1500.0, '"x'),
    "-9223372036854775808 2 3 1e-999 #a\u00a0b\u3000": (
        -(2**63),
        2,
        3,
        0.0,
        "#a\u00a0b\u3000",
    ),
    "1 2 3 4 " + "long;" * 20_000: (1, 2, 3, 4.0, "long;" * 20_000),
}
INVALID_LINES = {
    "1 2 3 4": "field_count",
    "1 2 3 4 a 1 2 3 4 b": "field_count",
    "1\u30002 3 4 a": "field_count",
    "\u00a0": "field_count",
    HEADER: "bad_value",
    "1 2 7.5 4 a": "bad_value",
    "1 2 +7 4 a": "bad_value",
    "1 2 2147483648 4 a": "bad_value",
    "9223372036854775808 2 3 4 a": "bad_value",
    "1 2 \uff11\uff12 4 a": "bad_value",
    "1 2 3\u2028 4 a": "bad_value",
    "1 2 null 4 a": "bad_value",
    "1 2 3 0,97 a": "bad_value",
    "1 2 3 .5 a": "bad_value",
    "1 2 3 5. a": "bad_value",
    "1 2 3 1d a": "bad_value",
    "1 2 3 NaN a": "bad_value",
    "1 2 3 -1e999 a": "bad_value",
    "1 2 3 4\u0085 a": "bad_value",
    "NULL 2 x 4 a": "bad_value",
    "NULL 2 3 4 a": "missing_key",
    "1 NULL 3 4 a\r": "missing_key",
}


@pytest.fixture(params=["files", "table"])
def parse(request, spark, tmp_path):
    """Return a function that parses {file name: lines}, from disk or from a DataFrame of lines."""

    def parse_from_files(files):
        for name, lines in files.items():
            write_text(tmp_path / "train" / name, lines)
        return read_text_files(spark, str(tmp_path), SCHEMA)

    def parse_from_table(files):
        rows = [
            ("train", name, line_no, text)
            for name, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
        ]
        lines_schema = (
            "file_kind string, file_name string, line_no long, line_text string"
        )
        return parse_line_table(create_local_df(spark, rows, lines_schema), SCHEMA)

    return parse_from_files if request.param == "files" else parse_from_table


def test_lines_are_classified_as_valid_blank_or_invalid_with_reason(parse):
    lines = [HEADER, *VALID_LINES, "", " \t\r", *INVALID_LINES]
    parsed_df = parse({"log.txt": lines})

    assert_same_rows(
        get_valid_lines(parsed_df).select(*SCHEMA.names), VALID_LINES.values()
    )
    assert_same_rows(
        get_invalid_lines(parsed_df).select("line_no", "line_text", "reason"),
        [
            (lines.index(text, 1) + 1, text, reason)
            for text, reason in INVALID_LINES.items()
        ],
    )
    assert parsed_df.count() == len(lines) - 1


def test_each_file_is_parsed_with_its_own_header(parse):
    parsed_df = parse(
        {
            "reordered 1+1%.txt": ["tag context_timestamp\tinstance_id \r", "a 2 1\r"],
            "unknown.txt": ["instance_id Level other context_timestamp", "3 x 0,5 4"],
            "keyless.txt": ["level", "5"],
            "blank-header.txt": ["", "1 2"],
            "only-header.txt": [HEADER],
        }
    )
    assert_same_rows(
        get_valid_lines(parsed_df).drop("file_kind"),
        [
            ("reordered 1+1%.txt", 2, 1, 2, None, None, "a"),
            ("unknown.txt", 2, 3, 4, None, None, None),
        ],
    )
    assert_same_rows(
        get_invalid_lines(parsed_df).select("file_name", "reason"),
        [("keyless.txt", "missing_key"), ("blank-header.txt", "field_count")],
    )


def test_line_numbers_are_correct_across_splits_parts_and_compressed_files(
    spark, tmp_path
):
    lines = [HEADER] + [
        f"{n} 0 0 0 {'x' * (n % 90 + 1)}" if n % 7 else "" for n in range(2, 400)
    ]
    write_text(tmp_path / "train/whole.txt", lines)
    for part in range(4):
        write_text(
            tmp_path / f"kind=train/name=in%3Aparts/{part}.txt",
            lines[part * 100 :][:100],
        )
    (tmp_path / "train/packed.txt.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    (tmp_path / "train/empty.txt").touch()

    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": 1500,
        "spark.sql.files.openCostInBytes": 1,
    }
    with session_settings(spark, small_split_settings):
        parsed_df = read_text_files(spark, str(tmp_path), SCHEMA)

    assert parsed_df.rdd.getNumPartitions() > 20
    assert_same_rows(
        get_valid_lines(parsed_df).select(
            "file_kind", "file_name", "line_no", "instance_id"
        ),
        [
            ("train", name, n, n)
            for name in ("whole.txt", "in:parts", "packed.txt.gz")
            for n in range(2, 400)
            if n % 7
        ],
    )


def test_schema_is_inferred_when_not_provided(spark, tmp_path):
    write_text(
        tmp_path / "train/a.txt",
        ["id rate tag", "1 2 3", "id rate tag", "x", "2 0.5 b"],
    )
    write_text(tmp_path / "train/b.txt", ["id huge", f"NULL {10**19}"])
    valid_df = get_valid_lines(
        read_text_files(spark, str(tmp_path), schema=None, required=())
    )

    typed_df = valid_df.drop("file_kind", "file_name", "line_no")
    assert typed_df.schema.toDDL() == "id BIGINT,huge STRING,rate DOUBLE,tag STRING"
    assert_same_rows(
        typed_df,
        [(1, None, 2.0, "3"), (2, None, 0.5, "b"), (None, str(10**19), None, None)],
    )


def test_single_decimal_value_does_not_widen_id_column_to_double(spark, tmp_path):
    write_text(
        tmp_path / "train/a.txt",
        ["id", "123456789012345677", "123456789012345678", "7.5"],
    )
    parsed_df = read_text_files(spark, str(tmp_path), schema=None, required=())
    assert_same_rows(
        parsed_df.select("status", "id"),
        [
            ("good", 123456789012345677),
            ("good", 123456789012345678),
            ("bad_value", None),
        ],
    )


def test_reads_explicit_file_paths_from_any_directory(spark, tmp_path):
    names = ["a b+[1]%.txt", "x/same.txt", "y/z/same.txt", "parts/0"]
    for instance_id, name in enumerate([*names, "not named.txt"]):
        write_text(tmp_path / name, [HEADER, f"{instance_id} 2 3 4 a"])
    write_text(tmp_path / "parts/1", ["9 2 3 4 a"])
    paths = [f"{tmp_path}/{name}" for name in names]
    parsed_df = read_text_files(
        spark, {"train": paths[:3], "b": [f"{tmp_path}/parts"]}, SCHEMA
    )
    assert_same_rows(
        parsed_df.select("file_kind", "file_name", "line_no", "instance_id"),
        [
            ("train", names[0], 2, 0),
            ("train", paths[1], 2, 1),
            ("train", paths[2], 2, 2),
            ("b", "parts", 2, 3),
            ("b", "parts", 3, 9),
        ],
    )
    assert read_text_files(spark, {"train": []}, SCHEMA).isEmpty()
    with pytest.raises(ValueError, match="named twice"):
        read_text_files(spark, {"train": paths[:1], "b": paths[:1]})
    with pytest.raises(FileNotFoundError):
        read_text_files(spark, {"train": [f"{tmp_path}/absent.txt"]})


@pytest.mark.parametrize("name", ["_b.txt", ".b.txt"])
def test_rejects_hidden_files_that_spark_would_skip(spark, tmp_path, name):
    write_text(tmp_path / "train/a.txt", [HEADER])
    write_text(tmp_path / "train" / name, [HEADER, "1 2 3 4 a"])
    for source in (str(tmp_path), {"train": [f"{tmp_path}/train/{name}"]}):
        with pytest.raises(ValueError, match=f"rename .*{name}"):
            read_text_files(spark, source, SCHEMA)


def test_reads_files_without_numeric_columns(spark, tmp_path):
    write_text(tmp_path / "train/a.txt", ["tag", "a"])
    valid_df = get_valid_lines(
        read_text_files(spark, str(tmp_path), schema=None, required=())
    )
    assert_same_rows(valid_df, [("train", "a.txt", 2, "a")])


def test_rejects_file_outside_file_kind_directory(spark, tmp_path):
    write_text(tmp_path / "stray.txt", [HEADER, "1 2 3 4 a"])
    with pytest.raises(Exception, match="not laid out"):
        read_text_files(spark, str(tmp_path), SCHEMA)


@pytest.fixture
def delivery(tmp_path):
    train_rows = generate_messy_clicks(50, seed=1)
    test_rows = generate_messy_clicks(20, seed=2)
    write_text(
        tmp_path / "in/train/a.txt",
        [*to_text_lines(train_rows, CLICK_SCHEMA.names), "cut short"],
    )
    write_text(
        tmp_path / "in/test_b/b.txt",
        to_text_lines(test_rows, UNLABELLED_SCHEMA.names[::-1]),
    )
    return str(tmp_path / "in"), train_rows + [
        {**row, "is_trade": None} for row in test_rows
    ]


def test_ingest_round_trips_clicks_and_quarantines_malformed_lines(
    spark, tmp_path, delivery
):
    source_dir, expected_clicks = delivery
    ingested_df = ingest_text(spark, source_dir, f"{tmp_path}/out")

    assert_same_rows(ingested_df.drop("file_kind"), create_df(spark, expected_clicks))
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/out/quarantine").read(),
        [("train", "a.txt", 52, "field_count", "cut short")],
    )
