"""Helpers for building small click logs and comparing results. All click data is synthetic."""

import itertools
import math
import os
import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickodds.schema import CLICK_SCHEMA, DELIVERY_SCHEMA, UNLABELLED_SCHEMA
from clickodds.sources.files import Folder
from clickodds.sources.stored import StoredOutput
from clickodds.sources.text import LINE_SCHEMA

# Local midnight at the start of 31 January 2024, which is day 0.
DAY_ZERO_TIMESTAMP = 1706630400
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

TABLES = ("ad_train", "ad_test_a", "ad_test_b", "ad_late_rows", "ad_text_lines")


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_click(instance_id: int, day: int = 7, second: int = 0, **values) -> dict:
    """Build a raw click record, using defaults for any columns not specified."""
    return {
        **dict.fromkeys(CLICK_SCHEMA.names, 1),
        "instance_id": instance_id,
        "context_id": instance_id,
        "context_timestamp": DAY_ZERO_TIMESTAMP + day * SECONDS_PER_DAY + second,
        "item_category_list": "1;2",
        "item_property_list": "3;4",
        "predict_category_property": "1:3,4;2:-1",
        "user_age_level": 1003,
        "user_occupation_id": 2002,
        "user_star_level": 3006,
        "context_page_id": 4001,
        "shop_star_level": 5012,
        "is_trade": 0,
        **values,
    }


def generate_messy_clicks(count: int, seed: int) -> list[dict]:
    """Generate multi-month clicks with a skewed user, null keys, sentinels, ties and duplicates."""
    rng = random.Random(seed)
    clicks = []
    for _ in range(count):
        if clicks and rng.random() < 0.1:
            clicks.append(dict(rng.choice(clicks[:5])))
            continue
        clicks.append(
            make_click(
                2**57 + rng.randrange(count // 2 + 1),
                day=rng.choice(
                    [-24, -1, 0, 1, 3, 4, 5, 5, 6, 6, 7, 7, 7, 7, 7, 8, 35, 36]
                ),
                second=rng.choice(
                    [
                        0,
                        1,
                        10 * SECONDS_PER_HOUR - 1,
                        10 * SECONDS_PER_HOUR,
                        SECONDS_PER_DAY - 1,
                        rng.randrange(SECONDS_PER_DAY),
                    ]
                ),
                user_id=rng.choice([9, 9, 9, 10, -1, None, 2**60 + rng.randrange(12)]),
                item_id=rng.choice([None, -1, *range(5)]),
                shop_id=rng.choice([None, 100, 101, 2**60 + 1]),
                item_brand_id=rng.choice([None, -1, -1, -7, 9, 10]),
                item_city_id=rng.choice([None, -1, seed, 50]),
                context_id=rng.choice([None, rng.randrange(count)]),
                item_price_level=rng.choice([None, -1, 3, 8]),
                shop_score_service=rng.choice([None, -1.0, 0.25, 0.97]),
                user_age_level=rng.choice([None, -1, -5, 7, 42, 305, 1005, 12345]),
                shop_star_level=rng.choice([4999, 5000, 5020]),
                item_property_list=rng.choice([None, "a", "A"]),
                is_trade=rng.choice([None, 0, 0, 1]),
            )
        )
    return clicks


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema=CLICK_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path, rows: Iterable[Mapping], schema: StructType = CLICK_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def write_text(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def read_score_lines(spark: SparkSession, path: Path | str) -> list[str]:
    """Read score lines in order, validating and dropping the header of each part file."""
    [output_dir] = StoredOutput(spark, str(path)).folders()
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir).glob("part-*"))
    ]
    assert parts and all(part[0] == "instance_id predicted_score" for part in parts)
    return [line for part in parts for line in part[1:]]


def count_rows_on_disk(path: Path | str) -> int:
    """Count the rows in all Parquet part files under `path`, including stale ones."""
    return sum(
        pq.read_metadata(part).num_rows for part in Path(path).rglob("part-*.parquet")
    )


def crash_before_commit(
    path_suffix: str, after: int = 0
) -> AbstractContextManager[None]:
    """Inject and expect a crash between writing an output's data files and its manifest.

    The first `after` commits of that output succeed.
    """
    return _crash_at_commit(path_suffix, after, finish_it=False)


def crash_after_commit(path_suffix: str) -> AbstractContextManager[None]:
    """Inject and expect a crash immediately after an output is committed."""
    return _crash_at_commit(path_suffix, after=0, finish_it=True)


@contextmanager
def _crash_at_commit(path_suffix: str, after: int, finish_it: bool) -> Iterator[None]:
    original_create_json = Folder.create_json
    attempts = itertools.count()

    def create_json_or_crash(folder: Folder, name: str, content: object) -> None:
        should_crash = folder.path.endswith(path_suffix) and next(attempts) >= after
        if finish_it or not should_crash:
            original_create_json(folder, name, content)
        if should_crash:
            raise OSError("stopped for the test")

    with (
        patch.object(Folder, "create_json", create_json_or_crash),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield


def add_delivery_metadata(clicks: Iterable[dict]) -> list[dict]:
    return [
        {**row, "delivery_id": 3 * n, "delivered_at": n // 4}
        for n, row in enumerate(clicks)
    ]


def to_text_lines(clicks: Iterable[dict], columns: list[str]) -> list[str]:
    """Format clicks as space-delimited lines, preceded by a header."""
    records = [
        ["NULL" if row[c] is None else str(row[c]) for c in columns] for row in clicks
    ]
    return [" ".join(fields) for fields in [columns, *records]]


def write_tables(
    data_dir: Path, train=(), test_a=(), test_b=(), late_rows=(), files=None
) -> str:
    """Write the five input tables. `files` maps ``(kind, name)`` to a file's lines."""
    write_parquet(data_dir / "ad_train.parquet", train)
    write_parquet(data_dir / "ad_test_a.parquet", test_a, UNLABELLED_SCHEMA)
    write_parquet(data_dir / "ad_test_b.parquet", test_b, UNLABELLED_SCHEMA)
    write_parquet(data_dir / "ad_late_rows.parquet", late_rows, DELIVERY_SCHEMA)
    line_rows = [
        {"file_name": name, "file_kind": kind, "line_no": line_no, "line_text": line}
        for (kind, name), lines in (files or {}).items()
        for line_no, line in enumerate(lines, start=1)
    ]
    write_parquet(data_dir / "ad_text_lines.parquet", line_rows, LINE_SCHEMA)
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 7) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if not all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def reference_log_loss(labels_and_scores: Iterable[tuple[int, float]]) -> float:
    losses = [
        -math.log(score if label else 1 - score) for label, score in labels_and_scores
    ]
    return sum(losses) / len(losses)


def reference_auc(labels_and_scores: list[tuple[int, float]]) -> float:
    positives = [score for label, score in labels_and_scores if label]
    negatives = [score for label, score in labels_and_scores if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
