from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from clickodds.schema import SchemaError
from clickodds.sources.literals import create_local_df
from clickodds.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    get_checkpoint_dir,
)
from clickodds.sources.stored import StoredTable, read_table
from tests.helpers import assert_same_rows

MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "date date, n long")


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = StoredTable(spark, str(tmp_path), ["date"])
    stored_table.replace(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)), {"step": 1})
    return stored_table


def reopen_table(table):
    return StoredTable(table.spark, table.path)


def test_schema_rows_and_metadata_persist_after_reopen(table):
    assert reopen_table(table).read().dtypes == [("date", "date"), ("n", "bigint")]
    assert_same_rows(reopen_table(table).read(), [(MONDAY, 1), (TUESDAY, 2), (None, 3)])
    assert reopen_table(table).marks == {"step": 1}


def test_replace_does_not_affect_existing_readers(table, rows):
    original_df = table.read()
    assert_same_rows(table.replace(rows((MONDAY, 9))), [(MONDAY, 9)])
    assert original_df.count() == 3
    assert len(table.superseded()) == 1


def test_replace_partitions_overwrites_or_drops_only_specified_partitions(table, rows):
    table.replace_partitions(rows((MONDAY, 7)), [[MONDAY], [None]])
    assert_same_rows(reopen_table(table).read(), [(MONDAY, 7), (TUESDAY, 2)])
    assert not table.has_partition([None])
    assert sorted(Path(folder).name for folder in table.superseded()) == [
        "date=2024-02-05",
        "date=__HIVE_DEFAULT_PARTITION__",
    ]


def test_replace_partitions_defaults_to_dynamic_overwrite(table, rows):
    table.append(rows((TUESDAY, 4)))
    assert_same_rows(table.read([[TUESDAY]]), [(TUESDAY, 2), (TUESDAY, 4)])
    table.replace_partitions(rows((TUESDAY, 5)))
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 5), (None, 3)])


def test_failed_write_leaves_table_unchanged(spark, table):
    value = when(col("id") == 7, raise_error("lost")).otherwise(col("id"))
    failing_df = spark.range(8, numPartitions=8).select(
        lit(MONDAY).alias("date"), value.alias("n")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, {"step": 2})
    assert reopen_table(table).read().count() == 3
    assert reopen_table(table).marks == {"step": 1}


def test_concurrent_writer_is_rejected(table, rows):
    concurrent_writer = reopen_table(table)
    table.append(rows((MONDAY, 4)))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(rows((MONDAY, 5)))
    assert reopen_table(table).read().count() == 4


def test_append_allows_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows((MONDAY, 4)).withColumn("note", lit("new")))
    assert_same_rows(table.read([[MONDAY]]), [(MONDAY, 1, None), (MONDAY, 4, "new")])
    with pytest.raises(SchemaError, match="n is string"):
        table.append(rows((MONDAY, 5)).withColumn("n", lit("five")))


def test_compaction_preserves_rows_and_metadata(table, rows):
    table.append(rows((MONDAY, 4)))
    original_df = table.read()
    assert_same_rows(table.compact(), original_df)
    assert (len(table.folders()), table.marks) == (3, {"step": 1})


def test_upserts_move_and_delete_rows_and_trigger_compaction(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr("clickodds.sources.stored.MAX_CHANGE_FOLDERS", 2)
    date_by_key = dict.fromkeys(range(12), MONDAY)
    table.replace(rows(*((day, n) for n, day in date_by_key.items())))
    folder_counts = []
    for day, keys in [
        (TUESDAY, [1, 20]),
        (None, [1, 2]),
        (TUESDAY, [2]),
        (TUESDAY, [3, 4, 5]),
    ]:
        table.upsert(rows(*((day, n) for n in keys)), ["n"], removes=isnull("date"))
        date_by_key |= dict.fromkeys(keys, day)
        expected = [(day, n) for n, day in date_by_key.items() if day]
        assert_same_rows(reopen_table(table).read(), expected)
        assert_same_rows(
            table.read([[TUESDAY]]), [row for row in expected if row[0] == TUESDAY]
        )
        assert not set(table.folders()) & set(table.superseded())
        folder_counts.append(len(table.folders()))
    assert folder_counts == [2, 3, 2, 2] and all(
        "date=" in folder for folder in table.folders()
    )


def test_uncommitted_table_is_not_read_as_plain_parquet(spark, tmp_path, rows):
    rows((MONDAY, 1)).write.parquet(f"{tmp_path}/data/write=v1-unfinished")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or get_checkpoint_dir(
        spark
    )
    assert new_scratch_path(spark, "anything").startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_spark)
