"""Versioned job outputs with atomic commits.

Plain Parquet overwrites delete the old files before the new ones are in place, so a job that fails
midway loses rows. Here Spark always writes to a new folder, and a small manifest, written last,
lists the folders that make up the output::

    <path>/data/write=v2-3f9c.../day=7/part-....parquet
    <path>/manifests/00000002.json

A manifest also stores commit metadata (`marks`), such as the last micro-batch applied. It is
committed atomically with the data, so a job can skip work that it has already done. Nothing is ever
deleted; `superseded` lists what a retention policy may remove. Each output supports one writer at
a time.

Upserts are merge-on-read: each writes only its own rows to a delta folder (listed under ``changes``
in the manifest), which reads apply with an anti-join.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, nvl
from pyspark.sql.types import StructType

from clickodds.operators.joins import semi_join_keys, anti_join_keys
from clickodds.schema import validate_schema
from clickodds.sources.files import Folder
from clickodds.sources.literals import create_local_df

CommitMetadata = Mapping[str, Any]

# One value per partition column: an integer, a date, either of them as a string, or None.
PartitionValues = Sequence[Any]

# Metadata key whose value names a sibling output and the key under which that output records
# the version it reads.
PINNED_BY = "pinned_by"

# Deltas are compacted into the table once they exceed this fraction of its rows, and merged into
# one folder once they span this many. Both costs are amortized over the preceding upserts.
MAX_CHANGED_SHARE = 0.5
MAX_CHANGE_FOLDERS = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION = "_version"
_TOMBSTONE = "_removes"


class StoredOutput:
    """A versioned output of any format, as of `version` (default: latest) plus its own commits."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._latest = _find_latest_version(self._root)
        self.version = self._latest if version is None else version
        self._manifest = {"folders": [], "marks": {}}
        if self.version:
            self._manifest = self._root.read_json(_manifest_name(self.version))

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self.version > 0

    @property
    def marks(self) -> CommitMetadata:
        return self._manifest["marks"]

    def folders(self) -> list[str]:
        """Return the paths of the current version's data folders."""
        self._require_content()
        return [f"{self.path}/data/{name}" for name in self._live_names()]

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` on a new folder, commit it as the entire output, and return its path."""
        folder_name = self._new_folder_name()
        write_fn(f"{self.path}/data/{folder_name}")
        self._commit(folders=[folder_name], marks={})
        return self.folders()[0]

    def mark(self, metadata: CommitMetadata) -> None:
        """Add or update commit metadata without changing the data."""
        self._commit(**{**self._manifest, "marks": {**self.marks, **metadata}})

    def superseded(self) -> list[str]:
        """List folders in neither the current nor a pinned version, including in-flight writes."""
        referenced = set(self._live_names())
        if PINNED_BY in self.marks:
            consumer, version_key = self._pinned_by()
            pinned = StoredOutput(
                self.spark, self.path, consumer.marks.get(version_key, 0)
            )
            referenced.update(pinned._live_names())
        ancestors = {
            str(parent) for name in referenced for parent in PurePosixPath(name).parents
        }
        unreferenced = []
        pending = self._root.names("data")
        while pending:
            name = pending.pop()
            if name in ancestors:
                pending += self._partition_folders(name)
            elif name not in referenced:
                unreferenced.append(f"{self.path}/data/{name}")
        return sorted(unreferenced)

    def _live_names(self) -> list[str]:
        return self._manifest["folders"] + self._manifest.get("changes", {}).get(
            "folders", []
        )

    def _pinned_by(self) -> tuple["StoredOutput", str]:
        sibling_name, version_key = self.marks[PINNED_BY]
        return StoredOutput(self.spark, f"{self.path}/../{sibling_name}"), version_key

    def _partition_folders(self, parent: str) -> list[str]:
        return [
            f"{parent}/{name}"
            for name in self._root.names(f"data/{parent}")
            if "=" in name
        ]

    def _require_content(self) -> None:
        if not self.exists:
            raise FileNotFoundError(f"no finished output at {self.path}")

    def _new_folder_name(self) -> str:
        return f"write=v{self._latest + 1}-{uuid.uuid4().hex}"

    def _commit(self, **manifest: Any) -> None:
        self._root.create_json(_manifest_name(self._latest + 1), manifest)
        self._manifest = manifest
        self.version = self._latest = self._latest + 1


class StoredTable(StoredOutput):
    """A versioned Parquet table that supports overwrite, append, partition overwrite and upsert."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] | None = None,
        version: int | None = None,
    ):
        super().__init__(spark, path, version)
        stored_columns = self._manifest.get("partition_by", [])
        self.partition_by = (
            stored_columns if partition_by is None else list(partition_by)
        )
        if self.exists and self.partition_by != stored_columns:
            raise ValueError(
                f"{self.path} is partitioned by {stored_columns}, not {self.partition_by}"
            )

    @property
    def schema(self) -> StructType:
        self._require_content()
        return StructType.fromJson(self._manifest["schema"])

    def read(self, partitions: Sequence[PartitionValues] | None = None) -> DataFrame:
        """Read a snapshot of `partitions` (default: all). Later writes do not affect the result."""
        base_df = self._read_folders(partitions)
        if not (deltas := self._manifest.get("changes")):
            return base_df
        delta_df = self._read_changes(deltas["folders"])
        latest_df = _get_latest_records(delta_df, deltas["key"], deltas["rows"]).filter(
            ~col(_TOMBSTONE)
        )
        if partitions is not None:
            latest_df = latest_df.filter(
                self._partition_of_row().isin(self._paths_of(partitions))
            )
        unchanged_df = anti_join_keys(
            base_df, delta_df.select(deltas["key"]), deltas["rows"]
        )
        return unchanged_df.union(latest_df.select(base_df.columns))

    def partitions_of(self, df: DataFrame) -> list[PartitionValues]:
        """Collect the distinct partition values in `df`."""
        partitions_df = df.select(*self.partition_by).distinct()
        return partitions_df.select(
            *(col(c).cast("string") for c in self.partition_by)
        ).collect()

    def has_partition(self, partition: PartitionValues) -> bool:
        return bool(self._folders_of([partition]))

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before its first write."""
        if not self.exists:
            self._commit_table([], schema, {})

    def replace(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, discarding earlier metadata, and return the stored rows."""
        self._commit_table(self._write(df), df.schema, metadata or {})
        return self.read()

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append `df`. The cost does not depend on the number of existing rows."""
        self.replace_partitions(df, [], metadata)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValues] | None = None,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Atomically drop `partitions` (default: those present in `df`) and append `df`.

        Schemas are merged: a column missing from either the old or the new rows is null in them.
        """
        if "changes" in self._manifest:
            self.compact()
        old_schema = self.schema if self.exists else StructType()
        validate_schema(df, old_schema, optional=old_schema.names)
        merged_schema = StructType(
            [*old_schema, *(f for f in df.schema if f.name not in old_schema.names)]
        )
        new_folders = self._write(df)
        target_folders = (
            new_folders if partitions is None else self._folders_of(partitions)
        )
        dropped_partitions = set(map(_partition_path, target_folders))
        retained_folders = [
            name
            for name in self._manifest["folders"]
            if _partition_path(name) not in dropped_partitions
        ]
        self._commit_table(
            retained_folders + new_folders,
            merged_schema,
            {**self.marks, **(metadata or {})},
        )

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        metadata: CommitMetadata | None = None,
        removes: Column | None = None,
    ) -> None:
        """Replace the stored rows of each key in `df` by writing a delta instead of rewriting them.

        Rows where `removes` is true are tombstones: they delete without inserting. All upserts must
        use the same `key_columns`.
        """
        metadata = {**self.marks, **(metadata or {})}
        removes = lit(False) if removes is None else removes
        if not self._live_names():
            self.replace(
                df.filter(~removes).hint("rebalance", *self.partition_by), metadata
            )
            return
        deltas = dict(self._manifest.get("changes") or self._no_changes(key_columns))
        if deltas["key"] != list(key_columns):
            raise ValueError(
                f"{self.path} is upserted by {deltas['key']}, not {list(key_columns)}"
            )
        delta_df = df.select(
            *self.schema.names,
            lit(self._latest + 1).alias(_VERSION),
            removes.alias(_TOMBSTONE),
        )
        if len(deltas["folders"]) >= MAX_CHANGE_FOLDERS:
            previous_df = _get_latest_records(
                self._read_changes(deltas["folders"]), key_columns, deltas["rows"]
            )
            delta_df = delta_df.union(previous_df)
            deltas.update(folders=[], rows=0)
        folder_name = self._new_folder_name()
        delta_df.hint("rebalance").write.parquet(f"{self.path}/data/{folder_name}")
        deltas["folders"] = [*deltas["folders"], folder_name]
        deltas["rows"] += self._read_changes([folder_name]).count()
        self._commit(**{**self._manifest, "marks": metadata, "changes": deltas})
        if deltas["rows"] > MAX_CHANGED_SHARE * deltas["table_rows"]:
            self.compact()

    def compact(self) -> DataFrame:
        """Merge the deltas into the table and compact the small files left by appends.

        For a pinned table, rewrite the pinned version and advance the pin to the result.
        """
        if PINNED_BY not in self.marks:
            return self.replace(
                self.read().hint("rebalance", *self.partition_by), self.marks
            )
        consumer, version_key = self._pinned_by()
        pinned = StoredTable(
            self.spark, self.path, version=consumer.marks.get(version_key, 0)
        )
        compacted_df = self.replace(
            pinned.read().hint("rebalance", *self.partition_by), pinned.marks
        )
        consumer.mark({version_key: self.version})
        return compacted_df

    def _read_folders(self, partitions: Sequence[PartitionValues] | None) -> DataFrame:
        schema = self.schema
        folders = (
            self._manifest["folders"]
            if partitions is None
            else self._folders_of(partitions)
        )
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*(f"{self.path}/data/{name}" for name in folders)).select(
            *schema.names
        )

    def _no_changes(self, key_columns: Sequence[str]) -> dict[str, Any]:
        return {
            "key": list(key_columns),
            "folders": [],
            "rows": 0,
            "table_rows": self.read().count(),
        }

    def _read_changes(self, folders: Sequence[str]) -> DataFrame:
        schema = self.schema.add(_VERSION, "integer").add(_TOMBSTONE, "boolean")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{n}" for n in folders)
        )

    def _write(self, df: DataFrame) -> list[str]:
        """Write `df` to a new folder and return the names of the resulting partition folders."""
        folders = [self._new_folder_name()]
        df.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/data/{folders[0]}"
        )
        for _ in self.partition_by:
            folders = [
                name for parent in folders for name in self._partition_folders(parent)
            ]
        return folders

    def _commit_table(
        self, folders: list[str], schema: StructType, metadata: CommitMetadata
    ) -> None:
        self._commit(
            folders=folders,
            marks=dict(metadata),
            partition_by=self.partition_by,
            schema=schema.jsonValue(),
        )

    def _folders_of(self, partitions: Iterable[PartitionValues]) -> list[str]:
        target_paths = self._paths_of(partitions)
        return [
            name
            for name in self._manifest["folders"]
            if _partition_path(name) in target_paths
        ]

    def _partition_of_row(self) -> Column:
        segments = (
            concat(lit(f"{name}="), nvl(col(name).cast("string"), lit(_NULL_PARTITION)))
            for name in self.partition_by
        )
        return concat_ws("/", *segments)

    def _paths_of(self, partitions: Iterable[PartitionValues]) -> set[str]:
        return {
            "/".join(
                f"{column}={_NULL_PARTITION if value is None else value}"
                for column, value in zip(self.partition_by, partition, strict=True)
            )
            for partition in partitions
        }


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read `path`, which holds either a `StoredTable` or plain Parquet."""
    table = StoredTable(spark, path)
    if table.exists or table.superseded():
        return table.read()
    return spark.read.parquet(path)


def _get_latest_records(
    delta_df: DataFrame, key_columns: Sequence[str], row_count: int
) -> DataFrame:
    """Return each key's rows from the latest upsert that contained that key."""
    return semi_join_keys(
        delta_df,
        delta_df.groupBy(*key_columns).agg(F.max(_VERSION).alias(_VERSION)),
        row_count,
    )


def _find_latest_version(root: Folder) -> int:
    """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""

    def is_missing(version: int) -> bool:
        return not root.exists(_manifest_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def _manifest_name(version: int) -> str:
    return f"manifests/{version:08d}.json"


def _partition_path(folder_name: str) -> str:
    return folder_name.partition("/")[2]
