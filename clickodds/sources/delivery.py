"""File discovery for text logs, from a delivery folder or an explicit list of paths.

A delivery folder uses the layout ``<kind>/<name>``, such as ``train/monday.txt``. Explicit paths
can point anywhere. In both cases a name may also be a directory of part files, and a Hive-style
``key=value`` partition segment resolves to its value.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    map_contains_key,
    map_from_arrays,
    raise_error,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_url_decode,
    when,
    xxhash64,
)

from clickodds.sources.files import Folder

FILE_KIND = "file_kind"
FILE_NAME = "file_name"

# A delivery folder path, or a mapping from file kind to file paths.
TextSource = str | Mapping[str, Sequence[str]]


class DeliveryFolder:
    """The files in a delivery folder, optionally limited to the ``<kind>/<name>`` entries in `only`."""

    def __init__(
        self, spark: SparkSession, folder: str, only: Sequence[str] | None = None
    ):
        self._root = Folder(spark, folder)
        self.paths = (
            [self._root.path]
            if only is None
            else list(map(self._root.literal_path, only))
        )

    def describe(self, uri: Column) -> dict[str, Column]:
        """Derive the kind, name and folder ``entry`` columns from a file or part-file URI."""
        kind, name = (
            get(_path_segments(uri), self._root.depth + level) for level in (0, 1)
        )
        layout_error = raise_error(concat(lit("not laid out as <kind>/<name>: "), uri))
        name = coalesce(name, layout_error)
        return {
            FILE_KIND: _parse_segment_value(kind),
            FILE_NAME: _parse_segment_value(name),
            "entry": concat_ws("/", kind, name),
        }


class NamedFiles:
    """Explicitly listed files, each identified by its basename, or its full path if basenames collide."""

    def __init__(self, spark: SparkSession, paths_by_kind: Mapping[str, Sequence[str]]):
        self.paths, self._kinds = [], {}
        for kind, paths in paths_by_kind.items():
            for file in (Folder(spark, path) for path in paths):
                if not file.exists():
                    raise FileNotFoundError(f"no file at {file.path}")
                if file.absolute_path in self._kinds:
                    raise ValueError(f"{file.path} is named twice")
                reject_hidden_files(file)
                self._kinds[file.absolute_path] = kind
                self.paths.append(file.literal_path())

    def describe(self, uri: Column) -> dict[str, Column]:
        """Derive the kind and name columns from a file or part-file URI."""
        kind_by_path = map_from_arrays(
            lit(["", *self._kinds]), lit(["", *self._kinds.values()])
        )
        depths = sorted({path.count("/") for path in self._kinds}, reverse=True)
        prefixes = (
            concat_ws("/", lit(""), F.slice(_path_segments(uri), 1, n))
            for n in [*depths, 0]
        )
        path = get(
            F.filter(
                array(*prefixes), lambda prefix: map_contains_key(kind_by_path, prefix)
            ),
            0,
        )
        basename_counts = Counter(path.rpartition("/")[2] for path in self._kinds)
        basename = substring_index(path, "/", -1)
        is_ambiguous = basename.isin(
            [name for name, count in basename_counts.items() if count > 1]
        )
        name = when(is_ambiguous, path).otherwise(_parse_segment_value(basename))
        return {FILE_KIND: kind_by_path[path], FILE_NAME: name}


def locate_files(
    spark: SparkSession, source: TextSource, only: Sequence[str] | None = None
) -> DeliveryFolder | NamedFiles:
    """Resolve `source` to its files, raising if Spark would silently skip a hidden file."""
    if isinstance(source, Mapping):
        return NamedFiles(spark, source)
    if only is None:
        reject_hidden_files(Folder(spark, source))
    return DeliveryFolder(spark, source, only)


def reject_hidden_files(folder: Folder) -> None:
    if hidden_path := folder.hidden_entry():
        raise ValueError(
            f"Spark reads no name that starts with _ or a dot; rename {hidden_path}"
        )


def fingerprint_files(spark: SparkSession, source: TextSource) -> str:
    """Hash the files' paths, kinds, sizes and modification times without reading their contents."""
    files = locate_files(spark, source)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(files.paths)
    )
    kind = files.describe(col("_metadata.file_path"))[FILE_KIND]
    digest = bit_xor(xxhash64("path", kind, "length", "modificationTime"))
    return listing.agg(concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def _path_segments(uri: Column) -> Column:
    return split(_url_decode(regexp_replace(uri, r"^[^/]*(//[^/]*)?/", "")), "/")


def _url_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _parse_segment_value(segment: Column) -> Column:
    value = _url_decode(regexp_replace(segment, r"^\w+=", ""))
    return coalesce(when(segment.rlike(r"^\w+="), value), segment)
