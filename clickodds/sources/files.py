"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

_HIDDEN_FILE_PATTERN = re.compile(r"\.|_[^=]*$|.*\._COPYING_$")


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def depth(self) -> int:
        """The number of segments in the folder's absolute path."""
        return self._fs.makeQualified(self._resolve("")).depth()

    @property
    def absolute_path(self) -> str:
        """The folder's absolute path, without the URI scheme."""
        return self._fs.makeQualified(self._resolve("")).toUri().getPath()

    def literal_path(self, name: str = "") -> str:
        """Return an entry's path with glob characters escaped so that Spark reads it literally."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", f"{self.path}/{name}".rstrip("/"))

    def hidden_entry(self) -> str | None:
        """Recursively find a non-empty hidden file that Spark would silently skip, or return None.

        Files are only checked individually if Spark lists fewer than the file system reports.
        """
        if not self.exists():
            return None
        if self._fs.getFileStatus(self._resolve("")).isDirectory():
            visible_df = self.spark.read.text(
                self.literal_path(), recursiveFileLookup=True
            )
            file_count = self._fs.getContentSummary(self._resolve("")).getFileCount()
            if (
                len(visible_df._jdf.inputFiles()) + self.exists("_SUCCESS")
                == file_count
            ):
                return None
        files = self._fs.listFiles(self._resolve(""), True)
        depth = self.depth
        while files.hasNext():
            file = files.next()
            path = file.getPath().toUri().getPath()
            if file.getLen() and any(
                map(_HIDDEN_FILE_PATTERN.match, path.split("/")[depth:])
            ):
                return path
        return None

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._fs.listStatus(self._resolve(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. Raises `FileExistsError` if it already exists."""
        target_path = self._resolve(name)
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
