"""Basic file operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or local disk, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def literal(self) -> str:
        """Return the fully qualified path as a SQL string literal."""
        return json.dumps(
            self._system.makeQualified(self._path).toString(), ensure_ascii=False
        )

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        ]

    def touch(self) -> None:
        """Create an empty file; fail if it already exists."""
        self._system.create(self._path, False).close()

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
