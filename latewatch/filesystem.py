"""File system operations that Spark's readers and writers do not provide."""

import json
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths of the files and directories that match ``pattern``."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def full_name(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not rename {source} to {target}")

    def write_json(self, path: str, content: object) -> None:
        """Write a small JSON file atomically, failing if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_incoming-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def read_json(self, path: str) -> dict:
        stream = self._hadoop.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories the caller created and named."""
        self._hadoop.delete(self._path(path), True)
