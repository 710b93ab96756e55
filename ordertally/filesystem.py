"""File operations for jobs, on any file system that Spark is configured to use.

PySpark has no public API for these, so this is the only module that calls Hadoop's ``FileSystem``
through the session's JVM. It handles only paths and small JSON documents, never row data.
"""

import json
import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_type(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _resolve(self, name: str):
        return self._path_type(self / name)

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._resolve(name))

    def make(self, name: str = ".") -> None:
        self._fs.mkdirs(self._resolve(name))

    def list(self, name: str = ".") -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._resolve(name))
        ]

    def size(self, name: str = ".") -> int:
        """Return the total size in bytes of all files under a path."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(self / target)
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"could not move {self / source} to {self / target}")

    def remove(self, name: str) -> None:
        """Delete a path recursively. Callers must only pass paths that they generated and wrote."""
        self._fs.delete(self._resolve(name), True)

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: dict) -> None:
        """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        parent, _, _ = f"./{name}".rpartition("/")
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_path), False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        try:
            self.move(temp_path, name)
        except OSError:
            self.remove(temp_path)
            raise
