"""File system operations that Spark's readers and writers don't provide. None of them deletes data."""

import json
import posixpath
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        statuses = self._files.listStatus(self._path(directory))
        return sorted(statuses[idx].getPath().getName() for idx in range(len(statuses)))

    def touch(self, path: str) -> None:
        """Create an empty file and any missing parent directories."""
        self._files.create(self._path(path), False).close()

    def write_json(self, path: str, document: dict) -> None:
        """Atomically write a small JSON document to a new file."""
        temp_path = self._path(
            posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def read_json(self, path: str) -> dict:
        """Read a document written by `write_json`."""
        stream = self._files.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
