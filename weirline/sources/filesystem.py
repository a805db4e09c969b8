"""Small-file I/O through the Hadoop FileSystem API, so that paths resolve as they do in Spark's readers and writers."""

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(location).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Checks the folder itself if no name is given."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith("."))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file in place."""
        stream = self._fs.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_atomically(self, name: str, text: str) -> None:
        """Create a file atomically. Raises FileExistsError if another writer created it first."""
        temp_name = posixpath.join(posixpath.dirname(name), f".pending-{uuid4().hex}")
        self.write_text(temp_name, text)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder. Raises FileExistsError if the destination exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for temporary folders that the caller has just created."""
        self._fs.delete(self._at(""), True)
