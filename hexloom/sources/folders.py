"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._new_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str) -> list[str]:
        """List the entry names in a subdirectory."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        ]

    def size(self, subdir: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._at(subdir)).getLength()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")
