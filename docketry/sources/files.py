"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def literally(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Location:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, in the form Spark reports file paths."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def last_match(self) -> str | None:
        """Treat the path as a glob and return the name of the last match in sort order, or ``None``."""
        matches = self._files.globStatus(self._path)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = Location(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(self._path) or not self._files.rename(
            temp_path, self._path
        ):
            raise FileExistsError(str(self))
