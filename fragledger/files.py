"""File utilities for any file system that Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system. Path arguments are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, as resolved by Spark, for non-Spark readers."""
        return (
            self._fs.makeQualified(self._path_class(self.root)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._locate(name))

    def times(self, pattern: str) -> dict[str, int]:
        """Map the base name of each glob match to its modification time in Unix milliseconds."""
        matches = self._fs.globStatus(self._locate(pattern)) or ()
        return {
            match.getPath().getName(): match.getModificationTime() for match in matches
        }

    def set_time(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._locate(name), mtime_ms, -1)

    def make_folder(self, name: str) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._locate(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the lexicographically last glob match, if any."""
        matches = self._fs.globStatus(self._locate(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file. See :meth:`create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a file. It must not already exist."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary path to its final name, which must not exist."""
        target = self._locate(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._locate(temp_name), target
        ):
            raise FileExistsError(self.path(name))

    def remove_all(self) -> None:
        """Delete the directory recursively. Use only for temporary data the caller just wrote."""
        self._fs.delete(self._path_class(self.root), True)

    def _locate(self, name: str):
        return self._path_class(self.path(name))
