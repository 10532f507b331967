"""A thin wrapper around the Hadoop FileSystem API, for any file system that Spark supports."""

import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a local path or a URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = self._java("hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._jvm, f"org.apache.{class_name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a regex, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as one string: a JVM call per entry is slow once a long-running stream has many commits.
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        return sorted(
            re.findall(
                f"/({pattern})[,}}]",
                self._java("commons.lang3.ArrayUtils").toString(paths),
            )
        )

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def head(self, n_bytes: int) -> bytes:
        """Read up to `n_bytes` from the start of the file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not publish {self._path.toString()}")

    def move_to(self, target: str) -> None:
        """Move the file to `target`, which must be on the same file system and must not exist."""
        if not self._fs.rename(self._path, self._java("hadoop.fs.Path")(target)):
            raise OSError(f"Could not move {self.path} to {target}")

    def create_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._java("hadoop.fs.Path")(
            self._path, f"{prefix}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()
