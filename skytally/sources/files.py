"""Directory listings and small marker files on any file system Spark is configured for."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as in Spark's file listings."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def size_bytes(self) -> int:
        """Return the total size of the file or directory in bytes."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or [] if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def create(self, text: str = "") -> None:
        """Write a new small file. Fails if the file exists."""
        fs, path = self._resolve()
        output_stream = fs.create(path, False)
        try:
            output_stream.write(text.encode())
        finally:
            output_stream.close()

    def read_text(self) -> str:
        """Read a small file as text."""
        fs, path = self._resolve()
        input_stream = fs.open(path)
        try:
            return bytes(input_stream.readAllBytes()).decode()
        finally:
            input_stream.close()

    def remember(self, default_factory: Callable[[], str]) -> str:
        """Return the file's text, first creating it from `default_factory` if it does not exist."""
        if not self.exists():
            temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}")
            temp_file.create(default_factory())
            fs, path = self._resolve()
            fs.rename(temp_file._resolve()[1], path)
        return self.read_text()

    def move_to(self, target: "Location") -> None:
        """Move the file or directory to `target` on the same file system."""
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the path recursively. Use only for paths the caller created in this run."""
        fs, path = self._resolve()
        fs.delete(path, True)
