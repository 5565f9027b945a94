"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex[:12]}"


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        matches = self._fs.globStatus((self / pattern)._hadoop_path) or []
        return sorted(status.getPath().toString() for status in matches)

    def names(self, pattern: str) -> list[str]:
        """Return the basename of each path returned by `paths`."""
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def size(self) -> int:
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`. Fails if the target already exists."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, content: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_file = Location(self._spark, unique_name(f"{self.path}.draft"))
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
