"""File and folder operations on any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession

# Written last, so a folder without this marker holds partial output from an interrupted job.
COMPLETION_MARKER = "_COMPLETE"

_PATH_CLASS = "org.apache.hadoop.fs.Path"


class Location:
    """A local, HDFS or object store path, accessed through Hadoop's ``FileSystem`` API."""

    def __init__(
        self, spark: SparkSession, path: str, beside: "Location | None" = None
    ):
        self.spark = spark
        self.path = path
        self._path_class = (
            beside._path_class if beside else getattr(spark._jvm, _PATH_CLASS)
        )
        self._hadoop_path = self._path_class(path)
        if beside:
            self._fs = beside._fs
        else:
            self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, child), beside=self)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._hadoop_path)

    def require_absent(self) -> None:
        """Fail fast if this path exists, to avoid computing a result that cannot be written."""
        if self.exists():
            raise FileExistsError(
                f"{self.path} already exists and will not be overwritten"
            )

    def has(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._hadoop_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def mark_complete(self) -> None:
        """Write the completion marker, creating this folder if needed."""
        self._fs.create((self / COMPLETION_MARKER)._hadoop_path, False).close()

    def complete_folders(self, pattern: str) -> list[str]:
        """Like :meth:`glob`, but return only folders that have a completion marker."""
        return [
            posixpath.dirname(marker)
            for marker in self.glob(f"{pattern}/{COMPLETION_MARKER}")
        ]

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        target.require_absent()
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def can_concatenate(self) -> bool:
        """Return whether the file system supports server-side concatenation, as HDFS does."""
        has_concat = self._fs.hasPathCapability(
            self._hadoop_path, "fs.capability.paths.concat"
        )
        return has_concat and self._fs.getScheme() != "file"

    def concatenate(self, parts: list["Location"]) -> None:
        """Create this file by concatenating ``parts``, which must be siblings and are removed."""
        sources = self.spark.sparkContext._gateway.new_array(
            self._path_class, len(parts)
        )
        for index, part in enumerate(parts):
            sources[index] = part._hadoop_path
        self._raw_fs().create(self._hadoop_path, False).close()
        self._raw_fs().concat(self._hadoop_path, sources)

    def _raw_fs(self):
        """Return the file system without the local checksum wrapper, which hides ``concat``."""
        return (
            self._fs.getRawFileSystem() if self._fs.getScheme() == "file" else self._fs
        )


class TemporaryFolder(Location):
    """A uniquely named temporary folder under ``parent``. This package deletes no other paths."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, posixpath.join(parent, generate_unique_name(prefix)))

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._hadoop_path, True)


def generate_unique_name(prefix: str) -> str:
    """Return a unique file name made of the prefix and a random UUID."""
    return f"{prefix}-{uuid.uuid4().hex}"
