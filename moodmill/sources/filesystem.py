"""File operations using the Hadoop FileSystem API, to support any storage Spark can access."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path to a file or directory that may not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which is consistent across nodes."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require_present(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"{self._path} is missing.")

    def require_new(self) -> None:
        if self.exists():
            raise FileExistsError(
                f"{self._path} exists already, and jobs never overwrite."
            )

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of two per entry.
        jvm = self._spark._jvm
        entries = self._fs.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the size in bytes of this file, or of every file under this directory."""
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            yield files.next().getLen()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, target: str) -> None:
        """Rename this directory to ``target``, which must not exist."""
        destination = Location(self._spark, target)
        destination.require_new()
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"Could not rename {self._path} to {target}.")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the current job created."""
        self._fs.delete(self._path, True)

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether this is a file whose contents start with ``prefix``."""
        if not self.is_file():
            return False
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readNBytes(len(prefix))) == prefix

    def write_json(self, data: dict) -> None:
        """Write a small dictionary, such as model settings, to a new JSON file."""
        self.require_new()
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(json.dumps(data, indent=1).encode())

    def read_json(self) -> dict:
        self.require_present()
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))


@contextmanager
def published(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``target`` if the block succeeds.

    Readers see ``target`` appear atomically. Spark ignores names that start with an underscore, so
    partial output from a failed attempt is never read.
    """
    Location(spark, target).require_new()
    parent, separator, _ = target.rstrip("/").rpartition("/")
    staging_path = f"{parent}{separator}_pending-{uuid.uuid4().hex}"
    yield staging_path
    Location(spark, staging_path).rename(target)
