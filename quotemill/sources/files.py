"""Helpers for directories and marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def is_data(name: str) -> bool:
    """Return whether a file or directory with this name is visible to Spark readers."""
    return not name.startswith(("_", "."))


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def url(self) -> str:
        """Return the fully qualified URL, which resolves to the same location in any session."""
        return self._storage.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def is_file(self) -> bool:
        return self._storage.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in the directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each data file in the directory."""
        sizes_by_name = {
            status.getPath().getName(): status.getLen()
            for status in self._storage.listStatus(self._path)
        }
        return {name: size for name, size in sizes_by_name.items() if is_data(name)}

    def file_count(self) -> int:
        """Recursively count the files at this path or glob pattern, including hidden files."""
        return sum(
            self._storage.getContentSummary(match.getPath()).getFileCount()
            for match in self._matches()
        )

    def empty_files(self) -> Iterator[str]:
        """Yield the URLs of zero-byte data files at or under this path or glob pattern, listing them lazily."""
        pending = [match.getPath() for match in self._matches()]
        while pending:
            listing = self._storage.listStatusIterator(pending.pop())
            while listing.hasNext():
                status = listing.next()
                if status.isDirectory() and is_data(status.getPath().getName()):
                    pending.append(status.getPath())
                elif not status.getLen() and is_data(status.getPath().getName()):
                    yield status.getPath().toUri().toString()

    def read_text(self) -> str:
        with closing(self._storage.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create a new file and any parent directories, using a temp file and rename to hide partial writes."""
        temp_file = Location(self._spark, f"{self.path}-{uuid.uuid4().hex}")
        with closing(self._storage.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.rename(self)

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def rename(self, target: "Location") -> None:
        """Move to ``target``, which must not already exist, creating parent directories as needed."""
        if not self._storage.exists(parent := target._path.getParent()):
            self._storage.mkdirs(parent)
        if target.exists() or not self._storage.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def work_folder(self) -> Iterator["Location"]:
        """Create a unique temporary subdirectory and delete it only if the block exits successfully."""
        temp_dir = self / uuid.uuid4().hex
        temp_dir.make_folder()
        yield temp_dir
        self._storage.delete(temp_dir._path, True)

    def _matches(self) -> list:
        return list(self._storage.globStatus(self._path) or [])
