"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from quoteyard.session import new_work_dir


class Folder:
    """A directory that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, for clients other than Spark."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names_in(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.has(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subdir))
        )

    def count_numbered(self, subdir: str) -> int:
        """Count entries named ``1``, ``2``, ... by exponential search, without listing them."""
        upper_bound = 1
        while self.has(f"{subdir}/{upper_bound}"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self.has(f"{subdir}/{n}")
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file. Fails if the file already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(content)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def new_draft(self) -> str:
        """Return a unique staging path. Spark's readers skip it due to the leading underscore."""
        return f"drafts/_{uuid.uuid4().hex}"

    def publish(self, staging_dir: str, target: str) -> None:
        """Atomically rename a staging directory to ``target``. Fails if ``target`` exists."""
        self.make(posixpath.dirname(target))
        renamed = not self.has(target) and self._files.rename(
            self._at(staging_dir), self._at(target)
        )
        # If a concurrent writer creates the target first, the rename moves the source inside it.
        if not renamed or self.has(f"{target}/{posixpath.basename(staging_dir)}"):
            raise FileExistsError(f"another writer has published {self.path}/{target}")

    @contextmanager
    def handed_in(self, staging_dir: str, inbox_dir: str) -> Iterator[None]:
        """Move a staging directory into ``inbox_dir`` and delete it when the block succeeds.

        If the ``with`` block raises, the directory is left in place for a later run to process.
        """
        target = f"{inbox_dir}/{uuid.uuid4().hex}"
        self.publish(staging_dir, target)
        yield
        self._files.delete(self._at(target), True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared work directory and delete it on exit."""
    folder = Folder(spark, new_work_dir(spark, "scratch"))
    try:
        yield folder.path
    finally:
        folder._files.delete(folder._at(""), True)
