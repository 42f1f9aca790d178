"""Folder operations on the cluster's configured file system: HDFS, object storage or local."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark import SparkContext
from pyspark.sql import SparkSession

STAGING = "_staging"
SCHEME_AND_HOST = re.compile(r"(?:[\w+.-]+:(?://[^/]*)?)?")


def escape_glob(text: str) -> str:
    """Escape glob characters so that Spark readers treat a path or name literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", text)


def numeric_glob_from(start: int) -> str:
    """Build a glob matching all integers greater than or equal to ``start``."""
    digits = str(start)
    greater_patterns = (
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    )
    return (
        "{" + ",".join([digits, *greater_patterns, "?" * (len(digits) + 1) + "*"]) + "}"
    )


@cache
def _java_class(sc: SparkContext, name: str):
    return getattr(sc._jvm, name)


@cache
def _file_system(sc: SparkContext, root: str):
    return _java_class(sc, "org.apache.hadoop.fs.Path")(root).getFileSystem(
        sc._jsc.hadoopConfiguration()
    )


@dataclass(frozen=True)
class Folder:
    """A Hadoop path with the metadata operations that tables need. It does not read or write table rows."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return _java_class(self.spark.sparkContext, "org.apache.hadoop.fs.Path")(
            self.path
        )

    @property
    def _file_system(self):
        return _file_system(
            self.spark.sparkContext, SCHEME_AND_HOST.match(self.path)[0] + "/"
        )

    @property
    def pattern(self) -> str:
        """The glob-escaped path to pass to Spark readers."""
        return escape_glob(self.path)

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified path, including the file system scheme."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._location).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """List the names of the folder's direct children, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as a single string to avoid several Py4J calls per entry.
        sc = self.spark.sparkContext
        statuses = self._file_system.listStatus(self._location)
        paths = _java_class(sc, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = _java_class(sc, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def numbered(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of the file at this path, e.g. to inspect its header."""
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def staging(self) -> Folder:
        """Return a unique staging path inside this folder, hidden from readers."""
        return self / STAGING / uuid.uuid4().hex

    def commit_as(self, target: Folder) -> None:
        """Commit staged data with a single rename. An existing target is never overwritten."""
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise FileExistsError(
                f"Could not commit {target.path}; is another job writing the same table?"
            )

    def write_json(self, name: str, document: dict) -> None:
        """Create a small JSON metadata file."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        stream = self._file_system.open((self / name)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
