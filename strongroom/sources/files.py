"""Folder listing and control file utilities for any file system that Spark supports."""

import re

from pyspark.sql import SparkSession

# Folders created by this run. Only these are eligible for deletion.
_made_here: set[str] = set()


def literal_path(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of all files under ``paths`` (metadata only)."""
    if not paths:
        return ""
    files_df = spark.read.load(
        list(map(literal_path, paths)), "binaryFile", recursiveFileLookup=True
    )
    digest_expr = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return files_df.selectExpr(f"concat_ws(':', count(*), {digest_expr})").first()[0]


class Folder:
    """A Hadoop FileSystem wrapper for a folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, using Spark's default scheme if the path has none."""
        return (
            self._file_system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._file_system.exists(self._child(name))

    def _matches(self, pattern: str):
        full_pattern = self._hadoop_path(f"{literal_path(self.path)}/{pattern}")
        return self._file_system.globStatus(full_pattern) or ()

    def has_match(self, pattern: str) -> bool:
        """Return whether any path in this folder matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching a glob pattern."""
        return [status.getLen() for status in self._matches(pattern)]

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        if not self.has(name):
            self._file_system.mkdirs(self._child(name))
            _made_here.add(f"{self.path}/{name}")

    def remove_if_own(self, name: str) -> None:
        """Delete a subfolder only if this run created it."""
        if f"{self.path}/{name}" in _made_here:
            self._file_system.delete(self._child(name), True)
            _made_here.remove(f"{self.path}/{name}")

    def read_start(self, name: str, size: int) -> bytes:
        """Read up to ``size`` bytes from the start of a file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, creating parent folders as needed."""
        stream = self._file_system.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
