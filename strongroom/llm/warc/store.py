"""Access to an archive's files from inside tasks, on any file system that Arrow reaches."""

import re
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


@dataclass
class ArchiveStore:
    """The folder of an archive. The file that was read last stays open for the next range."""

    uri: str
    _open: tuple[str, pa.NativeFile] | None = None

    def _locate(self, name: str) -> tuple[FileSystem, str]:
        system, root = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.uri))
        return system, f"{root}/{name}"

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing, with no compression of its own."""
        system, path = self._locate(name)
        return system.open_output_stream(path, compression=None, buffer_size=1 << 20)

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """A range of a file, by default all of it."""
        if self._open is None or self._open[0] != name:
            system, path = self._locate(name)
            self._open = name, system.open_input_file(path)
        file = self._open[1]
        return file.read_at(file.size() - offset if length is None else length, offset)


def unique_file_name(folder: str) -> str:
    """A name that no other attempt at this or any task uses."""
    return f"{folder}/{TaskContext.get().partitionId():06}-{uuid4().hex[:12]}"
