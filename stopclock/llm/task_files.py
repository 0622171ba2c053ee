"""Temporary files that tasks create, read and delete in a directory shared by all executors."""

import re
import uuid

import pyarrow as pa
from pyarrow import fs as arrow_fs


class TaskFiles:
    """Manage temporary files under a ``Location.uri``. File names are unique across tasks."""

    def __init__(self, uri: str) -> None:
        self._file_system, self._root = arrow_fs.FileSystem.from_uri(
            re.sub("^s3a:", "s3:", uri)
        )
        self._created: set[str] = set()

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a file and return its name and a sequential output stream."""
        name = uuid.uuid4().hex + suffix
        stream = self._file_system.open_output_stream(
            f"{self._root}/{name}", compression=None
        )
        self._created.add(name)
        return name, stream

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for reading."""
        return self._file_system.open_input_file(f"{self._root}/{name}")

    def discard(self, name: str) -> None:
        """Delete a file created by this instance. Raise ``KeyError`` for any other name."""
        self._created.remove(name)
        self._file_system.delete_file(f"{self._root}/{name}")

    def discard_all(self) -> None:
        """Delete all files created by this instance."""
        for name in list(self._created):
            self.discard(name)
