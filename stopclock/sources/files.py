"""Shared storage access, using Hadoop file systems on the driver and Arrow on executors."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is interpreted the same way on every node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the path doesn't exist."""
        if not self.exists():
            raise FileNotFoundError(self._path.toString())

    def make_folder(self) -> None:
        """Create the folder if it doesn't exist."""
        self._file_system.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the names of the folder's immediate children."""
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def modified_millis(self) -> int:
        """Return the file's modification time in milliseconds since the epoch."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_once(self, text: str) -> bool:
        """Atomically create a small file if absent. Only one concurrent caller gets True.

        This relies on rename failing when the destination exists, as in HDFS. On a local file
        system rename overwrites the destination, so a hard link is used instead.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        try:
            with closing(self._file_system.create(temp_path, False)) as stream:
                stream.write(bytearray(text.encode()))
            if self._file_system.getUri().getScheme() != "file":
                created = self._file_system.rename(temp_path, self._path)
                self.require()
                return created
            link_paths = (
                self._file_system.makeQualified(path)
                for path in (temp_path, self._path)
            )
            os.link(*(path.toUri().getPath() for path in link_paths))
            return True
        except FileExistsError:
            return False
        finally:
            self._file_system.delete(temp_path, False)


class ManagedFolder(Location):
    """A folder created by the current run. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._path, True)


class ExecutorFolder:
    """A folder that executor tasks read from and write to, identified by its ``Location.uri``."""

    def __init__(self, uri: str) -> None:
        self._file_system, self._root = arrow_fs.FileSystem.from_uri(
            re.sub("^s3a:", "s3:", uri)
        )

    def open(self, relative_path: str) -> pa.NativeFile:
        """Open a file for sequential reading."""
        path = f"{self._root}/{relative_path}"
        return self._file_system.open_input_stream(path, compression=None)

    @contextmanager
    def create(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and move it into place once it is complete.

        This prevents a failed or rerun task from leaving a partial file at the destination.
        """
        path = f"{self._root}/{relative_path}"
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        self._file_system.create_dir(folder)
        with self._file_system.open_output_stream(
            temp_path, compression=None
        ) as stream:
            yield stream
        self._file_system.move(temp_path, path)
