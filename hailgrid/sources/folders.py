"""Folder listings, marker files and named output files on any file system that the cluster uses."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Row, SparkSession

logger = logging.getLogger(__name__)


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def absolute_path(self) -> str:
        """The fully qualified Hadoop path, including the scheme."""
        return self._files.makeQualified(self._entry()).toString()

    @property
    def uri(self) -> str:
        """The absolute URI, including the scheme."""
        return self._files.makeQualified(self._entry()).toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The absolute URI for PyArrow, with ``s3a://`` replaced by ``s3://``."""
        return self.uri.replace("s3a://", "s3://", 1)

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry())
        )

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the absolute path and size of every file, including hidden files."""
        pending_folders = [self._entry()]
        while pending_folders:
            for status in self._files.listStatus(pending_folders.pop()):
                if status.isDirectory():
                    pending_folders.append(status.getPath())
                else:
                    yield status.getPath().toString(), status.getLen()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Stream ``chunks`` into the named file."""
        stream = self._files.create(self._entry(name))
        try:
            for chunk in chunks:
                stream.write(chunk)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str = "") -> None:
        """Atomically create a small text file. The file must not already exist."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_name = _temp_filename()
        self.write(temp_name, [text.encode()])
        if not self._files.rename(self._entry(temp_name), self._entry(name)):
            raise OSError(f"Could not publish {self.path}/{name}")

    def remove_entry(self, name: str) -> None:
        """Delete a file or subfolder that the caller created in this run."""
        self._files.delete(self._entry(name), True)


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder of ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/hailgrid-{label}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._entry())
        self._files.deleteOnExit(self._entry())

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._entry(), True)
        self._files.cancelDeleteOnExit(self._entry())


def write_named_files(files_df: DataFrame, path: str) -> None:
    """Write each row's binary ``content`` to ``<path>/<name>``, where ``name`` may include subfolders.

    Executors use PyArrow to write a temporary file and then rename it, so task retries are idempotent. If only
    Hadoop can access the file system, the files are streamed through the driver one partition at a time instead.
    """
    if not try_write_on_executors(files_df, path):
        folder = Folder(files_df.sparkSession, path)
        for name, content in files_df.select("name", "content").toLocalIterator():
            folder.write(name, [content])


def try_write_on_executors(files_df: DataFrame, path: str) -> bool:
    """Like ``write_named_files``, but write nothing and return False if PyArrow can't access the folder."""
    uri = Folder(files_df.sparkSession, path).arrow_uri

    def write_partition(rows: Iterable[Row]) -> None:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        last_created_dir = root
        for name, content in rows:
            if (parent := f"{root}/{name}".rpartition("/")[0]) != last_created_dir:
                file_system.create_dir(parent)
                last_created_dir = parent
            temp_path = f"{parent}/{_temp_filename()}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            file_system.move(temp_path, f"{root}/{name}")

    if is_accessible := _try_create_folder_with_arrow(uri):
        files_df.select("name", "content").foreachPartition(write_partition)
    return is_accessible


def _try_create_folder_with_arrow(uri: str) -> bool:
    """Create a folder with PyArrow and return whether it succeeded."""
    try:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        file_system.create_dir(root)
    except (OSError, ValueError, NotImplementedError) as error:
        logger.warning(
            "PyArrow can't write to %s (%s), so executors can't write named files there",
            uri,
            error,
        )
        return False
    return True


def _temp_filename() -> str:
    return f".{uuid.uuid4().hex}.draft"
