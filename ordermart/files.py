"""File utilities for any file system that Spark is configured to use."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFiles:
    """Hadoop FileSystem wrapper. Paths are resolved individually, so exports and stores can use different file systems."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def absolute(self, location: str) -> str:
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it doesn't exist."""
        fs, path = self._locate(directory)
        return (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def size(self, location: str) -> int:
        """Return the size in bytes of a file or directory tree."""
        fs, path = self._locate(location)
        return fs.getContentSummary(path).getLength()

    def modified_at(self, location: str) -> int:
        fs, path = self._locate(location)
        return fs.getFileStatus(path).getModificationTime()

    def read_text(self, file_path: str) -> str:
        fs, path = self._locate(file_path)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, file_path: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists.

        Concurrent writes are only detected on file systems where rename is atomic and never overwrites, such as HDFS.
        """
        fs, path = self._locate(file_path)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(file_path)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted on application exit. The parent is left in place."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, path = self._locate(temp_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir
