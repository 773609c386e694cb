"""File system utilities for any storage accessible to the Spark session."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM, unlike ``inputFiles``."""
    return len(df._jdf.inputFiles())


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the storage size of a DataFrame's sources. Unknown sizes are treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


class HadoopFileSystem:
    """A Hadoop FileSystem wrapper that uses the session's configured URI schemes and credentials."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()
        self._jvm = spark._jvm
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def check_input(self, path: str) -> None:
        """Raise an error that includes the path unless it exists and Spark can list every file under it.

        Without a UTF-8 locale, the JVM silently skips local files with non-ASCII names.
        """
        if not self.exists(path):
            raise FileNotFoundError(f"missing input: {path}")
        scheme, _, local_path = self.qualified(path).partition(":")
        if (
            scheme == "file"
            and self._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
        ):
            for directory, subdirs, files in os.walk(local_path):
                if not "".join(subdirs + files).isascii():
                    raise OSError(
                        f"{directory} holds non-ASCII names; start Spark with LC_ALL=C.UTF-8"
                    )

    def is_committed(self, path: str) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return self.exists(f"{path}/_SUCCESS")

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist, and track it so :meth:`remove_own` can delete it."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
            self._own_folders.add(path)

    def remove_own(self, path: str) -> None:
        """Delete a directory only if this instance created it."""
        if path in self._own_folders:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            self._own_folders.remove(path)

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` and return its path."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete only that directory on exit."""
        path = self.new_folder(parent, prefix)
        try:
            yield path
        finally:
            self.remove_own(path)

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
