"""File listing, renames and marker files using the session's Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def join_path(root: str, *segments: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(root).rstrip("/"), *segments])


class FileSystem:
    """Wrapper around the Hadoop file system of ``path``, for operations Spark's writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        hadoop_fs = self._path(str(path)).getFileSystem(self._settings)
        self._is_local = hadoop_fs.getUri().getScheme() == "file"
        # Use the raw local file system to avoid writing a checksum file next to each file.
        has_checksums = is_instance_of(
            self._gateway, hadoop_fs, self._hadoop.LocalFileSystem
        )
        self._system = hadoop_fs.getRawFileSystem() if has_checksums else hadoop_fs

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and with ``.`` and ``..`` resolved."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file into an existing directory, atomically replacing any existing target."""
        source_path = self._path(source)
        target_path = self._path(target)
        if self._is_local or not self._system.exists(target_path):
            if not self._system.rename(source_path, target_path):
                raise OSError(f"could not rename {source} to {target}")
            return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(source_path, target_path, options)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file atomically, so that readers never see partial content."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), True)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def write_marker(self, path: str, text: str = "") -> None:
        """Write a small text file atomically."""
        self.write_bytes(path, text.encode())

    def read_marker(self, path: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent_dir`` and delete it on exit."""
        temp_dir = join_path(parent_dir, f"_scratch-{uuid.uuid4().hex}")
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)


def is_subpath(spark: SparkSession, path: str, parent_dir: str) -> bool:
    """Return whether ``path`` is ``parent_dir`` or is nested under it."""
    child, parent = (
        join_path(FileSystem(spark, p).qualified(str(p)), "")
        for p in (path, parent_dir)
    )
    return child.startswith(parent)


def ensure_input_not_overwritten(
    spark: SparkSession, input_root: str, output_dir: str
) -> None:
    """Raise ``ValueError`` if overwriting ``output_dir`` would delete the job's input."""
    if is_subpath(spark, input_root, output_dir):
        raise ValueError(
            f"{output_dir} would be replaced, but holds the input {input_root}"
        )
