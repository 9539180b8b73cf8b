"""File operations on any file system accessible to the Spark session."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    size: int
    is_file: bool


@cache
def _status_readers(jvm: JVMView) -> list[Callable[[JavaObject], list[str]]]:
    """Return functions that extract paths, sizes and ``isFile`` flags as strings from a ``FileStatus`` array.

    The loop runs in the JVM to avoid several Py4J round trips per file.
    """
    invoke = jvm.java.lang.invoke
    collections = jvm.org.apache.commons.collections4
    collect = collections.CollectionUtils.collect
    join = jvm.org.apache.commons.lang3.StringUtils.join
    get_iterator = collections.IteratorUtils.getIterator

    def make_reader(getter_name: str) -> Callable[[JavaObject], list[str]]:
        method = jvm.org.apache.hadoop.fs.FileStatus._java_lang_class.getMethod(
            getter_name, None
        )
        handle = invoke.MethodHandles.publicLookup().unreflect(method)
        transformer = invoke.MethodHandleProxies.asInterfaceInstance(
            collections.Transformer._java_lang_class, handle
        )
        return lambda statuses: list(
            filter(
                None,
                join(collect(get_iterator(statuses), transformer), "\0").split("\0"),
            )
        )

    return [make_reader(getter_name) for getter_name in ("getPath", "getLen", "isFile")]


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and host, so that it resolves the same on every node."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def entries(self, folder: str) -> list[FileEntry]:
        """List the folder non-recursively, including the empty and hidden files that Spark's readers skip."""
        statuses = self._hadoop.listStatus(self._path(folder))
        paths, sizes, is_file_flags = (
            reader(statuses) for reader in _status_readers(self._jvm)
        )
        return sorted(
            FileEntry(path.rpartition("/")[2], int(size), is_file == "true")
            for path, size, is_file in zip(paths, sizes, is_file_flags, strict=True)
        )

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def make_new_folder(self, parent: str, prefix: str) -> str:
        folder = self.qualified(f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder(folder)
        return folder

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
        folder = self.make_new_folder(parent, prefix)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` that is deleted when the context exits."""
        folder = self.make_new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._hadoop.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder without overwriting. Raise ``FileExistsError`` if ``target`` exists."""
        target_path = self._path(target)
        if self._hadoop.exists(target_path):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
