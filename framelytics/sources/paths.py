"""Filesystem helpers for any storage accessible through the session's Hadoop configuration."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path accessible to every executor. Intended for folders and small control files, not for data."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{child}")

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def child_names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._path)
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes, overwrite: bool = False) -> None:
        stream = self._fs.create(self._path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: SharedPath) -> bool:
        """Rename this folder to ``target``. If the target exists, leave the folder in place and return False."""
        if target.exists():
            return False
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
        # If the target was created concurrently, Hadoop moved this folder into it, so roll that back.
        nested_path = target / self._path.getName()
        return not (nested_path.exists() and nested_path.rename_to(self))


class ManagedFolder(SharedPath):
    """A new folder with a random name. This is the only kind of path the library can delete."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._path)
