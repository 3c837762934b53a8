"""Storage-agnostic path utilities backed by Spark's Hadoop FileSystem API."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path. Intended only for path operations and small metadata files."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def full_uri(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        entries = self._fs.globStatus((self / pattern)._path)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def add_file(self, name: str, content: bytes) -> None:
        """Atomically create a file in this folder by writing a temporary file and renaming it."""
        temp_file = self / f"_draft-{uuid4().hex}"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if target.exists() or not self._fs.rename(temp_file._path, target._path):
            raise FileExistsError(f"another writer has made {target.uri}")


class NumberedFiles:
    """A folder of files numbered sequentially from 1.

    The folder is listed once per process; newer files are then discovered with existence checks.
    """

    _last_seen: ClassVar[dict[str, int]] = {}

    def __init__(self, folder: Location, suffix: str):
        self._folder, self._suffix = folder, suffix

    def last_number(self) -> int:
        """Return the highest file number, or 0 if there are no files."""
        number = self._last_seen.get(self._folder.uri)
        if number and self._file(number).exists():
            while self._file(number + 1).exists():
                number += 1
        else:
            name = self._folder.last_name(f"*{self._suffix}") or "0"
            number = int(name.removesuffix(self._suffix))
        self._last_seen[self._folder.uri] = number
        return number

    def read(self, number: int) -> bytes:
        return self._file(number).read_bytes()

    def add(self, number: int, content: bytes) -> None:
        self._folder.add_file(self._name(number), content)

    def earlier_paths(self) -> list[str]:
        names = [name for name in self._folder.names() if name.endswith(self._suffix)]
        return [(self._folder / name).uri for name in names[:-1]]

    def _name(self, number: int) -> str:
        return f"{number:010d}{self._suffix}"

    def _file(self, number: int) -> Location:
        return self._folder / self._name(number)


class TemporaryFolder(Location):
    """A uniquely named temporary folder. This library never deletes any other kind of path.

    The folder is deleted when Spark exits, unless it has already been removed.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid4().hex}").uri)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
