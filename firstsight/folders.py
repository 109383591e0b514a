"""Directory operations on any file system Spark supports, through the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import SparkSession

VERSION_PREFIX = "version="


def child_path(parent: str, name: str) -> str:
    """Return a path directly under ``parent``. Names come from rule files, so guard against path traversal."""
    if not name.strip("."):
        raise ValueError(f"{name!r} cannot name a folder")
    return f"{parent.rstrip('/')}/{quote(name, safe='=')}"


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def absolute_path(self) -> str:
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._location.suffix(f"/{name}"))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
        entries = self._file_system.listStatus(self._location) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def subfolders(self) -> list[str]:
        entries = self._file_system.listStatus(self._location)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def newest_versions(self) -> Iterator["Folder"]:
        """Yield the version subfolders, newest first. Each entry is fetched from the JVM lazily."""
        sorted_entries = self._file_system.globStatus(
            self._location.suffix(f"/{VERSION_PREFIX}*")
        )
        for index in reversed(range(len(sorted_entries))):
            yield Folder(
                self.spark, f"{self.path}/{sorted_entries[index].getPath().getName()}"
            )

    def next_version(self) -> "Folder":
        """Return the subfolder for the version after all existing ones, including incomplete ones."""
        latest = next(self.newest_versions(), None)
        version = int(latest.name.removeprefix(VERSION_PREFIX)) + 1 if latest else 1
        return Folder(self.spark, f"{self.path}/{VERSION_PREFIX}{version:09d}")

    def size(self) -> tuple[int, int]:
        """Return the total size in bytes and the file count, including subfolders."""
        summary = self._file_system.getContentSummary(self._location)
        return summary.getLength(), summary.getFileCount()

    def read_file(self, name: str) -> bytes:
        with closing(
            self._file_system.open(self._location.suffix(f"/{name}"))
        ) as stream:
            return bytes(stream.readAllBytes())

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(
            self._file_system.create(self._location.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(content)

    @contextmanager
    def temporary_subfolder(self) -> Iterator["Folder"]:
        """Create a subfolder with a unique random name and delete it on exit."""
        temp_folder = Folder(
            self.spark, child_path(self.path, f"run-{uuid.uuid4().hex}")
        )
        self._file_system.mkdirs(temp_folder._location)
        try:
            yield temp_folder
        finally:
            self._file_system.delete(temp_folder._location, True)

    def add_folder(self, name: str) -> None:
        self._file_system.mkdirs(self._location.suffix(f"/{name}"))

    def add_marker(self, name: str) -> None:
        self._file_system.createNewFile(self._location.suffix(f"/{name}"))
