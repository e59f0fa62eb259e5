"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
import re
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

# Names of Spark output and txnlake markers, and of the metadata that writers and uploaders leave next to data files.
_OUTPUT_NAME_PATTERN = re.compile(
    r"part-\d+-.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc|_txnlake"
)
_METADATA_NAME_PATTERN = re.compile(
    r"_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc|_spark_metadata"
)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Location:
    """A file or folder path. Use `location / "name"` to get a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob, relative to this folder.

        Paths are fetched from the JVM as a single string, since a table can have a million files.
        """
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        statuses = self._resolve()[0].globStatus(
            hadoop.Path(f"{literal_pattern(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        jvm_paths = self.spark._jvm.scala.Predef.genericWrapArray(
            hadoop.FileUtil.stat2Paths(statuses)
        )
        joined_paths = jvm_paths.mkString("\0")
        return sorted(
            "/".join(path.split("/")[-pattern.count("/") - 1 :])
            for path in joined_paths.split("\0")
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        return self.matches("*")

    def descendants(self) -> list[str]:
        """Recursively list the relative paths of all files and folders."""
        paths, pattern = [], "*"
        while level_paths := self.matches(pattern):
            paths = paths + level_paths
            pattern = f"{pattern}/*"
        return paths

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def touch(self) -> None:
        """Create an empty marker file."""
        fs, path = self._resolve()
        fs.create(path, True).close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write a small JSON file, such as a manifest."""
        self.write_bytes(json.dumps(value, indent=2).encode())

    def read_json(self) -> Any:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


class OwnedFolder(Location):
    """A temporary folder created by the current run. The library never deletes any other kind of folder."""

    def create(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder immediately. This is a no-op unless it was created by `create`."""
        fs, path = self._resolve()
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)


@dataclass(frozen=True)
class Manifest:
    """A small, atomically updated JSON document. Each version is a new file, so history is preserved."""

    folder: Location

    def read(self) -> dict:
        """Return the latest version, or an empty dict if there is none."""
        versions = self.folder.matches("*.json")
        return (self.folder / versions[-1]).read_json() if versions else {}

    def write(self, content: dict) -> None:
        """Commit a new version. Concurrent writers are not supported."""
        temp_file = self.folder / f"{uuid.uuid4().hex}.draft"
        temp_file.write_json(content)
        latest_version = max(
            (int(name.removesuffix(".json")) for name in self.folder.matches("*.json")),
            default=0,
        )
        temp_file.move_to(self.folder / f"{latest_version + 1:010}.json")


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return `path` if it is absent, empty or holds only earlier Spark output; otherwise raise `FileExistsError`.

    Spark's overwrite mode empties its target, so a mistyped path must be caught first. Every entry is checked.
    """
    folder = Location(spark, path)
    if folder.exists() and not folder.is_folder():
        raise FileExistsError(f"{path} is a file; not replacing it")
    entries = folder.descendants()
    parents = {entry.rpartition("/")[0] for entry in entries}
    for entry in entries:
        parts = entry.split("/")
        if not any(map(_OUTPUT_NAME_PATTERN.fullmatch, parts)):
            if "=" not in parts[-1] or not (
                entry in parents or (folder / entry).is_folder()
            ):
                raise FileExistsError(
                    f"{path} holds '{entry}', which no earlier run wrote; not replacing it"
                )
    return path


def list_hidden_entries(spark: SparkSession, path: str) -> list[str]:
    """List entries under `path` that may contain data but that Spark skips because of a leading `_` or `.`."""
    hidden_entries = []
    for entry in Location(spark, path).descendants():
        *parent_parts, name = entry.split("/")
        if (
            name[0] in "_."
            and not _METADATA_NAME_PATTERN.fullmatch(name)
            and not any(part[0] in "_." for part in parent_parts)
        ):
            hidden_entries.append(entry)
    return hidden_entries
