"""Directory operations and small JSON file I/O using the session's Hadoop file systems."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


class Files:
    """Wrapper for the file system that contains ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a folder."""
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path or glob, or 0 if none match."""
        statuses = self._system.globStatus(self._path(path)) or []
        return sum(
            self._system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI, with ``.`` and ``..`` resolved."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        if not self._system.mkdirs(self._path(folder)):
            raise OSError(f"Could not create {folder}")

    def make_temporary_folder(self, parent: str) -> str:
        """Create a temporary folder under ``parent`` that is deleted on application exit."""
        folder = join(parent, f"worklens-scratch-{uuid.uuid4().hex}")
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    def remove_own(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders named and created by this run."""
        self._system.delete(self._path(folder), True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, value: Any) -> None:
        """Write JSON to a hidden temp file and rename it, so readers never see a partial write."""
        temp_path = join(path.rpartition("/")[0], f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(value, indent=1, default=str).encode())
        finally:
            stream.close()
        self.rename(temp_path, path)


def require_path_under_root(spark: SparkSession, path: str, root: str) -> None:
    """Raise ``ValueError`` if the path is outside the root folder."""
    path_uri, root_uri = (
        Files(spark, p).qualified(str(p)).rstrip("/") for p in (path, root)
    )
    if not f"{path_uri}/".startswith(f"{root_uri}/"):
        raise ValueError(f"The path {path} lies outside the root folder {root}")
