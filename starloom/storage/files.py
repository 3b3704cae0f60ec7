"""Lightweight metadata operations on any file system that the session can read."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._make_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(self._make_path(path)).toString()

    def create(self, subfolder: str = "") -> None:
        """Create the directory, or ``subfolder`` under it, if it does not exist."""
        self._fs.mkdirs(self._path(subfolder))

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry ``name`` under it, exists."""
        return self._fs.exists(self._path(name))

    def require(self) -> Folder:
        """Return this directory or raise if missing, so a mistyped source is not read as empty."""
        if not self.exists():
            raise FileNotFoundError(f"there is no folder {self.uri}")
        return self

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of the directory or ``subfolder``; empty if missing."""
        if not self.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(subfolder))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str = "") -> None:
        """Atomically create a small text file. Fail if it already exists."""
        temp_path = self._path(f"{name}.draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def _path(self, name: str):
        return self._make_path(f"{self.uri}/{name}")


class ManagedFolder(Folder):
    """A uniquely named directory under ``parent``. Jobs may only delete managed directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")

    def hand_over(self, destination: Folder) -> None:
        """Move all entries to ``destination`` on the same file system. Names must not collide."""
        for name in self.names():
            if not self._fs.rename(self._path(name), destination._path(name)):
                raise OSError(
                    f"could not move {name} from {self.uri} to {destination.uri}"
                )

    def remove(self) -> None:
        self._fs.delete(self._path(""), True)
