"""Directory listings and small metadata file I/O on any file system supported by Spark's Hadoop client."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopPath:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves identically on every executor."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the :meth:`qualified` path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file in this directory, or an empty dict if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else ()
        return {
            status.getPath().getName(): status.getLen()
            for status in statuses
            if status.isFile()
        }

    def leaves(self, subpath: str = "") -> list[str]:
        """Recursively list files and empty directories relative to this path, optionally limited to ``subpath``.

        Each depth level is listed in one call and returned as one string to avoid a Py4J round trip per file.
        """
        jvm = self._spark._jvm
        root = self.qualified().rstrip("/")
        hadoop = jvm.org.apache.hadoop
        relative_paths = {subpath}
        pattern = escape_glob(f"{root}/{subpath}".rstrip("/"))
        while statuses := self._fs.globStatus(
            hadoop.fs.Path(pattern := f"{pattern}/*")
        ):
            joined_paths = jvm.scala.Predef.genericWrapArray(
                hadoop.fs.FileUtil.stat2Paths(statuses)
            ).mkString("\0")
            relative_paths.update(
                path[len(root) + 1 :] for path in joined_paths.split("\0")
            )
        return sorted(
            relative_paths - {path.rpartition("/")[0] for path in relative_paths}
        )

    def move_into(self, target_dir: HadoopPath) -> None:
        """Move this file into ``target_dir``, which must not already contain a file with the same name."""
        self.rename_to(target_dir / self.name)

    def rename_to(self, target: HadoopPath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}.")

    def read_json(self) -> Any:
        if not self.exists():
            raise FileNotFoundError(self._text)
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Atomically write ``content`` as JSON. The file must not already exist."""
        temp_file = HadoopPath(
            self._spark, f"{self._text.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self._text)


class NewFolder(HadoopPath):
    """A uniquely named directory created under ``parent`` on construction, so it holds only this run's output."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self._text)
        self._fs.mkdirs(self._path)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class TemporaryFolder(NewFolder):
    """A new directory that is deleted when the Spark application exits, unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._fs.deleteOnExit(self._path)
