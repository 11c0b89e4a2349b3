"""Folder operations and atomic writes on any Hadoop file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from itertools import count
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from millwright.errors import ConcurrentWriteError, InputError

COMMIT = "commit"


class Folder:
    """A path with file system operations that the DataFrame API lacks. None of them deletes committed data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        """Return whether the path, or the named entry under it, exists."""
        return self._files.exists(self._entry(name))

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location wherever a job runs."""
        return self._files.makeQualified(self._root).toString()

    def require(self) -> str:
        """Return the path, raising ``InputError`` if it does not exist."""
        if not self.exists():
            raise InputError(f"Input not found: {self.path}")
        return self.path

    def read_json(self, name: str) -> Any:
        """Read a small JSON metadata file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, name: str, content: Any) -> None:
        """Create a small JSON metadata file."""
        with closing(self._files.create(self._entry(name), False)) as stream:
            stream.write(bytearray(json.dumps(content).encode()))

    def size_bytes(self) -> int:
        """Return the total size of all files under the path."""
        return self._files.getContentSummary(self._root).getLength()

    def last_commit(self) -> int:
        """Return the latest commit version, or 0 if none. Versions are contiguous, so no listing is needed."""

        def is_unused(version: int) -> bool:
            return not self._files.exists(self._hadoop_path(self.commit_path(version)))

        upper_bound = next(
            2**exponent for exponent in count() if is_unused(2**exponent)
        )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def commit_path(self, version: int) -> str:
        """Return the path of a commit's folder, zero-padded so that names sort in version order."""
        return f"{self.path}/{COMMIT}={version:09d}"

    def new_commit(self, version: int) -> AbstractContextManager[Folder]:
        """Stage and atomically publish a commit. See ``new_folder``."""
        return self.new_folder(self.commit_path(version))

    @contextmanager
    def new_folder(self, path: str) -> Iterator[Folder]:
        """Yield a hidden staging folder and publish it with an atomic rename on success.

        Readers never see partial output, and only one concurrent writer to a path succeeds. A failed
        write deletes its staging folder.
        """
        staging = Folder(self._spark, f"{self.path}/_pending-{uuid.uuid4().hex}")
        try:
            yield staging
            self._publish(staging, path)
        except Exception:
            self._files.delete(staging._root, True)
            raise

    def _publish(self, staging: Folder, path: str) -> None:
        jvm = self._spark._jvm
        target = self._hadoop_path(path)
        # FileSystem.rename would move the folder into an existing target; FileContext fails instead.
        file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        option_type = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        empty_options = self._spark.sparkContext._gateway.new_array(option_type, 0)
        try:
            file_context.getFileContext(
                self._files.getUri(), self._files.getConf()
            ).rename(staging._root, target, empty_options)
        except Py4JJavaError as error:
            if self._files.exists(target):
                raise ConcurrentWriteError(
                    f"Another job wrote {path} first."
                ) from error
            raise

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
