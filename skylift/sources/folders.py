"""File operations used by tables, on any Hadoop-compatible file system."""

from __future__ import annotations

import contextlib
import copy
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_STAGE_PREFIX = "stage_"

# Staging marker files. Spark's _SUCCESS marker is unreliable because some clusters disable it.
_COMPLETE_MARKER = "complete"
_RECOVERED_MARKER = "recovered"


class Folder:
    """A path on the session's Hadoop file system. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified = self._new_path(path)
        self._files = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified)

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._files.globStatus((self / pattern)._path))

    def entries(self, pattern: str) -> Iterator[str]:
        """Yield the entries that match a glob pattern, as paths relative to this directory."""
        for match in self._files.globStatus((self / pattern)._path) or []:
            yield "/".join(
                match.getPath().toString().split("/")[-1 - pattern.count("/") :]
            )

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._files.create(self._path).close()

    def move_into(self, target: Folder, pattern: str, prefix: str) -> set[str] | None:
        """Move matching files to the same relative paths under ``target``, prefixing their names.

        Returns the subdirectories that received files, or None if the whole directory was renamed.
        If interrupted, calling it again moves the remaining files.
        """
        if (
            not prefix
            and not target.exists()
            and self._files.rename(self._path, target._path)
        ):
            return None
        subdirs = set()
        for entry in self.entries(pattern):
            subdir, _, name = f"./{entry}".rpartition("/")
            if subdir not in subdirs:
                self._files.mkdirs((target / subdir)._path)
                subdirs.add(subdir)
            destination = target / f"{subdir}/{prefix}{name}"
            if not self._files.rename((self / entry)._path, destination._path):
                raise OSError(f"Couldn't move {self / entry} to {destination}")
        return {subdir.removeprefix("./") for subdir in subdirs}

    @contextlib.contextmanager
    def temporary(self, name: str) -> Iterator[Folder]:
        """Create a temporary subdirectory that is deleted on success and retained on failure."""
        temp_dir = self / name
        if temp_dir.exists():
            raise FileExistsError(str(temp_dir))
        self._files.mkdirs(temp_dir._path)
        yield temp_dir
        # Delete the marker first so a partially deleted directory is never treated as complete.
        self._files.delete((temp_dir / _COMPLETE_MARKER)._path, False)
        self._files.delete(temp_dir._path, True)

    @contextlib.contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Write ``df`` to a temporary staging directory and yield a DataFrame that reads from it.

        After a failure or crash, the staged data can be recovered with ``abandoned_stages``.
        """
        with self.temporary(f"{_STAGE_PREFIX}{uuid.uuid4().hex}") as staging_dir:
            df.write.parquet(str(staging_dir / "rows"))
            (staging_dir / _COMPLETE_MARKER).touch()
            yield self._spark.read.schema(df.schema).parquet(str(staging_dir / "rows"))

    def abandoned_stages(self) -> Iterator[DataFrame]:
        """Yield each fully staged dataset left by an earlier run, then mark it as recovered."""
        for name in self.entries(f"{_STAGE_PREFIX}*"):
            staging_dir = self / name
            if (staging_dir / _COMPLETE_MARKER).exists() and not (
                staging_dir / _RECOVERED_MARKER
            ).exists():
                yield self._spark.read.parquet(str(staging_dir / "rows"))
                (staging_dir / _RECOVERED_MARKER).touch()
