"""File system helpers that use the Hadoop FileSystem API to support any URI that Spark can read."""

from collections.abc import Sequence
from itertools import takewhile
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches anything."""
    return len(_glob_statuses(spark, pattern)) > 0


def list_visible_paths(spark: SparkSession, pattern: str) -> list[tuple[str, bool]]:
    """Return ``(path, is_folder)`` for each match, excluding the hidden names that Spark skips."""
    matches = (
        (str(status.getPath()), status.isDirectory())
        for status in _glob_statuses(spark, pattern)
    )
    return sorted(
        match for match in matches if not name_of(match[0]).startswith(("_", "."))
    )


def name_of(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def parent_path(path: str) -> str:
    """Return the path without its last component."""
    return path.rpartition("/")[0]


def list_newest_first(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob, most recently modified first."""
    statuses = sorted(
        _glob_statuses(spark, pattern), key=lambda status: -status.getModificationTime()
    )
    return [str(status.getPath()) for status in statuses]


def list_empty_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Return the URI and modification time, in epoch seconds, of each matching zero-byte file.

    Spark's readers return no rows for these files, even when only listing them.
    """
    statuses = (
        status
        for status in _glob_statuses(spark, pattern)
        if not status.getLen() and status.isFile()
    )
    return [
        (str(status.getPath().toUri()), status.getModificationTime() // 1000)
        for status in statuses
    ]


def root_depth(spark: SparkSession, pattern: str) -> int:
    """Return the depth of the deepest wildcard-free folder in a path or glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    parts = fs.makeQualified(hadoop_path).toUri().getPath().strip("/").split("/")
    literal_depth = len(
        list(takewhile(lambda part: not set(part) & set("*?[{"), parts))
    )
    return literal_depth - (literal_depth == len(parts) and fs.isFile(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return str(fs.makeQualified(hadoop_path))


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, folder).rstrip('/')}/"
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A temporary folder with a unique, random name.

    It is deleted on application exit, unless ``outlasts_failure`` is set to keep it for recovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        prefix: str,
        outlasts_failure: bool = False,
    ):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        if not outlasts_failure:
            self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()
