"""File system operations that Spark's readers and writers do not provide. None of them deletes data."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Join path or URI segments."""
    return "/".join([root.rstrip("/"), *parts])


def name(location: str) -> str:
    """Return the last segment of a path."""
    return location.rstrip("/").rpartition("/")[2]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def from_uri(uri: str) -> str:
    """Decode a percent-encoded URI, as Spark reports for a row's source file, into a path."""
    return unquote(uri)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path is an existing file rather than a directory."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isFile(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a Hadoop glob."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parent directories as needed. ``target`` must not exist."""
    file_system, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def swap_in(spark: SparkSession, source: str, target: str, kept_as: str) -> None:
    """Rename a directory to ``target``, first moving any existing target to the backup path ``kept_as``."""
    if exists(spark, target):
        move(spark, target, kept_as)
    move(spark, source, target)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory to a new path."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    if not file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    ):
        raise OSError(f"Could not copy {source} to {target}")


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.createNewFile(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary path and renaming it."""
    temp_location = join(location.rpartition("/")[0], f"_{uuid.uuid4().hex}")
    file_system, path = _get_fs_and_path(spark, temp_location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_location, location)


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
