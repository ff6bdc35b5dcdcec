"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def join(root: str, *parts: str) -> str:
    """Join path segments onto a root folder, which may be a URI."""
    return "/".join([root.rstrip("/"), *parts])


def validate_label(label: str) -> str:
    """Return the label, or raise ValueError if it is not safe to use in a file name."""
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(f"{label!r} must consist of letters, digits, '_', '.' and '-'")
    return label


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a path or glob."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob."""
    return count_matches(spark, pattern) > 0


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Creation is atomic, so the file can serve as a completion marker."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, True).close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file. A crash may truncate it, so write a marker file afterwards."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(json.dumps(content).encode()))


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by :func:`write_json`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a folder that this application just created for deletion on exit."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that the current run just wrote."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def sibling_path(spark: SparkSession, path: str, pattern: str) -> str:
    """Return a sibling of ``path``, substituting its base name for ``{}`` in the pattern."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return join(parent, pattern.format(name))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_disjoint_paths(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise if the output contains or is inside an input, as overwriting it would destroy data.

    Inputs may be globs. Only path segments are compared, so no directory listing is needed.
    """
    glob = spark._jvm.org.apache.hadoop.fs.GlobPattern
    output_parts = qualify_path(spark, output).rstrip("/").split("/")
    for input_path in inputs:
        input_parts = qualify_path(spark, input_path).rstrip("/").split("/")
        if all(
            glob(part).matches(name) for part, name in zip(input_parts, output_parts)
        ):
            raise ValueError(f"output {output} overlaps input {input_path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
