"""Versioned output on any file system that the session can access.

Each write goes to a new `version-<number>` folder, and readers use the latest committed version.
A rerun therefore replaces a result atomically, a failed run leaves the previous result in place,
and nothing is ever deleted. Cleanup of old versions is left to the storage retention policy.
"""

import logging
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

FINISHED_MARK = "_SUCCESS"
VERSION_PREFIX = "version-"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    return bool(matching(spark, path))


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the folder for the next version of `path`."""
    versions = [
        int(match.rpartition(VERSION_PREFIX)[2])
        for match in matching(spark, f"{path}/{VERSION_PREFIX}*")
    ]
    return f"{path}/{VERSION_PREFIX}{max(versions, default=0) + 1:06}"


def get_current_versions(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Map the base name of each path matching `pattern` to the folder of its latest committed version."""
    markers = matching(spark, f"{pattern}/{VERSION_PREFIX}*/{FINISHED_MARK}")
    return {
        marker.split("/")[-3]: marker.removesuffix(f"/{FINISHED_MARK}")
        for marker in markers
    }


def get_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest committed version of `path`, or None if there is none."""
    return next(iter(get_current_versions(spark, path).values()), None)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create the empty `_SUCCESS` file that marks a committed write, since Spark may be configured to skip it."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{FINISHED_MARK}")
    fs.createNewFile(hadoop_path)
    log.info("Stored %s", folder)


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    with closing(fs.create(temp_path)) as stream:
        stream.write("\n".join(lines).encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not store {path}.")


def read_lines(spark: SparkSession, path: str) -> list[str] | None:
    """Return the lines of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Create `folder` if needed and resolve its URI, for tools without Spark's default file system and mount tables."""
    fs, hadoop_path = _get_fs_and_path(spark, str(folder))
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
