"""Versioned dataset directories with atomic replacement.

Spark's overwrite mode deletes the old output before writing the new one, so a failed rerun leaves no data
and a mistyped path is wiped. Writers here add a version subdirectory (`v000001`, `v000002`, ...) and readers
use the latest committed version. A rerun therefore replaces the dataset atomically and never deletes files from
earlier runs. Directories written by other tools have no version subdirectories and are read directly.

Use `DatasetSnapshot` for a directory that other tools can read directly from its root path.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrameWriter, SparkSession

_VERSION_PATTERN = re.compile(r"v[0-9]{6}")
_SUCCESS_MARKER = "_SUCCESS"


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the direct children of `directory`, or an empty list if it is a file or missing."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.isDirectory(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under a path or glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path) or []
    )


def find_latest_versions(spark: SparkSession, pattern: str) -> list[str]:
    """Return the latest committed version directory of each dataset matching a path or glob pattern."""
    fs, marker_glob = _get_fs_and_path(
        spark, f"{pattern}/v{'[0-9]' * 6}/{_SUCCESS_MARKER}"
    )
    version_dirs = sorted(
        status.getPath().getParent().toString()
        for status in fs.globStatus(marker_glob) or []
    )
    return list(
        {
            version_dir.rpartition("/")[0]: version_dir for version_dir in version_dirs
        }.values()
    )


def resolve_data_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Resolve a path or glob pattern to the paths to read, using the latest version of each versioned dataset."""
    latest_dirs = {
        version_dir.rpartition("/")[0]: version_dir
        for version_dir in find_latest_versions(spark, pattern)
    }
    if not latest_dirs:
        return [pattern]
    fs, path = _get_fs_and_path(spark, pattern)
    dataset_paths = sorted(
        status.getPath().toString() for status in fs.globStatus(path)
    )
    return [
        latest_dirs.get(dataset_path, dataset_path) for dataset_path in dataset_paths
    ]


def replace(
    spark: SparkSession, dataset_path: str, write_fn: Callable[[str], None]
) -> str:
    """Write the next version of the dataset with `write_fn`, commit it and return its directory."""
    versions = [
        int(name[1:])
        for name in list_names(spark, dataset_path)
        if _VERSION_PATTERN.fullmatch(name)
    ]
    version_dir = f"{dataset_path}/v{max(versions, default=0) + 1:06d}"
    write_fn(version_dir)
    fs, marker_path = _get_fs_and_path(spark, f"{version_dir}/{_SUCCESS_MARKER}")
    fs.createNewFile(marker_path)
    return version_dir


class DatasetSnapshot:
    """A new directory holding one snapshot of a table as a plain dataset, without version subdirectories.

    Each snapshot replaces the previous one. Only data files written by this instance are deleted, and only after
    the new files are complete. A non-empty directory is rejected.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        if list_names(spark, output_dir):
            raise FileExistsError(f"{output_dir} is not empty; publish to a new folder")
        self._spark, self._folder = spark, output_dir
        self._own_files = []

    def publish(self, writer: DataFrameWriter) -> None:
        """Write a snapshot to a staging directory that readers ignore, then replace the published files."""
        staging_dir = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        writer.save(staging_dir)
        fs, staging_path = _get_fs_and_path(self._spark, staging_dir)
        file_iter = fs.listFiles(staging_path, True)
        staging_prefix = fs.makeQualified(staging_path).toString()
        staged_files = []
        while file_iter.hasNext():
            staged_files.append(file_iter.next().getPath())
        while self._own_files:
            fs.delete(self._own_files.pop(), False)
        for path in (
            file for file in staged_files if file.getName() != _SUCCESS_MARKER
        ):
            _, target = _get_fs_and_path(
                self._spark, self._folder + path.toString().removeprefix(staging_prefix)
            )
            if not (fs.mkdirs(target.getParent()) and fs.rename(path, target)):
                raise OSError(f"could not publish {target}")
            self._own_files.append(target)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location, since PySpark has no file listing API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
