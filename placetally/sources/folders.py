"""Utilities for the cluster file system and for working folders shared by all executors.

PySpark has no file system API, so this module calls Hadoop's through the JVM. No other module does.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_WILDCARDS = frozenset("*?[{\\")

# Matches non-hidden names that do not start with "part-", including shorter ones such as "par".
_NON_PART_FILE_GLOB = "{[!_.p]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_wildcards(spark: SparkSession, path: str) -> bool:
    """Check whether file listings and Spark readers would treat ``path`` as a glob pattern."""
    _, hadoop_path = _get_fs_and_path(spark, path)
    return not _WILDCARDS.isdisjoint(hadoop_path.toUri().getPath())


def has_non_part_files(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a file, or a folder with non-hidden entries besides part files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    non_part_glob = hadoop_path.suffix(f"/{_NON_PART_FILE_GLOB}")
    return fs.isFile(hadoop_path) or len(fs.globStatus(non_part_glob)) > 0


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def find_first_match(spark: SparkSession, pattern: str) -> str | None:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[0].getPath().toString() if matches else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def generate_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder. Data written there is not cleaned up."""
    return join_path(
        _get_shared_folder(spark), f"placetally-{label}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a newly generated path."""
    return str(output_dir) if output_dir else generate_folder_path(spark, "output")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder for intermediate tables and delete it when the context exits."""
    folder = generate_folder_path(spark, label)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="placetally-"))
    return sc.getCheckpointDir()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
