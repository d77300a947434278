"""File system utilities (listing, moving, small-file I/O) for HDFS, object stores and local disks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def signature(spark: SparkSession, path: str) -> str | None:
    """Return a fingerprint that changes when data files are added, removed or rewritten, or None for a missing path."""
    if not exists(spark, path):
        return None
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    count, digest = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{qualify_path(spark, path)} {count} {digest}"


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    filesystem, target_path = _resolve_hadoop_path(spark, target)
    # Hadoop would move the source into an existing folder instead of failing.
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a temporary folder at ``path``, which must not already exist, and delete it on exit."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no file system API of its own."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
