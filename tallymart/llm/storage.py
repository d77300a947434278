"""Shared storage access from Spark tasks via Arrow, which supports HDFS, object stores and mounted file systems."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


@contextmanager
def private_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory for one task attempt and delete it on exit. Each retry gets a new directory."""
    filesystem, path = resolve_filesystem(f"{parent}/{uuid.uuid4().hex}")
    filesystem.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, filesystem)
    finally:
        filesystem.delete_dir(path)
