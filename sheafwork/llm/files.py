"""Binary file I/O on shared storage for Spark tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from sheafwork.sources.folders import Folder


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an output folder, raising ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder.uri().rstrip("/")


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success.

    Task retries are idempotent because they write the same bytes to the same path. Temporary files
    left by failed tasks have a leading dot, so Spark's readers ignore them.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
