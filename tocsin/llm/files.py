"""File I/O for formats that Spark has no writer for, on any filesystem that pyarrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tocsin.storage import Folder


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder. Raise `FileExistsError` if it exists and is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make(".")
    return folder


def task_file_name(suffix: str) -> str:
    """Return the current task's file name, which is stable across retries and sorts by partition."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites it."""
    filesystem, path = _resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe=punctuation))
