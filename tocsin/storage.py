"""Utilities for working files on the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shared_root(spark: SparkSession) -> str:
    """Return the library's root directory under `spark.checkpoint.dir`.

    A checkpoint directory is required except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tocsin-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tocsin"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/scratch/{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write `frame` to Parquet and read it back, so it runs once and survives executor loss."""
    spark = frame.sparkSession
    path = scratch_path(spark, prefix)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for reuse and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


class Folder:
    """A directory on any Hadoop-compatible file system. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._hadoop_path(self / name)

    @property
    def is_local(self) -> bool:
        return self._files.getScheme() == "file"

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def bytes_in(self, name: str) -> int:
        return self._files.getContentSummary(self._child(name)).getLength()

    def make(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def write_table(self, name: str, df: DataFrame) -> None:
        """Write `df` to a new Parquet directory, failing if it already exists."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self / name, mode="errorifexists")
        self._own.add(name)

    def has_table(self, name: str) -> bool:
        """Return whether `write_table` completed, based on the `_SUCCESS` marker."""
        return self.has(f"{name}/_SUCCESS")

    def discard_table(self, name: str) -> None:
        """Delete a table directory only if this instance wrote it."""
        if name in self._own:
            self._files.delete(self._child(name), True)
            self._own.remove(name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
