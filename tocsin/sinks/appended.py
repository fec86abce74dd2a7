"""Append-only writes to file tables.

A stream records its files by batch ID in a commit log inside the table, and readers see only those
files. This gives exactly-once output but ties the table to one checkpoint. Spark would silently
skip batches from another checkpoint and hide files written by a batch job, so both are rejected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tocsin.sources.connectors import Files
from tocsin.storage import Folder

_COMMIT_LOG = "_spark_metadata"
# Marker file that links a table to its checkpoint by storing the same random token in both.
_PAIRING = "_pairing"


def append(files: Files, df: DataFrame) -> None:
    """Append a batch DataFrame to the table."""
    if Folder(df.sparkSession, files.path).has(_COMMIT_LOG):
        raise ValueError(
            f"a stream appends to {files.path}; give the batch a folder of its own"
        )
    writer = df.write.options(**files.write_options())
    writer.save(files.path, files.format, "append", list(files.partition_by))


def create_append_writer(
    files: Files, df: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Create a streaming append writer after verifying that the table matches `checkpoint`."""
    table_dir, checkpoint_dir = (
        Folder(df.sparkSession, path) for path in (files.path, checkpoint)
    )
    if not (checkpoint_dir.has(_PAIRING) or table_dir.names()):
        token = uuid.uuid4().hex
        for folder in (table_dir, checkpoint_dir):
            folder.write_text(_PAIRING, token)
    tokens = [
        folder.read_text(_PAIRING)
        for folder in (table_dir, checkpoint_dir)
        if folder.has(_PAIRING)
    ]
    if len(tokens) < 2 or tokens[0] != tokens[1]:
        raise ValueError(
            f"{files.path} does not go with the state at {checkpoint}: an appended file table"
            " and its stream's state can only start anew together"
        )
    writer = df.writeStream.format(files.format).options(
        path=files.path, **files.write_options()
    )
    return writer.partitionBy(*files.partition_by) if files.partition_by else writer
