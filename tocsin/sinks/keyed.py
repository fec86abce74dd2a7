"""Merge-on-read upserts for Parquet, which has no MERGE.

Each upsert writes a new segment directory, and readers deduplicate by primary key. Writes are
therefore idempotent, and their cost depends on the batch size rather than the table size. Small
segments are compacted periodically so that readers open only a few.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, lit
from pyspark.sql.types import StructType

from tocsin.functions.sqltext import quoted
from tocsin.operators.joins import filter_by_keys
from tocsin.operators.ranking import first_per_key
from tocsin.sources.schemas import columns_sql
from tocsin.storage import Folder

# Tombstone column: upserting a row with this set to true deletes its key.
DELETED = "_deleted"
_WRITE_SEQUENCE = "_write"

MAX_OPEN_FOLDERS = 8
# How long a query may keep reading segments that compaction has replaced.
READER_GRACE_SECONDS = 3_600


@dataclass(frozen=True)
class PrimaryKey:
    """A table's key columns and the rule for resolving duplicate keys.

    The row with the highest `version` is kept (the lowest, with `keep_oldest`), and null versions
    rank last. If versions tie or there are no version columns, the last write wins.
    """

    columns: Sequence[str]
    version: Sequence[str] = ()
    keep_oldest: bool = False

    def winners(self, rows: DataFrame, tie_break: Column | None = None) -> DataFrame:
        """Deduplicate `rows` by key, ordering by version and then by `tie_break`."""
        direction = asc_nulls_last if self.keep_oldest else desc_nulls_last
        order = [direction(quoted(name)) for name in self.version]
        keys = [quoted(name) for name in self.columns]
        if tie_break is not None:
            order.append(tie_break)
        return first_per_key(rows, keys, order or keys)


class _Segment(NamedTuple):
    """A directory holding the merged result of the writes numbered `first` through `last`."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"writes-{self.first:010d}-{self.last:010d}"


class KeyedParquetTable:
    """A Parquet table with a primary key. Supports a single writer and concurrent readers."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: PrimaryKey
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._columns = (
            f"{columns_sql(schema)}, {DELETED} BOOLEAN, {_WRITE_SEQUENCE} BIGINT"
        )
        self._key = key
        self._replaced_at: dict[_Segment, float] = {}

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        segments = self._current(self._spans())
        return _drop_tombstones(self._outcome(self._stored(segments), segments))

    def lookup(self, keys: DataFrame, keep: Column | None = None) -> DataFrame:
        """Return the rows that match `keys` on a subset of the key columns and satisfy `keep`.

        Rows are filtered before deduplication, so only matching rows are shuffled.
        """
        segments = self._current(self._spans())
        rows = self._stored(segments, keep)
        return _drop_tombstones(
            self._outcome(filter_by_keys(rows, keys) if segments else rows, segments)
        )

    def versions(self) -> DataFrame:
        """Return all stored row versions, including superseded ones, without a shuffle."""
        return _drop_tombstones(self._stored(self._current(self._spans())))

    def replaced_folders(self) -> list[str]:
        """List the segment directories that new reads do not need, for a retention job to expire.

        A writer deletes only the segments it created, so those from earlier runs remain.
        """
        segments = self._spans()
        active = self._current(segments)
        latest_seq = active[0].last if active else 0
        return [
            self._folder / s.name
            for s in segments
            if s not in active and s.last < latest_seq
        ]

    def upsert(
        self, rows: DataFrame, unique: bool = False, keep: Column | None = None
    ) -> None:
        """Atomically insert or replace rows by key.

        Set `unique` to skip the deduplication shuffle when keys are already unique. If this write
        triggers compaction, rows that do not satisfy `keep` are dropped from the compacted segment.
        """
        write_seq = max((segment.last for segment in self._spans()), default=0) + 1
        segment = _Segment(write_seq, write_seq)
        rows = rows if unique else self._key.winners(rows)
        sequenced_rows = rows.withColumn(_WRITE_SEQUENCE, lit(write_seq).cast("long"))
        self._folder.write_table(segment.name, sequenced_rows)
        segments = self._spans()
        if any(other.first < write_seq < other.last for other in segments):
            raise RuntimeError(
                f"another job merged {self._folder.path} during this write; retry"
            )
        active = self._current(segments)
        if len(active) > MAX_OPEN_FOLDERS:
            self._merge(self._small_tail(active), keep)

    def _spans(self) -> list[_Segment]:
        matches = (
            re.fullmatch(r"writes-(\d+)-(\d+)", name) for name in self._folder.names()
        )
        return [_Segment(int(match[1]), int(match[2])) for match in matches if match]

    def _current(self, segments: Sequence[_Segment]) -> list[_Segment]:
        """Return the committed segments that compaction has not replaced, newest first."""
        active: list[_Segment] = []
        for segment in sorted(
            segments, key=lambda segment: (-segment.last, segment.first)
        ):
            is_replaced = active and segment.last >= active[-1].first
            if not is_replaced and self._folder.has_table(segment.name):
                active.append(segment)
        return active

    def _stored(
        self, segments: Sequence[_Segment], keep: Column | None = None
    ) -> DataFrame:
        paths = [self._folder / segment.name for segment in segments]
        rows = self._spark.read.schema(self._columns).parquet(*paths)
        return rows if keep is None else rows.filter(keep)

    def _outcome(self, rows: DataFrame, segments: Sequence[_Segment]) -> DataFrame:
        return (
            self._key.winners(rows, desc(_WRITE_SEQUENCE))
            if len(segments) > 1
            else rows
        )

    def _small_tail(self, active: Sequence[_Segment]) -> Sequence[_Segment]:
        """Select the newest segments to compact, stopping before one too large to merit a rewrite."""
        sizes = [self._folder.bytes_in(segment.name) for segment in active]
        count = 2
        while count < len(sizes) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return active[:count]

    def _merge(self, segments: Sequence[_Segment], keep: Column | None) -> None:
        compacted = self._outcome(self._stored(segments, keep), segments)
        self._folder.write_table(
            _Segment(segments[-1].first, segments[0].last).name, compacted
        )
        now = time.monotonic()
        self._replaced_at.update(dict.fromkeys(segments, now))
        for segment, replaced_at in list(self._replaced_at.items()):
            if now - replaced_at >= READER_GRACE_SECONDS:
                self._folder.discard_table(segment.name)
                del self._replaced_at[segment]


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(f"{DELETED} IS NOT TRUE").drop(DELETED, _WRITE_SEQUENCE)
