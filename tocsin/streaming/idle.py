"""Running aggregates that expire idle keys to keep state bounded."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    current_timestamp,
    expr,
    lit,
    struct,
    unix_seconds,
    when,
)

from tocsin.functions.times import window_start
from tocsin.sinks.keyed import KeyedParquetTable, PrimaryKey
from tocsin.storage import cached
from tocsin.streaming.upkeep import LAST_BATCH
from tocsin.streaming.windows import WATERMARK_DELAY_KEY

# The partial aggregates each function needs, and the functions that merge them.
_PARTIAL_AGGREGATES = {
    "count": ["count"],
    "sum": ["sum"],
    "min": ["min"],
    "max": ["max"],
    "avg": ["sum", "count"],
}
_MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}


class IdleTimeoutTotals:
    """Per-key running aggregates that reset after more than `idle_seconds` of inactivity.

    `measures` maps an output column to "count", "sum", "min", "max" or "avg" and a SQL expression,
    e.g. `{"errors": ("count", "1")}`. Inactivity is measured on the event-time column `time`, or
    in processing time if none is given.

    Pass batches of the `records` DataFrame to `add`. Streaming input requires a `state_path`,
    where totals for active keys are stored in a keyed table. Compaction evicts idle keys.
    """

    def __init__(
        self,
        events: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, Sequence[str]],
        idle_seconds: int,
        time: str | None = None,
        state_path: str | None = None,
    ) -> None:
        if unsupported := {func for func, _ in measures.values()} - set(
            _PARTIAL_AGGREGATES
        ):
            raise ValueError(f"cannot aggregate by {', '.join(sorted(unsupported))}")
        self._measures = measures
        self._idle_seconds = idle_seconds
        delay_ms = (
            events.schema[time].metadata.get(WATERMARK_DELAY_KEY, 0) if time else 0
        )
        self._memory_seconds = idle_seconds + delay_ms // 1000
        self._parts = {"first_seen": ("min", "seen"), "last_seen": ("max", "seen")} | {
            f"{partial_func}_{i}": (partial_func, f"value_{i}")
            for i, (func, _) in enumerate(measures.values())
            for partial_func in _PARTIAL_AGGREGATES[func]
        }
        # In streaming, current_timestamp() is the batch timestamp and is stable across replays.
        self.records = events.select(
            struct(*keys).alias("key"),
            unix_seconds(time or current_timestamp()).alias("seen"),
            *(
                expr(sql).alias(f"value_{i}")
                for i, (_, sql) in enumerate(measures.values())
            ),
        ).filter("seen IS NOT NULL")
        self._state = None
        if events.isStreaming:
            schema = self._slots(self.records).withColumn(LAST_BATCH, lit("")).schema
            self._state = KeyedParquetTable(
                events.sparkSession, state_path, schema, PrimaryKey(["key"])
            )

    def add(
        self, publish: Callable[[DataFrame], None], batch_df: DataFrame, batch_id: str
    ) -> None:
        """Aggregate a batch and `publish` the updated keys and measures, unless already applied."""
        partials_df = self._slots(batch_df)
        if not self._state:
            publish(self._results(self._folded(partials_df)))
            return
        max_last_seen, is_replay = (
            self._state.versions()
            .agg(F.max("last_seen"), bool_or(F.col(LAST_BATCH) == batch_id))
            .first()
        )
        if is_replay:
            return
        if max_last_seen is None:
            self._save(publish, partials_df, batch_id, lit(True))
            return
        is_active = F.col("last_seen") >= max_last_seen - self._memory_seconds
        with cached(partials_df):
            state_df = self._state.lookup(partials_df.select("key"), is_active).drop(
                LAST_BATCH
            )
            self._save(publish, partials_df.unionByName(state_df), batch_id, is_active)

    def _save(
        self,
        publish: Callable[[DataFrame], None],
        partials_df: DataFrame,
        batch_id: str,
        is_active: Column,
    ) -> None:
        """Publish results, then upsert state, so a batch is only marked applied once published."""
        with cached(self._folded(partials_df)) as totals_df:
            publish(self._results(totals_df))
            self._state.upsert(
                totals_df.withColumn(LAST_BATCH, lit(batch_id)),
                unique=True,
                keep=is_active,
            )

    def _slots(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate by key and time bucket. No gap within a bucket can exceed the timeout."""
        bucket = window_start("seen", self._idle_seconds + 1).alias("slot")
        aggs = (
            expr(f"{func}({col}) AS {name}")
            for name, (func, col) in self._parts.items()
        )
        return df.groupBy("key", bucket).agg(*aggs).drop("slot")

    def _folded(self, df: DataFrame) -> DataFrame:
        """Merge each key's partial aggregates since its most recent idle timeout."""
        key_window = Window.partitionBy("key")
        preceding = key_window.orderBy("first_seen").rowsBetween(
            Window.unboundedPreceding, -1
        )
        reset_time = when(F.col("pause") > self._idle_seconds, F.col("first_seen"))
        merge_exprs = (
            expr(f"{_MERGE_FUNCTIONS[func]}({name})")
            .cast(df.schema[name].dataType)
            .alias(name)
            for name, (func, _) in self._parts.items()
        )
        return (
            df.withColumn(
                "pause", F.col("first_seen") - F.max("last_seen").over(preceding)
            )
            .withColumn("restart", F.max(reset_time).over(key_window))
            .filter("restart IS NULL OR first_seen >= restart")
            .groupBy("key")
            .agg(*merge_exprs)
        )

    def _results(self, totals_df: DataFrame) -> DataFrame:
        measure_exprs = (
            expr(
                f"try_divide(sum_{i}, count_{i})" if func == "avg" else f"{func}_{i}"
            ).alias(name)
            for i, (name, (func, _)) in enumerate(self._measures.items())
        )
        return totals_df.select("key.*", *measure_exprs)
