"""Job definitions: a database, settings and an ordered sequence of steps."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame

from tocsin.plans.views import Query, View
from tocsin.sinks.results import PREVIEW_ROWS
from tocsin.sinks.sink import Sink
from tocsin.sources.source import Source

if TYPE_CHECKING:
    from tocsin.plans.scope import Scope


@dataclass(frozen=True)
class Settings:
    """Runtime settings for a job.

    Attributes:
        time_zone: Time zone used for the job's dates and SQL time functions.
        early_results: Whether to update keyed tables while a window is still open. If disabled,
            and always for unkeyed tables, each window is written once, after it closes.
        trigger_seconds: Micro-batch trigger interval for live streams.
        idle_seconds: Idle timeout after which `RunningTotals` evicts a key. When set, streams
            with any other unbounded state are rejected.
        parallelism: Number of shuffle partitions. Existing checkpoints keep their original value.
        spark: Additional Spark configuration, applied to this job only.
    """

    time_zone: str = "UTC"
    early_results: bool = True
    trigger_seconds: int = 10
    idle_seconds: int | None = None
    parallelism: int | None = None
    spark: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class LocationFunction:
    """Register a SQL function for IP lookups in the `ranges` table, unless `name` is in use."""

    ranges: str
    name: str = "ip2location"


@dataclass(frozen=True)
class Insert:
    """Write a query's result to the sink `into`, matching columns by position.

    The checkpoint is stored under `name`, which defaults to the sink name.
    """

    into: str
    query: Query
    name: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name or self.into)


@dataclass(frozen=True)
class EachBatch:
    """Call `apply(df, scope, batch_id)` for each batch of a query's changed rows.

    `batch_id` is a string that identifies the batch. After a failure, the last batch is
    replayed with the same ID, so `apply` must be idempotent.
    """

    name: str
    query: Query
    apply: Callable[[DataFrame, Scope, str], None]


@dataclass(frozen=True)
class RunningTotals:
    """Maintain per-key aggregates in the sink `into`, evicting keys after the job's `idle_seconds`.

    Output columns are `keys` followed by `measures`; see `tocsin.streaming.idle.IdleTimeoutTotals`.
    """

    into: str
    query: Query
    keys: Sequence[str]
    measures: Mapping[str, Sequence[str]]
    time: str | None = None
    name: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name or self.into)


@dataclass(frozen=True)
class Show:
    """Write a query's full result, or each micro-batch, to Parquet and preview up to `rows` rows.

    Files are written under `folder`, which defaults to a new directory in shared storage.
    """

    query: Query
    name: str = "show"
    rows: int = PREVIEW_ROWS
    folder: str | None = None


Table = Source | Sink
Declaration = Table | View | LocationFunction
Output = Insert | EachBatch | RunningTotals | Show
Step = Declaration | Output


@dataclass(frozen=True)
class Job:
    """A job definition that can run in streaming or batch mode."""

    name: str
    database: str
    steps: Sequence[Step]
    settings: Settings = field(default_factory=Settings)

    def __post_init__(self) -> None:
        output_name_counts = Counter(output.name for output in self.outputs)
        for name in (self.name, self.database, *output_name_counts):
            if not re.fullmatch(r"\w[\w .-]*", name):
                raise ValueError(f"{name!r} cannot name a folder of saved state")
        for name, count in output_name_counts.items():
            if count > 1:
                raise ValueError(
                    f"{count} steps are named {name!r}; give each its own name"
                )

    @property
    def tables(self) -> list[Table]:
        return [step for step in self.steps if isinstance(step, Table)]

    @property
    def declarations(self) -> list[Declaration]:
        return [step for step in self.steps if isinstance(step, Declaration)]

    @property
    def sinks(self) -> list[Sink]:
        return [step for step in self.steps if isinstance(step, Sink)]

    @property
    def outputs(self) -> list[Output]:
        return [step for step in self.steps if isinstance(step, Output)]

    @property
    def views(self) -> list[View]:
        return [step for step in self.steps if isinstance(step, View)]

    @property
    def spark_settings(self) -> dict[str, str]:
        settings = {"spark.sql.session.timeZone": self.settings.time_zone}
        if self.settings.parallelism:
            settings["spark.sql.shuffle.partitions"] = str(self.settings.parallelism)
        for view in self.views:
            settings |= view.spark_settings
        return {**settings, **self.settings.spark}

    def with_settings(self, **overrides: Any) -> Job:
        return replace(self, settings=replace(self.settings, **overrides))
