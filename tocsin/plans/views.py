"""View steps: named queries, optionally applying an operator that Spark SQL does not provide."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING, ClassVar

from pyspark.sql import DataFrame

from tocsin.operators.asof import join_as_of
from tocsin.streaming.distinct import DISTINCT_COUNT_SETTINGS, first_sightings
from tocsin.streaming.windows import EVENT_TIME, sliding, tumbling

if TYPE_CHECKING:
    from tocsin.plans.scope import Scope

# A Spark SQL string, or a function that builds a DataFrame from the job's tables.
Query = str | Callable[["Scope"], DataFrame]


@dataclass(frozen=True)
class View:
    """Register a query as a named view for subsequent steps.

    Plain SQL views are also persisted to the catalog, replacing any existing definition.
    """

    name: str
    query: Query

    # Spark configuration required by jobs that use this view type.
    spark_settings: ClassVar[Mapping[str, str]] = {}
    depends_on_revising: ClassVar[bool] = False

    @property
    def can_be_stored(self) -> bool:
        return type(self) is View and isinstance(self.query, str)

    def rows(self, scope: Scope) -> DataFrame:
        return scope.query(self.query)


@dataclass(frozen=True)
class FirstSightings(View):
    """Deduplicate on `columns` within each window, so that a row count gives a distinct count.

    The view also includes `window_start` and `closes_at`; group by both. Setting `every_seconds`
    uses sliding windows instead of tumbling windows.
    """

    columns: Sequence[str]
    window_seconds: int
    every_seconds: int | None = None
    time: str = EVENT_TIME

    spark_settings = DISTINCT_COUNT_SETTINGS
    depends_on_revising = True

    def rows(self, scope: Scope) -> DataFrame:
        events = scope.query(self.query)
        if self.every_seconds:
            windowed = sliding(
                events, self.window_seconds, self.every_seconds, self.time
            )
        else:
            windowed = tumbling(events, self.window_seconds, self.time)
        return first_sightings(windowed, *self.columns, revising=scope.revising)


@dataclass(frozen=True)
class AsOfJoin(View):
    """Join each row to the record in the lookup table `changes` valid for its key and timestamp.

    See `tocsin.operators.asof.join_as_of` for the other fields.
    """

    changes: str
    keys: Sequence[str]
    at: str
    valid_from: str
    tie_break: str

    def rows(self, scope: Scope) -> DataFrame:
        events = scope.query(self.query)
        changes = scope.table(self.changes)
        return join_as_of(
            events, changes, self.keys, self.at, self.valid_from, self.tie_break
        )
