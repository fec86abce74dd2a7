"""As-of (point-in-time) joins against a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lead, sequence

from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import as_seconds
from tocsin.operators.chunks import ChunkBoundaries
from tocsin.operators.joins import join_lookup

_MAX_VALID_TIME = 2**63 - 1
_CHANGES_PER_CHUNK = 64


def join_as_of(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    at: str,
    valid_from: str,
    tie_break: str,
) -> DataFrame:
    """Join each batch or streaming event to the change in effect for its key at time `at`.

    The match is the change with the latest `valid_from` at or before `at`, with ties resolved by
    the highest `tie_break`. Times are epoch seconds. Unmatched events get nulls.

    Each change is converted to a validity range. Long histories are split into chunks, so an
    event is compared only with ranges near its timestamp rather than every change for its key.
    """
    changes = changes.filter(all_not_null(*keys, valid_from))
    changes = changes.withColumn(valid_from, as_seconds(valid_from))
    boundaries = ChunkBoundaries(changes, [*keys, valid_from], _CHANGES_PER_CHUNK)
    history_window = Window.partitionBy(*keys).orderBy(valid_from, tie_break)
    validity_ranges = (
        changes.withColumn(
            "_valid_until", lead(valid_from, 1, _MAX_VALID_TIME).over(history_window)
        )
        .filter(col(valid_from) < col("_valid_until"))
        .transform(boundaries.numbered, "_first_chunk")
        .transform(boundaries.numbered, "_last_chunk", [*keys, "_valid_until"])
        .withColumn("_chunk", explode(sequence("_first_chunk", "_last_chunk")))
        .drop("_first_chunk", "_last_chunk")
    )
    chunked_events = boundaries.numbered(events, "_chunk", [*keys, at])
    is_in_effect = (col(valid_from) <= col(at)) & (col(at) < col("_valid_until"))
    joined = join_lookup(
        chunked_events, validity_ranges, [*keys, "_chunk"], "left", is_in_effect
    )
    return joined.drop("_chunk", "_valid_until")
