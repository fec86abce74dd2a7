"""Declarative definition of a source table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tocsin.functions.sqltext import quoted, select_from
from tocsin.sources.connectors import TOPIC_COLUMNS, Connector, Jdbc, Position
from tocsin.sources.messages import Json, decode_sql
from tocsin.sources.schemas import parse_columns

START_POINTS = ("earliest", "latest")


@dataclass(frozen=True)
class Source:
    """A source table with the same schema for batch and streaming reads.

    Attributes:
        columns: SQL column definitions. With `json`, they describe a topic's message payload,
            and the table also has `msg_id`, `received_at` and `msg_key`.
        computed: derived columns as SQL expressions; each may reference earlier ones.
        event_time: the timestamp column used for the streaming watermark.
        delay_seconds: watermark delay, i.e. how far out of order a record can be before it is late.
        start_at: starting position for a stream with no checkpoint, "earliest" or "latest".
        lookup: use a batch read even in a streaming job, for stream-static joins.
    """

    name: str
    connector: Connector
    columns: str
    json: Json | None = None
    computed: Mapping[str, str] = field(default_factory=dict)
    event_time: str | None = None
    delay_seconds: int = 0
    start_at: str = "earliest"
    lookup: bool = False

    def __post_init__(self) -> None:
        if self.start_at not in START_POINTS:
            raise ValueError(
                f"start_at is one of {START_POINTS}, not {self.start_at!r}"
            )

    @property
    def stored_schema(self) -> StructType:
        """The schema of the connector's raw data, before decoding."""
        return parse_columns(TOPIC_COLUMNS if self.json else self.columns)

    @property
    def can_stream(self) -> bool:
        return not (self.lookup or isinstance(self.connector, Jdbc))

    def select_sql(self, raw_table: str) -> str:
        """Build a query that selects the declared and computed columns from `raw_table`."""
        schema = parse_columns(self.columns)
        if self.json:
            base_query = decode_sql(raw_table, schema, self.json)
        else:
            base_query = (
                f"SELECT {', '.join(map(quoted, schema.names))} FROM {raw_table}"
            )
        computed_exprs = (
            f"{sql} AS {quoted(name)}" for name, sql in self.computed.items()
        )
        return f"SELECT {', '.join(['*', *computed_exprs])} FROM ({base_query})"

    def read(self, spark: SparkSession) -> DataFrame:
        return select_from(
            self.connector.read(spark, self.stored_schema), self.select_sql
        )

    def read_stream(self, spark: SparkSession, after: Position = None) -> DataFrame:
        raw_df = self.connector.read_stream(spark, self.stored_schema, after)
        df = select_from(raw_df, self.select_sql)
        if self.event_time is None:
            return df
        return df.withWatermark(self.event_time, f"{self.delay_seconds} seconds")

    def end(self, spark: SparkSession) -> Position:
        """Return the current end position. Pass it to `read_stream` to read only new records."""
        return self.connector.end(spark, self.stored_schema)
