"""Table definitions for the online-game operator data used by the jobs in `tocsin.queries`.

`mtime` is event time in epoch seconds, `received_at` is arrival time, and `msg_id` is the position
in arrival order. Archives may contain duplicate rows. Any other value may be null or invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.times import parse_utc
from tocsin.sources.connectors import TOPIC_COLUMNS, Connector, Files
from tocsin.sources.messages import Json
from tocsin.sources.schemas import parse_columns
from tocsin.sources.source import Source
from tocsin.streaming.windows import EVENT_TIME

# The operator's local time zone, which defines day boundaries.
HOME_TIME_ZONE = "Asia/Shanghai"
# The timestamp at which an archive is split into two batches for replay.
ARCHIVE_MIDPOINT = (parse_utc("2024-03-18 00:00:00"),)

_HEADERS_COLUMN = "headers STRUCT<app_id: INT, log_name: STRING>"
_ARCHIVE_COLUMNS = "msg_id BIGINT, received_at TIMESTAMP, pid BIGINT"
_ERROR_SOURCE_COLUMNS = (
    "related_app_id INT, child_app STRING, summary STRING, level INT, ip STRING"
)
_ROLE_COLUMNS = (
    "role_id BIGINT, role_name STRING, account_name STRING, upf INT, server_id BIGINT,"
    " platform INT, via STRING, device STRING, device_id STRING, ip STRING"
)
_DATE_COLUMNS = "mdate STRING, mtime INT"

# The schema of each topic's JSON messages.
MESSAGE_SCHEMAS = {
    "error_messages": f"{_HEADERS_COLUMN}, logs STRUCT<{_ERROR_SOURCE_COLUMNS}, detail STRING, mtime INT>",
    "ban_messages": f"{_HEADERS_COLUMN}, logs STRUCT<ban_key STRING, mtime INT>",
}
BAN_MESSAGE_SCHEMA_WITH_IP = (
    f"{_HEADERS_COLUMN}, logs STRUCT<ban_key STRING, ip STRING, mtime INT>"
)

# The storage schema of each table.
TABLE_SCHEMAS = {
    "error_messages": TOPIC_COLUMNS,
    "ban_messages": TOPIC_COLUMNS,
    "error_history": f"{_ARCHIVE_COLUMNS}, {_ERROR_SOURCE_COLUMNS}, detail STRING, {_DATE_COLUMNS}",
    "role_creations": f"{_ARCHIVE_COLUMNS}, {_ROLE_COLUMNS}, {_DATE_COLUMNS}",
    "ban_history": (
        f"{_ARCHIVE_COLUMNS}, {_ROLE_COLUMNS}, ban_key STRING, category INT, auto INT, is_retran INT, {_DATE_COLUMNS}"
    ),
    "stored_error_alarms": f"{_ERROR_SOURCE_COLUMNS}, cnt STRING, {_DATE_COLUMNS}",
    "stored_ban_alarms": "count_ban_key BIGINT, mdate STRING, mtime BIGINT",
    "ip_ranges": "lo BIGINT, hi BIGINT, country STRING, region STRING, city STRING",
    "server_versions": (
        "change_id BIGINT, server_id BIGINT, valid_from BIGINT, server_version STRING,"
        " status STRING, merged_into BIGINT"
    ),
    "alarm_rules": (
        "rule_id BIGINT, related_app_id INT, min_level INT, max_level INT, min_count BIGINT,"
        " severity STRING"
    ),
    "metric_specs": """
        spec_id BIGINT, app_ids ARRAY<INT>, log_name STRING, enabled BOOLEAN,
        executors ARRAY<STRUCT<
            id INT, cycle_type STRUCT<unit STRING, n INT>, type STRING,
            group_field ARRAY<STRING>, calculate_field STRING,
            mdate_field_name STRING, mtime_field_name STRING, result_field_name STRING,
            store STRUCT<target_db_module STRING, target_db_name STRING, target_table_name STRING>
        >>""",
}

SKIP_MALFORMED = Json(on_malformed="skip")


def files(data_dir: str, table: str) -> Files:
    """Return the file connector for a table in `data_dir`."""
    return Files(f"{data_dir.rstrip('/')}/{table}.parquet")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir` using its storage schema."""
    return files(data_dir, table).read(spark, parse_columns(TABLE_SCHEMAS[table]))


def topic(
    name: str,
    connector: Connector,
    message_schema: str,
    json_format: Json = SKIP_MALFORMED,
) -> Source:
    """Build a topic source with `logs.mtime` as event time and no watermark delay."""
    computed_columns = {EVENT_TIME: "timestamp_seconds(logs.mtime)"}
    return Source(
        name, connector, message_schema, json_format, computed_columns, EVENT_TIME
    )


def archive_source(table: str, connector: Connector) -> Source:
    """Build an archived log source with `mtime` as event time and no watermark delay."""
    computed_columns = {EVENT_TIME: "timestamp_seconds(mtime)"}
    return Source(
        table,
        connector,
        TABLE_SCHEMAS[table],
        computed=computed_columns,
        event_time=EVENT_TIME,
    )


def lookup(table: str, connector: Connector) -> Source:
    """Build a lookup table source for stream-static joins."""
    return Source(table, connector, TABLE_SCHEMAS[table], lookup=True)
