"""Log metrics and alarms on Spark. Define a job once and run it in streaming or batch mode."""

from tocsin.plans.catalog import Database
from tocsin.plans.documents import parse_job, read_job
from tocsin.plans.job import (
    EachBatch,
    Insert,
    Job,
    LocationFunction,
    RunningTotals,
    Settings,
    Show,
)
from tocsin.plans.runner import AlreadyRunning, JobRunner
from tocsin.plans.scope import Scope, select
from tocsin.plans.state import QueryChanged
from tocsin.plans.views import AsOfJoin, FirstSightings, View
from tocsin.plans.workspace import Workspace, backlog_result
from tocsin.sinks.sink import Sink, Target
from tocsin.sources.connectors import Connector, Files, Jdbc, Kafka, LogFiles
from tocsin.sources.messages import Json
from tocsin.sources.source import Source

__all__ = [
    "AlreadyRunning",
    "AsOfJoin",
    "Connector",
    "Database",
    "EachBatch",
    "Files",
    "FirstSightings",
    "Insert",
    "Jdbc",
    "Job",
    "JobRunner",
    "Json",
    "Kafka",
    "LocationFunction",
    "LogFiles",
    "QueryChanged",
    "RunningTotals",
    "Scope",
    "Settings",
    "Show",
    "Sink",
    "Source",
    "Target",
    "View",
    "Workspace",
    "backlog_result",
    "parse_job",
    "read_job",
    "select",
]
