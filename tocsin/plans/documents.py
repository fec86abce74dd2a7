"""Serialization of jobs and table declarations for TOML files and the catalog."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from dataclasses import asdict
from pathlib import Path
from typing import Any

from tocsin.plans.job import (
    Declaration,
    Insert,
    Job,
    LocationFunction,
    RunningTotals,
    Settings,
    Show,
    Step,
    Table,
)
from tocsin.plans.views import AsOfJoin, FirstSightings, View
from tocsin.sinks.sink import Sink
from tocsin.sources.connectors import Files, Jdbc, Kafka, LogFiles
from tocsin.sources.messages import Json
from tocsin.sources.source import Source

_CONNECTOR_TYPES = {"files": Files, "log_files": LogFiles, "kafka": Kafka, "jdbc": Jdbc}
_STEP_TYPES = {
    "source": Source,
    "sink": Sink,
    "view": View,
    "as_of_join": AsOfJoin,
    "first_sightings": FirstSightings,
    "running_totals": RunningTotals,
    "location_function": LocationFunction,
    "insert": Insert,
    "show": Show,
}
_KIND_BY_TYPE = {cls: kind for kind, cls in (_CONNECTOR_TYPES | _STEP_TYPES).items()}


def read_job(path: str | Path, variables: Mapping[str, str] | None = None) -> Job:
    """Read a job from a TOML file; see `parse_job`."""
    return parse_job(Path(path).read_text(encoding="utf-8"), variables)


def parse_job(text: str, variables: Mapping[str, str] | None = None) -> Job:
    """Parse a job from TOML, substituting `${name}` placeholders in its values from `variables`.

    Keys map to the fields of `Job`, `Settings` and the step classes. Each step and connector
    must also specify its `kind`.
    """
    document = _substitute_variables(tomllib.loads(text), variables or {})
    steps = [deserialize_step(step) for step in document.pop("steps", [])]
    settings = Settings(**document.pop("settings", {}))
    return Job(**document, steps=steps, settings=settings)


def deserialize_step(document: Mapping[str, Any]) -> Step:
    """Deserialize a document into the step type named by its `kind`."""
    fields = dict(document)
    if connector := fields.get("connector"):
        options = {
            name: str(value) for name, value in connector.get("options", {}).items()
        }
        fields["connector"] = _build_from_document(
            {**connector, "options": options}, _CONNECTOR_TYPES
        )
    if fields.get("json") is not None:
        fields["json"] = Json(**fields["json"])
    return _build_from_document(fields, _STEP_TYPES)


def serialize_declaration(declaration: Declaration) -> dict[str, Any]:
    """Serialize a declaration to a dict that `deserialize_step` can restore."""
    document = {"kind": _KIND_BY_TYPE[type(declaration)], **asdict(declaration)}
    if isinstance(declaration, Table):
        document["connector"]["kind"] = _KIND_BY_TYPE[type(declaration.connector)]
    return document


def _build_from_document(
    document: Mapping[str, Any], types_by_kind: Mapping[str, type]
) -> Any:
    fields = {
        name: tuple(v) if isinstance(v, list) else v for name, v in document.items()
    }
    kind = fields.pop("kind", None)
    if kind not in types_by_kind:
        raise ValueError(f"kind is one of {', '.join(types_by_kind)}, not {kind!r}")
    return types_by_kind[kind](**fields)


def _substitute_variables(value: Any, variables: Mapping[str, str]) -> Any:
    if isinstance(value, dict):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_variables(item, variables) for item in value]
    if not isinstance(value, str):
        return value
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: variables[match[1]], value)
    except KeyError as exc:
        raise ValueError(f"the job needs a value for the variable {exc}") from None
