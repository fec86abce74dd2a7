"""Compare the message decoder and audits with Python's JSON parser on fuzzed payloads."""

from __future__ import annotations

import json
import re
from collections import Counter
from random import Random

import pytest

from tests.support import FileStreamSource, assert_rows
from tocsin.sources.audits import field_presence, profile_field_types
from tocsin.sources.connectors import TOPIC_COLUMNS
from tocsin.sources.messages import validate_messages
from tocsin.sources.schemas import parse_columns

MESSAGE_SCHEMA = "logs STRUCT<t STRING, n INT>"
VALID_PAYLOADS = [
    '{"logs":{"t":"a \\"b\\" \\\\","n":-12,"x":[1,{"y":null}]},"other":true}',
    '{ "logs" : { "n" : "7" , "t" : null , "o" : {} } }',
    '{"logs":{"n":null,"t":0.5}}',
    "{}",
]
MUTATION_FRAGMENTS = [
    *"{}[]\",:\\ \n\t-+.e019'",
    "",
    "null",
    "true",
    ",null",
    '"logs":',
    "\\u0041",
    "名",
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def damaged(count: int) -> list[str]:
    rng, payloads = Random(11), set()
    while len(payloads) < count:
        payload = rng.choice(VALID_PAYLOADS)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(payload))
            payload = (
                payload[:pos]
                + rng.choice(MUTATION_FRAGMENTS)
                + payload[pos + rng.choice([0, 0, 1, 4]) :]
            )
        payloads.add(payload)
    return sorted(payloads)


PAYLOADS = damaged(40_000)


def try_parse_json(payload: str):
    try:
        return json.loads(payload)
    except ValueError:
        return None


def get_expected_fault(payload: str) -> str | None:
    message = try_parse_json(payload)
    if not isinstance(message, dict):
        return "not_object" if payload.strip(" \t\r\n") else "empty"
    if not isinstance(message.get("logs"), dict | None):
        return "bad_envelope"
    value = (message.get("logs") or {}).get("n")
    is_int32 = re.fullmatch("-?[0-9]+", str(value)) and -(2**31) <= int(value) < 2**31
    return None if value is None or is_int32 else "bad_integer"


def get_logs_with_fault(*faults: str | None) -> list[dict]:
    return [
        try_parse_json(payload).get("logs") or {}
        for payload in PAYLOADS
        if get_expected_fault(payload) in faults
    ]


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    source = FileStreamSource(tmp_path_factory.mktemp("damaged"), TOPIC_COLUMNS)
    source.publish(*PAYLOADS)
    return source.files.read(spark, parse_columns(TOPIC_COLUMNS))


def test_validation_faults_match_python_parser(topic):
    faults_df = validate_messages(topic, parse_columns(MESSAGE_SCHEMA)).select(
        "payload", "fault"
    )
    assert [
        row
        for row in faults_df.collect()
        if row.fault != get_expected_fault(row.payload)
    ] == []


def test_field_presence_matches_python_parser(topic):
    def count_presence(name: str) -> tuple:
        records = get_logs_with_fault(None)
        values = [record[name] for record in records if name in record]
        null_count = values.count(None)
        return (
            f"logs.{name}",
            len(records) - len(values),
            null_count,
            len(values) - null_count,
        )

    assert_rows(
        field_presence(topic, parse_columns(MESSAGE_SCHEMA)), map(count_presence, "tn")
    )


def test_field_types_match_python_parser(topic):
    type_counts = Counter(
        (name, JSON_TYPES.get(type(value), "number"))
        for record in get_logs_with_fault(None, "bad_integer")
        for name, value in record.items()
    )
    profile_df = profile_field_types(topic, "logs").drop("first_msg_id")
    assert_rows(
        profile_df,
        [(*field_and_type, count) for field_and_type, count in type_counts.items()],
    )
