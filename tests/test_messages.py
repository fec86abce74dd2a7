"""Tests for JSON message decoding. The malformed payloads are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows, get_physical_plan
from tocsin import Json, Source, logs
from tocsin.sources.audits import field_presence, profile_field_types
from tocsin.sources.connectors import TOPIC_COLUMNS
from tocsin.sources.messages import validate_messages
from tocsin.sources.schemas import parse_columns

MESSAGE_SCHEMA = "logs STRUCT<text VARCHAR(3), number INT>"

FAULTS = {
    None: [
        "{}",
        ' {\n "logs" : null }\r\n',
        '{"logs":{"number":"-007"}}',
        '{"logs":{"number":-2147483648,"undeclared":[{"a":1e999}]}}',
        '{"logs":{"number":"x","number":1}}',
        '{"LOGS":5,"items":7,"misfit":"x"}',
    ],
    "empty": ["", " \t\r\n"],
    "not_object": [
        *(
            "null",
            "5",
            '"text"',
            "[]",
            "[{}]",
            "{'logs':{}}",
            '{"logs":{"number":1}',
            "\x0b",
        ),
        *(
            "{} {}",
            "{},{}",
            "{}]",
            "{}}",
            "{},null",
            '{"a":1,}',
            '{"a":NaN}',
            '{"a":01}',
        ),
        *(
            '{"a":"raw\ttab"}',
            '{"a":"\\q"}',
            "{/* note */}",
            '{"logs":"text"',
            "\ufeff{}",
        ),
        *(
            "{},null]} junk",
            '{},null],"x":[1',
            '{},{}],"x":[1',
            '1],"items":[{}',
            "{},{}]}",
        ),
        *(
            "{1.5:2}",
            '{"a":01.5}',
            '{"a":1.}',
            '{"a":1.5.5}',
            '{"a":1e}',
            '{"a":--1.5}',
        ),
    ],
    "bad_envelope": ['{"logs":""}', '{"logs":"{}"}', '{"logs":[{}]}', '{"logs":0}'],
    "bad_integer": [
        f'{{"logs":{{"number":{value}}}}}'
        for value in (
            "1.0",
            "1e3",
            "true",
            '""',
            '"+1"',
            '"1\\n"',
            '"١"',
            "2147483648",
            "[1]",
        )
    ],
}


@pytest.fixture
def topic(feed):
    return feed(TOPIC_COLUMNS)


def read_stored_messages(spark, topic):
    return topic.files.read(spark, parse_columns(TOPIC_COLUMNS))


def test_validation_classifies_each_payload(spark, topic):
    cases = [
        (payload, fault) for fault, payloads in FAULTS.items() for payload in payloads
    ]
    topic.publish(*(payload for payload, _ in cases))
    result_df = validate_messages(
        read_stored_messages(spark, topic), parse_columns(MESSAGE_SCHEMA)
    )
    assert_rows(result_df.select("payload", "fault"), cases)


def test_strings_are_not_truncated_and_other_values_become_compact_json(spark, topic):
    topic.publish(
        {"text": " too long ", "number": "2"},
        {"text": {"b": [1, None], "a": "é"}},
        {"text": False, "number": None},
        '{"logs":{"text":"\\u003c\\ud83d\\udca5"}}',
    )
    assert_rows(
        Source("t", topic.files, MESSAGE_SCHEMA, Json()).read(spark).select("logs.*"),
        [
            (" too long ", 2),
            ('{"b":[1,null],"a":"é"}', None),
            ("false", None),
            ("<💥", None),
        ],
    )


def test_numeric_literals_are_preserved_in_string_fields(spark, topic):
    numbers = ["12345678.5", "0.12345678901234567890123", "1e999", "-1.50", "2E+3"]
    texts = [*numbers, '{"t":1711900799.25,"a":[1,0.10,"0.10 \\" 1.0"]}']
    topic.publish(*(f'{{"x":-7, "logs": {{"text": {text} }}}}' for text in texts))
    decoded_df = Source("t", topic.files, MESSAGE_SCHEMA, Json()).read(spark)
    assert_rows(decoded_df.select("logs.text"), zip(texts))


def test_single_float_literal_is_preserved_before_any_delimiter(spark, topic):
    numbers = ["0.10", "-1e2", "1E-2", "1.50e+07", "12345678.5E1"]
    cases = [
        (number + space, number) for number in numbers for space in ("", " ", "\t\r\n")
    ]
    cases += [
        (f"[{number}{suffix}]",) * 2 for number in numbers for suffix in ("", ",1")
    ]
    cases.append(('"took 1.50, then 2.0]"', "took 1.50, then 2.0]"))
    topic.publish(*(f'{{"logs":{{"text":{raw_value}}}}}' for raw_value, _ in cases))
    decoded_df = Source("t", topic.files, MESSAGE_SCHEMA, Json()).read(spark)
    assert_rows(decoded_df.select("logs.text"), [(expected,) for _, expected in cases])


def test_scalar_and_collection_types_are_validated_and_cast(spark, topic):
    schema = "on BOOLEAN, price DECIMAL(5,2), day DATE, ids ARRAY<BIGINT>, rates MAP<STRING,DOUBLE>"
    topic.publish(
        '{"on":true,"price":"1.50","day":"2024-02-29",'
        '"ids":[9007199254740993,"2"],"rates":{"a":0.5}}',
        '{"ids":[1,2.5]}',
        '{"rates":{"a":"high"}}',
        '{"day":"2023-02-29"}',
        '{"ids":3}',
    )
    (row,) = Source("t", topic.files, schema, Json("skip")).read(spark).collect()
    assert row[3:] == (
        True,
        Decimal("1.50"),
        date(2024, 2, 29),
        [2**53 + 1, 2],
        {"a": 0.5},
    )


def test_strict_policy_fails_even_if_the_query_would_filter_the_message_out(
    spark, topic
):
    topic.publish({"number": 1}, "cut off {")
    strict_df = Source("t", topic.files, MESSAGE_SCHEMA, Json()).read(spark)
    with pytest.raises(PySparkException, match="message 2 is malformed: not_object"):
        strict_df.filter("logs.number = 1").count()


def test_fail_on_missing_field_is_opt_in_and_allows_nulls(spark, topic):
    strict_source = Source(
        "t", topic.files, MESSAGE_SCHEMA, Json(fail_on_missing_field=True)
    )
    topic.publish({"text": ": null", "number": None})
    assert strict_source.read(spark).count() == 1
    topic.publish({"text": None})
    assert Source("t", topic.files, MESSAGE_SCHEMA, Json()).read(spark).count() == 2
    with pytest.raises(PySparkException, match="lacks a declared field"):
        strict_source.read(spark).count()


def test_field_presence_distinguishes_missing_from_null(spark, topic):
    topic.publish(
        {"text": None}, {"text": '"number":null'}, '{"logs":null}', {"number": "bad"}
    )
    assert_rows(
        field_presence(
            read_stored_messages(spark, topic), parse_columns(MESSAGE_SCHEMA)
        ),
        [("logs.text", 1, 1, 1), ("logs.number", 3, 0, 0)],
    )


def test_type_profiling_handles_escaped_quotes_and_duplicate_keys(spark, topic):
    topic.publish(
        '{"logs":{"a":1,"a":"1","q\\" ":"[","b\\\\":{},"":""}}',
        {"a": -0.5},
        "{'logs':{}}",
    )
    assert_rows(
        profile_field_types(read_stored_messages(spark, topic), "logs").drop(
            "messages"
        ),
        [
            ("a", "string", 1),
            ('q" ', "string", 1),
            ("b\\", "object", 1),
            ("", "string", 1),
        ]
        + [("a", "number", 2)],
    )


def test_filters_do_not_duplicate_json_parsing(spark, topic):
    errors_df = logs.topic(
        "t", topic.files, logs.MESSAGE_SCHEMAS["error_messages"]
    ).read(spark)
    counts_df = (
        errors_df.filter("logs.level > 2 AND etime IS NOT NULL")
        .groupBy("logs.ip")
        .count()
    )
    assert get_physical_plan(counts_df).count("from_json(") == 1
