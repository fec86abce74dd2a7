"""Decoding a topic's JSON messages using a declared, nested schema.

`from_json` alone is too lenient in some ways (it accepts single quotes and trailing text) and too
strict in another (it rejects the quoted integers that producers send). Each payload is therefore
parsed once with all scalars as strings, then validated and cast. These steps are generated as SQL
because the same SQL defines the topic's view in the catalog.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tocsin.functions.sqltext import literal, quoted, select_from
from tocsin.sources.schemas import type_sql, map_leaf_types

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_INTEGER_PATTERN = literal(r"\A-?[0-9]+\z")
_NOT_BLANK_PATTERN = literal(r"[^ \t\r\n]")
# Marks content that the decoder inserts into a payload. Random, so producers cannot spoof it.
_MARKER = f"mark{secrets.token_hex(12)}"
# Matches the end of a number with a fraction or exponent. Fast, but may match inside a string.
_FRACTION_END_PATTERN = literal(r"[0-9][.eE][-+eE0-9]++\s*+[,}\]]")
# Captures the text before the next unquoted number with a fraction or exponent, then the number.
_NEXT_FRACTION_PATTERN = literal(
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


@dataclass(frozen=True)
class Json:
    """Options for decoding a source's JSON messages.

    `on_malformed` is "fail" or "skip". With `fail_on_missing_field`, a missing declared field
    fails the read; otherwise it is read as null. Undeclared fields are always ignored. With
    `keep_payload`, the table also includes each message's raw `payload`.
    """

    on_malformed: str = "fail"
    fail_on_missing_field: bool = False
    keep_payload: bool = False

    def __post_init__(self) -> None:
        if self.on_malformed not in ("fail", "skip"):
            raise ValueError(
                f"on_malformed is 'fail' or 'skip', not {self.on_malformed!r}"
            )


def validate_messages(topic: DataFrame, schema: StructType) -> DataFrame:
    """Validate each row of `topic`, adding `message` (string scalars), `well_formed` and `fault`.

    `fault` is null for a well-formed message. Otherwise it is the first applicable error code:
    'empty', 'not_object', 'bad_envelope' (a nested field has the wrong structure), 'bad_integer'
    or 'bad_value' (a non-integer scalar cannot be cast).
    """
    return select_from(topic, lambda name: _validation_sql(name, schema))


def decode_sql(topic_table: str, schema: StructType, policy: Json) -> str:
    """Build a query on `topic_table` for each message's position, key and declared columns."""
    fields_sql = ", ".join(
        f"try_cast(message.{quoted(field.name)} AS {type_sql(field.dataType)})"
        f" AS {quoted(field.name)}"
        for field in schema
    )
    record = f"struct({fields_sql})"
    if policy.fail_on_missing_field:
        any_absent = " OR ".join(is_absent_sql(path) for path in field_paths(schema))
        has_missing_field = (
            f"exists(array({explicit_nulls_sql(schema)}), nulls -> {any_absent})"
        )
        record = _fail_if(has_missing_field, "'lacks a declared field'", record)
    if policy.on_malformed == "fail":
        record = _fail_if("NOT well_formed", "'is malformed: ' || fault", record)
    payload = "payload," if policy.keep_payload else ""
    return f"""
        SELECT msg_id, received_at, msg_key, {payload} inline(array({record}))
        FROM ({_validation_sql(topic_table, schema)})
        {"WHERE well_formed" if policy.on_malformed == "skip" else ""}
    """


def field_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    """Yield the path to each leaf field, recursing into nested structs."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *subpath) for subpath in field_paths(field.dataType)
            )
        else:
            yield (field.name,)


def path_sql(struct_col: str, path: tuple[str, ...]) -> str:
    """Build a SQL reference to a field of `struct_col`, given a path from `field_paths`."""
    return ".".join([struct_col, *map(quoted, path)])


def explicit_nulls_sql(schema: StructType) -> str:
    """Build SQL that reparses the payload with a placeholder value for each explicit null.

    The parser treats nulls and missing fields alike, so nulls are first replaced with `{}`. A
    replacement inside a string does not affect which fields are present.
    """
    without_nulls = "regexp_replace(payload, " + literal(r":\s*null") + ", ':{}')"
    parsed = f"from_json({without_nulls}, {literal(_presence_schema_sql(schema))})"
    return f"CASE WHEN contains(payload, 'null') THEN {parsed} END"


def is_absent_sql(path: tuple[str, ...]) -> str:
    """Build a SQL test for an absent field, given `message` and `explicit_nulls_sql` as `nulls`."""
    return (
        f"({path_sql('message', path)} IS NULL AND {path_sql('nulls', path)} IS NULL)"
    )


def _presence_schema_sql(dtype: DataType) -> str:
    if not isinstance(dtype, StructType):
        return "STRING"
    fields_sql = ", ".join(
        f"{quoted(f.name)} {_presence_schema_sql(f.dataType)}" for f in dtype
    )
    return f"STRUCT<{fields_sql}>"


def _parse_sql(payload: str, *columns: str) -> str:
    """Build SQL that parses the payload as an array's first element, setting `misfit` on error."""
    # The parser stops after the first value. Wrapping the payload in an array with a sentinel as
    # its second element makes trailing content either a syntax error or displace the sentinel.
    wrapped = f"""concat('{{"{_MARKER}":[', {payload}, ',{{"{_MARKER}":""}}]}}')"""
    schema = literal(", ".join([*columns, "misfit STRING"]))
    return f"from_json({wrapped}, {schema}, map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'misfit'))"


def _strip_markers_sql(value: str, dtype: DataType) -> str:
    """Build SQL that strips the markers around fractional numbers in `value`.

    Integer fields are skipped, since a fractional number is invalid there anyway.
    """
    if isinstance(dtype, StructType):
        fields = (
            f"{_strip_markers_sql(f'{value}.{quoted(f.name)}', f.dataType)} AS {quoted(f.name)}"
            for f in dtype
        )
        return f"IF({value} IS NULL, NULL, struct({', '.join(fields)}))"
    if isinstance(dtype, ArrayType):
        return f"transform({value}, item -> {_strip_markers_sql('item', dtype.elementType)})"
    if isinstance(dtype, MapType):
        return f"transform_values({value}, (key, item) -> {_strip_markers_sql('item', dtype.valueType)})"
    if isinstance(dtype, IntegralType):
        return value
    stripped = f"""replace(replace(replace({value}, '"{_MARKER}'), '{_MARKER}"'), '{_MARKER}')"""
    return f"IF(contains({value}, '{_MARKER}'), {stripped}, {value})"


def _validation_sql(topic_table: str, schema: StructType) -> str:
    # Quote and mark fractional numbers to keep their digits; the parser reformats them as doubles.
    marked = f"""regexp_replace(payload, {_NEXT_FRACTION_PATTERN}, '$1"{_MARKER}$2{_MARKER}"')"""
    payload = f"IF(payload RLIKE {_FRACTION_END_PATTERN}, {marked}, payload)"
    element_type = map_leaf_types(schema, lambda _: StringType()).add(
        _MARKER, StringType()
    )
    parsed = _parse_sql(payload, f"{_MARKER} ARRAY<{type_sql(element_type)}>")
    # In a declared field, the parser may recover from a syntax error just as from a schema
    # mismatch. When parsing with no declared fields, `misfit` can only mean a syntax error.
    has_syntax_error = f"{_parse_sql('payload')}.misfit IS NOT NULL"
    record = f"get({_MARKER}, 0)"
    sentinel = f"get({_MARKER}, 1).{_MARKER}"
    is_single_object = (
        f"size({_MARKER}) = 2 AND {record} IS NOT NULL AND {sentinel} IS NOT NULL"
    )
    # inline(array(x)) stops the optimizer from copying x into downstream filters, so a
    # well-formed payload is parsed exactly once.
    checks_sql = f"""
        SELECT msg_id, received_at, msg_key, payload, {_strip_markers_sql(record, schema)} AS message,
               CASE WHEN ({is_single_object}) IS NOT TRUE THEN 'not_object'
                    WHEN misfit IS NOT NULL THEN 'bad_envelope'
                    WHEN {_cast_fails_sql(record, schema, True)} THEN 'bad_integer'
                    WHEN {_cast_fails_sql(record, schema, False)} THEN 'bad_value'
               END AS finding
        FROM (SELECT msg_id, received_at, msg_key, payload, inline(array({parsed})) FROM {topic_table})
    """
    return f"""
        SELECT * EXCEPT (finding), finding IS NULL AS well_formed,
               CASE WHEN (payload RLIKE {_NOT_BLANK_PATTERN}) IS NOT TRUE THEN 'empty'
                    WHEN finding = 'bad_envelope' AND {has_syntax_error} THEN 'not_object'
                    ELSE finding
               END AS fault
        FROM ({checks_sql})
    """


def _cast_fails_sql(value: str, dtype: DataType, check_ints: bool) -> str:
    """Build a SQL predicate that is true if a scalar in `value` cannot be cast.

    Checks integer fields if `check_ints` is true, and all other scalar fields otherwise.
    """
    if isinstance(dtype, StructType):
        checks = (
            _cast_fails_sql(f"{value}.{quoted(f.name)}", f.dataType, check_ints)
            for f in dtype
        )
        return f"({' OR '.join(checks)})"
    if isinstance(dtype, ArrayType):
        return f"exists({value}, item -> {_cast_fails_sql('item', dtype.elementType, check_ints)})"
    if isinstance(dtype, MapType):
        return _cast_fails_sql(
            f"map_values({value})", ArrayType(dtype.valueType), check_ints
        )
    if isinstance(dtype, StringType) or isinstance(dtype, IntegralType) != check_ints:
        return "false"
    is_castable = (
        f"try_cast({_strip_markers_sql(value, dtype)} AS {type_sql(dtype)}) IS NOT NULL"
    )
    if check_ints:
        is_castable = f"{value} RLIKE {_INTEGER_PATTERN} AND {is_castable}"
    return f"({value} IS NOT NULL AND NOT ({is_castable}))"


def _fail_if(condition: str, error_msg: str, otherwise: str) -> str:
    error = (
        f"raise_error(concat_ws(' ', 'message', CAST(msg_id AS STRING), {error_msg}))"
    )
    return f"IF({condition}, {error}, {otherwise})"
