"""Data quality audits of a topic's messages against their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, replace, substr
from pyspark.sql.types import MapType, StringType, StructType

from tocsin.functions.sqltext import literal, quoted
from tocsin.sources.messages import (
    is_absent_sql,
    field_paths,
    validate_messages,
    explicit_nulls_sql,
    path_sql,
)


def malformed(topic: DataFrame, schema: StructType) -> DataFrame:
    """Return the `msg_id`, `reason` and raw `payload` of each malformed message."""
    malformed_df = validate_messages(topic, schema).filter("NOT well_formed")
    return malformed_df.select("msg_id", col("fault").alias("reason"), "payload")


def field_presence(topic: DataFrame, schema: StructType) -> DataFrame:
    """Count the well-formed messages in which each declared field is absent, null or populated."""
    fields = [
        (literal(".".join(path)), is_absent_sql(path), path_sql("message", path))
        for path in field_paths(schema)
    ]
    counts_sql = ", ".join(
        f"""struct({name} AS field_path,
                   count_if({is_absent}) AS absent_count,
                   count(*) - count_if({is_absent}) - count({value}) AS null_count,
                   count({value}) AS filled_count)"""
        for name, is_absent, value in fields
    )
    return (
        validate_messages(topic, schema)
        .filter("well_formed")
        .selectExpr(
            "message", f"inline(array(struct({explicit_nulls_sql(schema)} AS nulls)))"
        )
        .agg(expr(f"array({counts_sql}) AS tallies"))
        .select(inline("tallies"))
    )


def profile_field_types(topic: DataFrame, parent_field: str) -> DataFrame:
    """Return `messages` and `first_msg_id` per `field_name` and `json_type` in `parent_field`.

    When parsed as strings, 2 and "2" are indistinguishable, so a space is first inserted after
    every quote. The JSON stays valid, every key and string starts with a space, and a value's
    first character identifies its type. Messages with the same keys and first characters are
    pre-aggregated before their fields are exploded.
    """
    padded_df = topic.withColumn("payload", replace("payload", lit('"'), lit('" ')))
    schema = StructType().add(f" {parent_field}", MapType(StringType(), StringType()))
    field_map = f"message.{quoted(schema.names[0])}"
    signature_counts_df = (
        validate_messages(padded_df, schema)
        .filter("well_formed")
        .groupBy(
            expr(f"map_keys({field_map}) AS names"),
            expr(
                f"transform(map_values({field_map}), value -> ascii(value)) AS initials"
            ),
        )
        .agg(count("*").alias("messages"), F.min("msg_id").alias("first_msg_id"))
    )
    field_name = replace(substr("name", lit(2)), lit('" '), lit('"'))
    json_type = expr("""
        CASE coalesce(chr(initials[place]), 'n')
            WHEN ' ' THEN 'string' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number'
        END""")
    return (
        signature_counts_df.selectExpr("*", "posexplode(names) AS (place, name)")
        # Keep the last occurrence of a duplicate JSON key, matching how messages are decoded.
        .filter("NOT array_contains(slice(names, place + 2, size(names)), name)")
        .groupBy(field_name.alias("field_name"), json_type.alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_msg_id").alias("first_msg_id"),
        )
    )
