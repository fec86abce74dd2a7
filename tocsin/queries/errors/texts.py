"""Error text analysis. Rows are pre-aggregated so that each distinct text is parsed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    inline,
    length,
    lit,
    size,
    struct,
    substring,
    upper,
)

from tocsin import logs
from tocsin.functions import errortext
from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import WEEK, as_seconds
from tocsin.storage import materialize

# Maximum message length that fits in an alarm's subject line.
_HEADLINE_CHARACTERS = 30


def summary_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each summary into a tag and message, and build a short headline for alarms."""
    clean_summary = col("clean")
    truncated_message = substring(
        coalesce("message", clean_summary), 1, _HEADLINE_CHARACTERS
    )
    return (
        logs.read(spark, data_dir, "error_history")
        .filter(all_not_null("summary"))
        .groupBy("summary")
        .agg(count("*").alias("errors"))
        .withColumn("clean", errortext.single_spaced(col("summary")))
        .withColumns(
            {
                "tag": errortext.tag(clean_summary),
                "message": errortext.message(clean_summary),
            }
        )
        .select(
            "summary",
            "errors",
            "tag",
            "message",
            concat_ws(
                ": ", coalesce(upper("tag"), lit("OTHER")), truncated_message
            ).alias("headline"),
            length(clean_summary).alias("clean_length"),
        )
    )


def stack_frame_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrence, trace and top-of-stack counts and the maximum depth per stack frame."""
    # Append each trace's distinct frames to its full frame list, so that traces are counted in the
    # same pass without the shuffle of a distinct count.
    return (
        logs.read(spark, data_dir, "error_history")
        .filter(col("detail").contains(errortext.STACK_ENTRY_MARKER))
        .groupBy("detail")
        .count()
        .select("count", errortext.extract_stack_frames(col("detail")).alias("frames"))
        .withColumn("entries", size("frames"))
        .selectExpr(
            "*", "posexplode(concat(frames, array_distinct(frames))) AS (place, frame)"
        )
        .groupBy("frame")
        .agg(
            expr("sum(IF(place < entries, count, 0)) AS occurrences"),
            expr("sum(IF(place >= entries, count, 0)) AS traces"),
            expr("sum(IF(place = 0, count, 0)) AS on_top"),
            expr("max(IF(place < entries, place + 1, NULL)) AS max_depth"),
        )
    )


def summary_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct value count and most frequent value per service and summary attribute."""
    return (
        logs.read(spark, data_dir, "error_history")
        .filter(col("summary").contains(errortext.ATTRIBUTES_MARKER))
        .groupBy("child_app", "summary")
        .count()
        .withColumn("pairs", errortext.extract_attribute_pairs(col("summary")))
        .select(
            "child_app",
            "count",
            inline(errortext.keep_last_per_attribute(col("pairs"))),
        )
        .groupBy("child_app", "attribute", "value")
        .agg(F.sum("count").alias("uses"))
        .groupBy("child_app", "attribute")
        .agg(
            F.sum("uses").alias("errors"),
            count("*").alias("distinct_values"),
            expr("min((-uses, value)).value AS top_value"),
            F.max("uses").alias("top_count"),
        )
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group summaries that differ only in numbers, flagging groups first seen in the last week."""
    variants = (
        logs.read(spark, data_dir, "error_history")
        .filter("child_app IS NOT NULL AND summary IS NOT NULL AND mtime > 0")
        .groupBy("child_app", "summary", "ip")
        .agg(
            count("*").alias("errors"),
            F.min(struct("mtime", "msg_id", "ip")).alias("earliest"),
            F.max("mtime").alias("last_mtime"),
        )
    )
    signatures = variants.groupBy(
        "child_app", errortext.signature(col("summary")).alias("signature")
    ).agg(
        F.sum("errors").alias("errors"),
        count_distinct("summary").alias("variants"),
        count_distinct("ip").alias("hosts"),
        F.min("earliest")["mtime"].alias("first_mtime"),
        F.max("last_mtime").alias("last_mtime"),
        F.min("earliest")["ip"].alias("first_ip"),
    )
    signatures = materialize(signatures, "signatures")
    max_event_time = signatures.agg(as_seconds(F.max("last_mtime"))).scalar()
    return signatures.withColumn("is_new", max_event_time - col("first_mtime") < WEEK)
