"""Checks for data quality issues in archived records that distort downstream counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tocsin import logs
from tocsin.functions.addresses import ipv4_to_long
from tocsin.functions.times import local_date
from tocsin.operators.locations import IpLocations

ARCHIVES = ("error_history", "ban_history", "role_creations")


def _union_archives(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    archives = (
        logs.read(spark, data_dir, name).select(lit(name).alias("log"), *columns)
        for name in ARCHIVES
    )
    return reduce(DataFrame.union, archives)


def resend_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resends and duplicate rows inflate the row count per log and day.

    Events are identified by `pid` and `mtime`, or by `msg_id` and `mtime` when `pid` is null.
    """
    return (
        _union_archives(spark, data_dir, "pid", "mtime", "msg_id")
        .groupBy("log", "pid", "mtime", when(col("pid").isNull(), col("msg_id")))
        .count()
        .groupBy("log", local_date("mtime", logs.HOME_TIME_ZONE).alias("mdate"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("events"),
            F.max("count").alias("max_copies"),
        )
        .withColumn("mdate", col("mdate").cast("string"))
        .withColumn("inflation", expr("(row_count - events) / events"))
    )


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct IP addresses per log and geolocation outcome.

    Many 'uncovered' addresses suggest an outdated IP range table; many 'invalid' ones suggest a
    problem with the producers.
    """
    ip_counts = _union_archives(spark, data_dir, "ip").groupBy("log", "ip").count()
    outcome = (
        when(col("location").isNotNull(), "located")
        .when(ipv4_to_long("ip").isNotNull(), "uncovered")
        .when(col("ip") != "", "invalid")
        .otherwise("missing")
    )
    return (
        IpLocations(logs.read(spark, data_dir, "ip_ranges"))
        .locate(ip_counts)
        .groupBy("log", outcome.alias("outcome"))
        .agg(F.sum("count").alias("row_count"), count("ip").alias("addresses"))
    )
