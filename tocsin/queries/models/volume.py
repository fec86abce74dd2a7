"""Forecast hourly error volume per service as a baseline for alarm thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    sort_array,
)

from tocsin import logs
from tocsin.functions.times import DAY, HOUR, WEEK
from tocsin.operators.series import count_per_window
from tocsin.queries.models import TRAINING_END
from tocsin.storage import materialize

TRAINING_WEEKS = 3
_TRAINING_DAYS = TRAINING_WEEKS * WEEK // DAY
# When estimating seasonality, cap hourly counts at this multiple of the service's mean count.
_BURST_LIMIT = 3


def _with_hour_and_day(hourly: DataFrame, start: int) -> DataFrame:
    """Add the `hour` of the day and the `day` of the week, both relative to `start`."""
    offset = pmod(col("window_start") - start, lit(WEEK))
    return hourly.withColumns(
        {"hour": floor(offset % DAY / HOUR), "day": floor(offset / DAY)}
    )


def _compute_seasonality(training: DataFrame, period: str) -> DataFrame:
    """Compute each hour's or day's share of all errors, with bursts capped (at most 24 rows)."""
    service_mean = avg("errors").over(Window.partitionBy("child_app"))
    weights = (
        training.withColumn("calm", least("errors", ceil(_BURST_LIMIT * service_mean)))
        .groupBy(period)
        .agg(F.sum("calm").alias("weight"))
    )
    share = col("weight") / weights.agg(F.sum("weight")).scalar()
    return broadcast(weights.select(period, share.alias(f"{period}_share")))


def forecast_week(hourly: DataFrame, start: int) -> DataFrame:
    """Forecast the week beginning at `start` for each service in the preceding training weeks.

    The forecast preserves each service's mean weekly volume. Patterns that recur on most days,
    such as a nightly peak, are captured by the median for each hour of the day. The residual
    volume is unpredictable, so it is distributed using the seasonality across all services.
    """
    training = _with_hour_and_day(hourly, start).filter(
        col("window_start").between(start - TRAINING_WEEKS * WEEK, start - 1)
    )
    # Hours without errors have no row, so sort descending to account for the missing zeros.
    median = get(sort_array(collect_list("errors"), asc=False), _TRAINING_DAYS // 2)
    services = (
        training.groupBy("child_app", "hour")
        .agg(F.sum("errors").alias("errors"), coalesce(median, lit(0)).alias("habit"))
        .groupBy("child_app")
        .agg(
            (F.sum("errors") / _TRAINING_DAYS).alias("per_day"),
            F.sum("habit").alias("habitual"),
            expr("map_from_entries(collect_list((hour, habit))) AS habits"),
        )
    )
    hourly_baseline = expr("""
        coalesce(habits[hour], 0) * per_day / greatest(habitual, per_day)
        + greatest(per_day - habitual, 0) * coalesce(hour_share, 0)""")
    forecast = hourly_baseline * coalesce("day_share", lit(0)) * (WEEK // DAY)
    hours = expr(f"sequence({start}L, {start + WEEK - HOUR}L, {HOUR}L)")
    return (
        _with_hour_and_day(services.withColumn("window_start", explode(hours)), start)
        .join(_compute_seasonality(training, "hour"), "hour", "left")
        .join(_compute_seasonality(training, "day"), "day", "left")
        .select("child_app", "window_start", forecast.alias("forecast"))
    )


def error_volume_forecast(
    spark: SparkSession, data_dir: str, start: int = TRAINING_END
) -> DataFrame:
    """Return forecast and actual hourly errors per service for the week beginning at `start`."""
    errors = logs.read(spark, data_dir, "error_history").filter(
        col("mtime").between(start - TRAINING_WEEKS * WEEK, start + WEEK - 1)
    )
    hourly = materialize(
        count_per_window(errors, ["child_app"], HOUR, "errors"), "hourly-errors"
    )
    return (
        forecast_week(hourly, start)
        .join(hourly, ["child_app", "window_start"], "left")
        .selectExpr(
            "child_app",
            "window_start AS hour_start",
            "coalesce(errors, 0) AS actual",
            "forecast",
        )
    )
