"""Tests for time expressions (against Python's datetime), SQL escaping and shared storage."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pytest

from tests.support import assert_rows
from tocsin.functions import times
from tocsin.functions.sqltext import literal, quoted
from tocsin.storage import SHARED_FOLDER_SETTING, shared_root


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "Asia/Kolkata", "America/New_York"])
def test_local_times_are_correct_across_session_dst_transition(spark, zone):
    dst_start = int(times.parse_utc("2024-03-10 10:00:00").timestamp())
    timestamps = [
        0,
        -1,
        2**31 - 1,
        *range(dst_start - times.DAY, dst_start + 7200, 1799),
    ]

    def get_expected_row(seconds: int) -> tuple:
        local_dt = datetime.fromtimestamp(seconds, ZoneInfo(zone))
        midnight = local_dt.replace(hour=0, minute=0, second=0).timestamp()
        return (
            f"{local_dt:%Y-%m-%d %H:%M:%S}",
            f"{local_dt:%Y-%m-%d}",
            local_dt.hour,
            midnight,
        )

    local_times_df = spark.createDataFrame(
        [(seconds,) for seconds in timestamps], "at INT"
    ).select(
        times.local_time_text("at", zone),
        times.local_date_text("at", zone),
        times.local_hour("at", zone),
        times.day_start(times.local_date("at", zone), zone),
    )
    assert_rows(local_times_df, map(get_expected_row, timestamps))


def test_escapes_special_characters_in_literals_and_identifiers(spark):
    text = "it's \\ ${spark.app.name} \n {braces} 名"
    column_name = "a `b`.c"
    row = spark.sql(f"SELECT {literal(text)} AS {quoted(column_name)}").first()
    assert row.asDict() == {column_name: text}


def test_cluster_requires_shared_folder_setting():
    def make_cluster_session(settings: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        shared_root(make_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///work/"}))
        == "hdfs:///work/tocsin"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_root(make_cluster_session({}))
