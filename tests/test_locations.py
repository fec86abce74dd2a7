from __future__ import annotations

from ipaddress import IPv4Address
from random import Random

import pytest

from tests.support import assert_rows, get_physical_plan
from tocsin import Insert, Job, LocationFunction, Settings, Sink, Source, logs, select
from tocsin.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    STREAM_SALTS_SETTING,
    get_stream_salt_count,
)
from tocsin.operators.locations import IpLocations
from tocsin.session import clone_session

RANGE_COLUMNS = logs.TABLE_SCHEMAS["ip_ranges"]
INVALID_ADDRESSES = [
    None,
    "",
    "1.2.3",
    "1.2.3.4.5",
    "1.2.3.256",
    "1.2.3.-4",
    "1.2.3.4\n",
    "::1",
    "1..3.4",
]


@pytest.fixture(params=["1000000000", "0"], ids=["broadcast", "shuffled"])
def limit(request):
    return {BROADCAST_LIMIT_SETTING: request.param}


def test_join_and_sql_function_match_linear_search(spark, limit):
    rng = Random(8)
    boundaries = sorted(2**31 - 40_000 + n for n in rng.sample(range(200_000), 120))
    ranges = [
        (lo, hi, str(lo), None, "a,b")
        for lo, hi in zip(boundaries[::2], boundaries[1::2])
    ]
    expected = [(address, None) for address in INVALID_ADDRESSES] + [
        (
            str(IPv4Address(n)),
            next((f"{lo},,a,b" for lo, hi, *_ in ranges if lo <= n <= hi), None),
        )
        for boundary in boundaries
        for n in (boundary - 1, boundary, boundary + 1)
    ]
    session = clone_session(spark, limit)
    locations = IpLocations(session.createDataFrame(ranges, RANGE_COLUMNS))
    hosts_df = session.createDataFrame([row[:1] for row in expected], "ip STRING")
    assert locations.register()
    sql_result_df = session.sql(
        "SELECT ip, ip2location(ip) FROM {hosts}", hosts=hosts_df
    )
    for result_df in (locations.locate(hosts_df), sql_result_df):
        assert_rows(result_df, expected)
        assert ("Broadcast" in get_physical_plan(result_df)) == (
            limit[BROADCAST_LIMIT_SETTING] != "0"
        )


@pytest.mark.parametrize(
    "sql, expected",
    [
        ("SELECT ip2location('0.0.0.2'), IP2LOCATION(NULL)", [("a,b,c", None)]),
        ("SELECT ip FROM hosts WHERE ip2location(ip) LIKE 'a%'", [("0.0.0.1",)]),
        (
            "SELECT ip2location(ip), count(*) FROM hosts GROUP BY 1",
            [("a,b,c", 1), (None, 1)],
        ),
        ("SELECT count(DISTINCT ip2location(ip)) FROM hosts", [(1,)]),
    ],
)
def test_sql_function_works_in_select_where_and_group_by(spark, sql, expected):
    session = clone_session(spark, {})
    IpLocations(
        session.createDataFrame([(1, 2, "a", "b", "c")], RANGE_COLUMNS)
    ).register()
    session.createDataFrame([("0.0.0.1",), ("0.0.0.3",)], "ip STRING").createTempView(
        "hosts"
    )
    assert_rows(session.sql(sql), expected)


def test_join_and_sql_function_support_streaming(spark, workspace, feed, limit):
    hosts_source = feed("ip STRING")
    ranges_source = feed(RANGE_COLUMNS)
    ranges_source.deliver((1, 2, "a", "b", "c"))

    def join_locations(scope):
        return IpLocations(scope.table("ip_ranges")).locate(scope.table("hosts"))

    sinks = [
        Sink(name, workspace.files(name), "ip STRING, at STRING") for name in ("a", "b")
    ]
    steps = [
        Source("hosts", hosts_source.files, hosts_source.columns),
        logs.lookup("ip_ranges", ranges_source.files),
        LocationFunction("ip_ranges"),
        *sinks,
        Insert("a", join_locations),
        Insert("b", "SELECT ip, ip2location(ip) FROM hosts"),
    ]
    hosts_source.deliver(("0.0.0.1",), ("bad",))
    hosts_source.deliver(("0.0.0.1",))
    workspace.run(Job("locate", "any", steps, Settings(spark=limit)))
    for sink in sinks:
        assert_rows(sink.read(spark), [("0.0.0.1", "a,b,c")] * 2 + [("bad", None)])
    assert_rows(
        select(spark, workspace.database, "SELECT ip2location('0.0.0.2')"), [("a,b,c",)]
    )


def test_shuffle_lookup_distributes_hot_key_without_aggregating_ranges(spark):
    settings = {BROADCAST_LIMIT_SETTING: "0", "spark.sql.adaptive.enabled": "false"}
    session = clone_session(spark, settings)
    IpLocations(
        session.createDataFrame([(1, 2, "a", "b", "c")], RANGE_COLUMNS)
    ).register()
    hosts_df = session.range(1_600, numPartitions=16).selectExpr(
        "IF(id < 0, '', '0.0.0.1') AS ip"
    )
    result_df = hosts_df.selectExpr("ip2location(ip)")
    assert "Aggregate" not in get_physical_plan(result_df)
    assert max(result_df.rdd.glom().map(len).collect()) <= 800


def test_higher_salt_count_distributes_hot_key_across_more_partitions(spark):
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        STREAM_SALTS_SETTING: "48",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "48",
    }
    session = clone_session(spark, settings)
    IpLocations(
        session.createDataFrame([(1, 2, "a", "b", "c")], RANGE_COLUMNS)
    ).register()
    hosts_df = session.range(480, numPartitions=48).selectExpr(
        "IF(id < 0, '', '0.0.0.1') AS ip"
    )
    result_df = hosts_df.selectExpr("ip2location(ip) AS location")
    rows = result_df.selectExpr("location", "spark_partition_id() AS task").collect()
    assert [row.location for row in rows] == ["a,b,c"] * 480
    assert len({row.task for row in rows}) > 16


def test_rejects_zero_salt_count(spark):
    with pytest.raises(ValueError, match="at least 1"):
        get_stream_salt_count(clone_session(spark, {STREAM_SALTS_SETTING: "0"}))


def test_register_does_not_replace_existing_function(spark):
    session = clone_session(spark, {})
    session.sql("CREATE TEMPORARY FUNCTION ip2location(ip STRING) RETURN 'mine'")
    assert not IpLocations(session.createDataFrame([], RANGE_COLUMNS)).register()
    assert_rows(session.sql("SELECT ip2location('1.2.3.4')"), [("mine",)])


@pytest.mark.parametrize(
    "bounds, complaint",
    [
        ([(0, 10), (10, 20)], "overlap"),
        ([(0, 10**7), (5 * 10**6, 5 * 10**6)], "overlap"),
        ([(5, 5), (5, 5)], "overlap"),
        ([(9, 1)], "reversed"),
        ([(0, 2**60)], "beyond IPv4"),
    ],
)
def test_rejects_invalid_ip_ranges(spark, bounds, complaint):
    ranges_df = spark.createDataFrame(
        [(*pair, "", "", "") for pair in bounds], RANGE_COLUMNS
    )
    with pytest.raises(ValueError, match=complaint):
        IpLocations(ranges_df)
