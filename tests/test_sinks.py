"""Sink tests. JDBC tests use an embedded, in-process Derby database."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows, get_physical_plan
from tocsin import Files, Jdbc, Kafka, Sink
from tocsin.sinks import keyed
from tocsin.sinks.keyed import PrimaryKey
from tocsin.sinks.relational import KeyedDatabaseTable
from tocsin.sinks.sink import SinkTable
from tocsin.sinks.upsert_sql import dialect_for
from tocsin.storage import Folder
from tocsin.streaming.upkeep import compute_group_deltas, apply_increments

COLUMNS = "name STRING, version INT, note STRING"


@pytest.fixture
def files(tmp_path):
    return Files(str(tmp_path / "table"))


@pytest.fixture(params=["files", "database"])
def target(request, files, database_url):
    return files if request.param == "files" else Jdbc(database_url, "results")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), COLUMNS)


def test_upsert_is_last_write_wins_and_idempotent(spark, target, rows):
    sink = Sink("t", target, COLUMNS, key=["name"])
    assert_rows(sink.read(spark), [])
    sink.write(rows(("a", 5, "first"), ("b", 1, "stays")))
    for _ in range(2):
        sink.write(rows(("a", 1, None), ("c", None, "new")))
        assert_rows(
            sink.read(spark), [("a", 1, None), ("b", 1, "stays"), ("c", None, "new")]
        )


def test_upsert_ignores_stale_versions(spark, target, rows):
    sink = Sink("t", target, COLUMNS, key=["name"], version=["version"])
    sink.write(
        rows(("a", 5, "old"), ("b", 5, "old"), ("c", None, "old"), ("d", 5, "old"))
    )
    sink.write(
        rows(
            ("a", 4, "new"),
            ("b", 5, "new"),
            ("b", 3, "x"),
            ("c", 0, "new"),
            ("d", None, ""),
        )
    )
    assert_rows(
        sink.read(spark),
        [("a", 5, "old"), ("b", 5, "new"), ("c", 0, "new"), ("d", 5, "old")],
    )


def test_tombstone_deletes_key_unless_stale(spark, target, rows):
    sink = Sink(
        "t", target, COLUMNS, ["name"], ["version"], remove_when="note = 'gone'"
    )
    sink.write(rows(("a", 5, None), ("b", 5, "stays"), ("c", 5, "gone")))
    for _ in range(2):
        sink.write(rows(("a", 6, "gone"), ("b", 4, "gone"), ("d", 1, "new")))
        assert_rows(sink.read(spark), [("b", 5, "stays"), ("d", 1, "new")])


@pytest.mark.parametrize("unique", [True, False])
def test_upsert_shuffles_only_when_keys_may_be_duplicated(
    spark, files, monkeypatch, unique
):
    plans = []
    monkeypatch.setattr(
        Folder, "write_table", lambda _, name, df: plans.append(get_physical_plan(df))
    )
    table = SinkTable(spark, Sink("t", files, COLUMNS, key=["name"]))
    table.write(
        spark.range(100, numPartitions=4).selectExpr("string(id)", "1", "'new'"), unique
    )
    assert ["Exchange" in plan for plan in plans] == [not unique]


def test_incremental_updates_shuffle_only_stored_rows_matching_batch_keys(spark, files):
    schema = "member BIGINT, team INT, version INT, last_batch STRING"
    table = SinkTable(spark, Sink("t", files, schema, key=["member"]))
    for version in (1, 2):
        table.write(
            spark.range(1_000).selectExpr("id", "id % 3", str(version), "'earlier'")
        )
    batch_df = spark.range(7, 9).selectExpr("id AS member", "5 AS team", "3 AS version")
    deltas_df = compute_group_deltas(table, batch_df, "member", "team", ["version"])
    totals_df = apply_increments(
        table, batch_df.drop("team"), ["member"], "version", "next"
    )
    for df in (deltas_df, totals_df):
        plan_above_scan = get_physical_plan(df).split("FileScan")[0]
        assert plan_above_scan.rindex("LeftSemi, BuildRight") > plan_above_scan.rindex(
            "Exchange"
        )
        assert "GreaterThanOrEqual(member,7)" in get_physical_plan(df)
    assert_rows(deltas_df, [(5, 2), (1, -1), (2, -1)])
    assert_rows(totals_df, [(7, 5, "next"), (8, 5, "next")])


def test_replaced_folders_from_previous_runs_are_listed_for_expiry(
    spark, files, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_OPEN_FOLDERS", 2)
    sink = Sink("t", files, COLUMNS, key=["name"])
    for name in "abcd":
        sink.write(rows((name, 1, "")))
    table = keyed.KeyedParquetTable(
        spark, files.path, sink.schema, PrimaryKey(["name"])
    )
    replaced = {Path(path).name for path in table.replaced_folders()}
    active = {Path(path).parent.name for path in table.read().inputFiles()}
    assert len(active) == 2
    assert replaced == {path.name for path in Path(files.path).iterdir()} - active


def test_topic_sink_publishes_json_messages(spark, files, monkeypatch):
    schema = "msg_key STRING, logs STRUCT<text STRING, number INT>"
    input_df = spark.sql("SELECT 'k', ('a \"b\"', NULL)")
    sink = Sink("t", files, schema, topic=True)
    sink.write(input_df)
    assert sink.read(spark).collect() == [("k", ('a "b"', None))]

    # There is no real broker, so stub the writer and capture its calls.
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((options, writer._df.collect())),
    )
    Sink("t", Kafka("broker.invalid:9092", "out"), schema, topic=True).write(input_df)
    ((options, records),) = save_calls
    assert (options["format"], options["topic"]) == ("kafka", "out")
    assert records == [("k", '{"logs":{"text":"a \\"b\\"","number":null}}')]


def test_keep_oldest_supports_multiple_version_columns(spark, target):
    schema = "name STRING, time INT, arrival INT"
    sink = Sink("t", target, schema, ["name"], ["time", "arrival"], keep_oldest=True)
    sink.write(spark.createDataFrame([("a", 5, 5), ("b", 5, 5), ("c", 5, 5)], schema))
    sink.write(spark.createDataFrame([("a", 4, 9), ("b", 5, 4), ("c", 5, 6)], schema))
    assert_rows(sink.read(spark), [("a", 4, 9), ("b", 5, 4), ("c", 5, 5)])


@pytest.mark.parametrize("digest", [None, "digest"])
def test_key_digest_distinguishes_long_and_padded_keys(
    spark, database_url, rows, digest
):
    names = ["a", "a ", "A", "x" * 5000 + "1", "x" * 5000 + "2"]
    sink = Sink(
        "t", Jdbc(database_url, "results", key_digest=digest), COLUMNS, key=["name"]
    )
    for version in (1, 2):
        sink.write(rows(*((name, version, "") for name in names)))
    assert_rows(sink.read(spark), [(name, 2, "") for name in names])


def test_write_fails_on_key_collision_in_existing_table(spark, database_url, rows):
    jdbc_properties = {"createTableColumnTypes": "name VARCHAR(900)"}
    rows().write.jdbc(database_url, "results", properties=jdbc_properties)
    sink = Sink("t", Jdbc(database_url, "results"), COLUMNS, key=["name"])
    sink.write(rows(("x" * 800, 1, "")))
    assert_rows(sink.read(spark), [("x" * 800, 1, "")])
    with pytest.raises(RuntimeError, match="key_digest"):
        sink.write(rows(("a", 1, ""), ("a ", 2, "")))


def test_staged_rows_are_deduplicated_after_task_retry(
    spark, database_url, rows, monkeypatch
):
    original_load = KeyedDatabaseTable._load
    retried = []

    def load_with_retry(table, name, staged_df):
        original_load(table, name, staged_df)
        if not retried and not staged_df.isEmpty():
            retried.append(name)
            original_load(table, name, staged_df)

    monkeypatch.setattr(KeyedDatabaseTable, "_load", load_with_retry)
    sink = Sink("t", Jdbc(database_url, "results"), COLUMNS, key=["name"])
    sink.write(rows(("a", 1, "")))
    assert retried
    assert_rows(sink.read(spark), [("a", 1, "")])


def test_jdbc_read_is_partitioned_with_predicate_pushdown(spark, database_url, rows):
    partition_options = {
        "partitionColumn": "version",
        "lowerBound": "0",
        "upperBound": "80",
    }
    sink = Sink(
        "t", Jdbc(database_url, "results", partition_options), COLUMNS, key=["name"]
    )
    sink.write(rows(*((str(n), n or None, "") for n in range(100))))
    stored_df = sink.read(spark)
    assert (stored_df.rdd.getNumPartitions(), stored_df.count()) == (8, 100)
    assert "GreaterThan(version,90)" in get_physical_plan(
        stored_df.filter("version > 90")
    )


@pytest.mark.parametrize("digest", [None, "digest"])
def test_keyed_jdbc_table_partitions_reads_automatically(
    spark, database_url, rows, digest
):
    sink = Sink(
        "t", Jdbc(database_url, "results", key_digest=digest), COLUMNS, key=["version"]
    )
    records = [("", n, None) for n in range(-50, 50)]
    sink.write(rows(*records))
    assert_rows(sink.read(spark), records)
    assert sink.read(spark).selectExpr("spark_partition_id()").distinct().count() == 8


@pytest.mark.parametrize("url", ["jdbc:postgresql:alarms", "jdbc:h2:alarms"])
def test_upsert_sql_keeps_latest_version_in_duckdb(url):
    key = PrimaryKey(["k"], ["v"])
    with duckdb.connect() as conn:
        conn.sql("CREATE TABLE results AS FROM (VALUES ('a', 5), ('b', 5)) t(k, v)")
        conn.sql(
            "CREATE TABLE staged AS FROM (VALUES ('a', 4), ('b', 6), ('c', 1)) t(k, v)"
        )
        conn.sql(dialect_for(url).unique_index("results", ["k"]))
        conn.sql(dialect_for(url).upsert("results", "staged", ["k", "v"], ["k"], key))
        assert sorted(conn.sql("FROM results").fetchall()) == [
            ("a", 5),
            ("b", 6),
            ("c", 1),
        ]


def test_mysql_upsert_skips_stale_staged_rows():
    key = PrimaryKey(["k"], ["v"])
    statement = dialect_for("jdbc:mysql://db.invalid/x").upsert(
        "results", "staged", "kv", "k", key
    )
    insert_clause, subquery = statement.split(" SELECT * FROM ")
    subquery, update_clause = subquery.split(" ON DUPLICATE KEY UPDATE ")
    assert (insert_clause, update_clause) == (
        "INSERT INTO results (`k`, `v`)",
        "`v` = winner.`v`",
    )
    with duckdb.connect() as conn:
        conn.sql("CREATE TABLE results AS FROM (VALUES (1, 5), (2, 5)) t(k, v)")
        conn.sql(
            "CREATE TABLE staged AS FROM (VALUES (1, 4), (2, 6), (3, NULL)) t(k, v)"
        )
        actual = conn.sql("FROM " + subquery.replace("`", '"')).fetchall()
    assert sorted(actual) == [(2, 6), (3, None)]


def test_columns_are_matched_by_position_and_cast_to_sink_schema(spark, files):
    sink = Sink("t", files, "name VARCHAR(1), version INT, note STRING")
    sink.write(spark.sql("SELECT 'long' AS note, '7' AS name, 12L AS name"))
    assert_rows(sink.read(spark), [("long", 7, "12")])
    with pytest.raises(ValueError, match="3 columns, but the query gives 1"):
        sink.write(spark.range(1))


def test_not_null_violations_drop_rows_or_fail_entire_write(spark, files, rows):
    schema = "name STRING, version INT NOT NULL, note STRING"
    input_df = rows(("", 1, None), (None, None, "x"), ("b", None, "x"))
    strict_sink = Sink("t", files, schema, key=["name"])
    with pytest.raises(PySparkException, match="t requires a value in"):
        strict_sink.write(input_df)
    assert strict_sink.read(spark).count() == 0
    assert_rows(
        strict_sink.rejected(input_df).select("null_columns"),
        [("name,version",), ("version",)],
    )

    Sink("t", files, schema, key=["name"], on_null="drop").write(input_df)
    assert_rows(strict_sink.read(spark), [("", 1, None)])


def test_compaction_preserves_data_and_deletes_only_current_run_folders(
    spark, files, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_OPEN_FOLDERS", 3)
    monkeypatch.setattr(keyed, "READER_GRACE_SECONDS", 0)
    sink = Sink("t", files, COLUMNS, key=["name"], remove_when="version = 0")
    sink.write(rows(("a", 1, "earlier run")))
    (previous_run_folder,) = Path(files.path).iterdir()

    rng, table, expected = (
        Random(1),
        SinkTable(spark, sink),
        {"a": ("a", 1, "earlier run")},
    )
    for step in range(9):
        batch = [
            (name, rng.randrange(3), str(step)) for name in rng.sample("abcdef", 3)
        ]
        table.write(rows(*batch))
        expected |= {row[0]: row for row in batch}
        assert_rows(table.read(), [row for row in expected.values() if row[1]])
    assert previous_run_folder.exists()
    assert len(list(Path(files.path).iterdir())) <= 1 + keyed.MAX_OPEN_FOLDERS


def test_write_fails_on_concurrent_compaction_conflict(spark, files, rows, monkeypatch):
    original_write_table = Folder.write_table

    def write_with_concurrent_compaction(folder, name, df):
        original_write_table(folder, name, df)
        folder.make("writes-0000000000-0000000009")

    monkeypatch.setattr(Folder, "write_table", write_with_concurrent_compaction)
    with pytest.raises(RuntimeError, match="another job"):
        Sink("t", files, COLUMNS, key=["name"]).write(rows(("a", 1, "")))


def test_large_folder_is_not_rewritten_for_small_upserts(
    spark, files, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_OPEN_FOLDERS", 2)
    table = SinkTable(spark, Sink("t", files, COLUMNS, key=["name"]))
    table.write(spark.range(20_000).selectExpr("id", "1", "sha(string(id))"))
    for step in range(3):
        table.write(rows(("7", step, "changed")))
    assert len(list(Path(files.path).glob("writes-0000000001-*"))) == 1
    assert_rows(table.read().filter("name = '7'"), [("7", 2, "changed")])
