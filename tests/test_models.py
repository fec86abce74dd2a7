"""Tests for model accuracy on held-out rows, data leakage and edge-case input."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from collections import Counter
from itertools import combinations
from math import comb, hypot, log1p
from pathlib import Path
from random import Random
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from tests.support import query_duckdb, assert_rows, collect_row_counts, write_tables
from tocsin.functions.times import DAY, HOUR, WEEK
from tocsin.queries.models import TRAINING_END as CUT
from tocsin.queries.models.clusters import cluster_errors, error_summary_clusters
from tocsin.queries.models.levels import error_level_prediction
from tocsin.queries.models.risk import ban_risk_scores
from tocsin.queries.models.volume import error_volume_forecast

HOURLY_ERRORS_SQL = """
    SELECT child_app, floor(mtime / 3600)::BIGINT * 3600, count(*) FROM error_history
    WHERE child_app IS NOT NULL AND mtime IS NOT NULL GROUP BY ALL"""
LATER_ROLES_SQL = f"""
    SELECT role_id, EXISTS (FROM ban_history b WHERE b.role_id = r.role_id
                            AND b.mtime::BIGINT - made BETWEEN 0 AND {2 * DAY})
    FROM (SELECT role_id, min(mtime) AS made FROM role_creations GROUP BY ALL) r
    WHERE role_id IS NOT NULL AND made >= {CUT}"""
QUERIED_ERRORS_SQL = f"""
    SELECT DISTINCT msg_id, level FROM error_history
    WHERE (level BETWEEN 1 AND 5 AND mtime < {CUT}) IS NOT TRUE"""


def stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_forecast_covers_full_week_and_beats_seasonal_naive_baseline(
    spark, tables, sample_dir
):
    counts = Counter(
        {
            row[:2]: row[2]
            for row in collect_row_counts(query_duckdb(tables, HOURLY_ERRORS_SQL))
        }
    )
    train_counts = {
        key: n for key, n in counts.items() if CUT - 3 * WEEK <= key[1] < CUT
    }
    keys = [
        (s, h)
        for s in {s for s, _ in train_counts}
        for h in range(CUT, CUT + WEEK, HOUR)
    ]
    rows = error_volume_forecast(spark, tables).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*key, counts[key]) for key in keys
    )
    assert all(row.forecast >= 0 for row in rows)
    assert sum(row.forecast for row in rows) == pytest.approx(
        sum(train_counts.values()) / 3
    )
    if tables == sample_dir:
        baseline_sse = sum(
            (actual - counts[s, hour - WEEK]) ** 2 for s, hour, actual, _ in rows
        )
        assert (
            sum((row.actual - row.forecast) ** 2 for row in rows) < 0.8 * baseline_sse
        )


def test_forecast_does_not_leak_future_data(spark, sample_dir, tmp_path):
    history = [
        row
        for row in stored_rows(sample_dir, "error_history")
        if (row["mtime"] or CUT) < CUT
    ]
    train_only_df = error_volume_forecast(
        spark, write_tables(tmp_path, {"error_history": history})
    )
    full_data_df = error_volume_forecast(spark, sample_dir)
    assert collect_row_counts(train_only_df.drop("actual")) == collect_row_counts(
        full_data_df.drop("actual")
    )


def test_ban_risk_scores_are_valid_and_exceed_auc_threshold(spark, tables, sample_dir):
    scores = ban_risk_scores(spark, tables).toArrow()
    assert collect_row_counts(scores.drop_columns("risk")) == collect_row_counts(
        query_duckdb(tables, LATER_ROLES_SQL)
    )
    scores_pdf = scores.to_pandas()
    assert scores_pdf.risk.between(0, 1).all()
    if tables == sample_dir:
        n_pos = scores_pdf.banned.sum()
        n_neg = (~scores_pdf.banned).sum()
        u_statistic = (
            scores_pdf.risk.rank()[scores_pdf.banned].sum() - n_pos * (n_pos + 1) / 2
        )
        assert u_statistic / (n_pos * n_neg) > 0.75


def test_ban_risk_does_not_leak_future_bans_or_roles(spark, sample_dir, tmp_path):
    snapshot = {
        table: [
            row
            for row in stored_rows(sample_dir, table)
            if (row["mtime"] or 0) < cutoff
        ]
        for table, cutoff in (("ban_history", CUT), ("role_creations", CUT + 3 * DAY))
    }
    snapshot_scores = dict(
        ban_risk_scores(spark, write_tables(tmp_path, snapshot))
        .drop("banned")
        .collect()
    )
    full_scores = dict(ban_risk_scores(spark, sample_dir).drop("banned").collect())
    assert snapshot_scores and snapshot_scores == {
        role: full_scores[role] for role in snapshot_scores
    }


def test_levels_are_predicted_for_all_non_training_errors(spark, tables, sample_dir):
    rows = error_level_prediction(spark, tables).collect()
    assert Counter(row[:2] for row in rows) == collect_row_counts(
        query_duckdb(tables, QUERIED_ERRORS_SQL)
    )
    assert {row.predicted_level for row in rows} <= {1, 2, 3, 4, 5}
    if tables == sample_dir:
        is_correct = [
            row.level == row.predicted_level for row in rows if row.level in range(1, 6)
        ]
        assert sum(is_correct) / len(is_correct) > 0.8


def test_level_prediction_does_not_leak_held_out_labels(spark, sample_dir, tmp_path):
    errors = [
        row | {"level": 5} if (row["mtime"] or 0) >= CUT else row
        for row in stored_rows(sample_dir, "error_history")
    ]
    relabeled_df = error_level_prediction(
        spark, write_tables(tmp_path, {"error_history": errors})
    )
    baseline_df = error_level_prediction(spark, sample_dir)
    assert collect_row_counts(relabeled_df.drop("level")) == collect_row_counts(
        baseline_df.drop("level")
    )


def test_clustering_uses_stack_traces_and_falls_back_to_message_text(spark):
    # Synthetic errors; the first item of each tuple is the ground-truth root cause.
    pool_trace = "pool empty\n at db.take(db:4)\n at db.open(db:9)"
    disk_trace = "no space\n at file.write(file:2)\n at log.flush(log:7)"
    errors = [
        *[("pool", "[db] <no free connection>: waited: 31", pool_trace)] * 3,
        ("pool", "连接池耗尽 7", pool_trace),
        ("pool", "[db] <No free connection> again", None),
        *[("disk", "[io] <write failed>", disk_trace)] * 2,
        ("network", "[net] <write failed>", "reset\n at socket.send(socket:1)"),
        ("alone", "12345", "look at this note"),
    ]
    rows = [
        (msg_id, summary, detail) for msg_id, (_, summary, detail) in enumerate(errors)
    ]
    schema = "msg_id BIGINT, summary STRING, detail STRING"
    clusters_df = cluster_errors(spark.createDataFrame(rows, schema))
    assert_rows(
        clusters_df.select(
            "cluster_signature", "cluster_signatures", "cluster_errors"
        ).distinct(),
        [("[db] <no free connection>: waited: #", 3, 5), ("[io] <write failed>", 1, 2)]
        + [("[net] <write failed>", 1, 1), ("#", 1, 1)],
    )


def _pairwise_f1(y_true: list, y_pred: list) -> float:
    def count_pairs(labels) -> int:
        return sum(comb(size, 2) for size in Counter(labels).values())

    return (
        2
        * count_pairs(zip(y_true, y_pred))
        / (count_pairs(y_true) + count_pairs(y_pred))
    )


def test_clustering_recovers_root_causes_better_than_grouping_by_message(spark):
    # Synthetic errors: 40 root causes, each with three message variants and one noisy stack trace.
    rng = Random(3)

    def random_tokens(count: int) -> list[str]:
        return ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(count)]

    words, framework_frames, errors = random_tokens(60), random_tokens(12), []
    for cause in range(40):
        messages = [" ".join(rng.sample(words, 4)) for _ in range(3)]
        stack = random_tokens(7) + rng.sample(framework_frames, 5)
        for _ in range(75):
            message = rng.choice(messages)
            realm = rng.choice(words)
            frames = [frame for frame in stack if rng.random() < 0.9] + random_tokens(1)
            detail = rng.choice([None, "gave up", "\n at ".join([message, *frames])])
            errors.append((cause, message, f"<{message}>: realm: {realm}", detail))
    errors += [
        (-1, "disk write failed", f"[{tag}] <disk write failed>", None) for tag in "ab"
    ]
    long_message = (
        "disk write failed while the journal was being rotated on the standby"
    )
    errors += [(-2, long_message, f"<{long_message}>", None)] * 9

    rows = [(msg_id, *error[2:]) for msg_id, error in enumerate(errors)]
    clusters_df = cluster_errors(
        spark.createDataFrame(rows, "msg_id INT, summary STRING, detail STRING")
    )
    cluster_by_signature = dict(clusters_df.select("signature", "cluster_id").collect())
    causes, messages, summaries, _ = zip(*errors)
    cluster_ids = [cluster_by_signature[summary] for summary in summaries]
    assert len(set(zip(messages, cluster_ids))) == len(set(messages))
    assert (
        _pairwise_f1(causes, cluster_ids) > 0.95 > 0.6 > _pairwise_f1(causes, messages)
    )


def _brute_force_cosine_similarities(
    documents: list[set],
) -> dict[tuple[int, int], float]:
    doc_freq = Counter(term for doc in documents for term in doc)
    idf = {term: log1p(len(documents) / count) for term, count in doc_freq.items()}
    norms = [hypot(*map(idf.get, doc)) or 1 for doc in documents]
    return {
        (a, b): round(
            sum(idf[term] ** 2 for term in doc_a & doc_b) / norms[a] / norms[b], 9
        )
        for (a, doc_a), (b, doc_b) in combinations(enumerate(documents), 2)
    }


def _brute_force_clusters(errors: list[tuple[list, list]]) -> list[int]:
    """Return a cluster label for each (words, frames) error. Word lists must be unique."""
    trace_sims = _brute_force_cosine_similarities([set(frames) for _, frames in errors])
    text_sims = _brute_force_cosine_similarities(
        [{*words, *zip(words, words[1:])} for words, _ in errors]
    )
    edges = [
        pair
        for pair, sim in trace_sims.items()
        if max(sim, (sim + text_sims[pair]) / 2) >= 0.7
    ]
    candidates = [(-sim, *pair) for pair, sim in text_sims.items() if sim >= 0.7]
    nearest_neighbors = {}
    for _, node, neighbor in sorted(
        candidates + [(neg_sim, b, a) for neg_sim, a, b in candidates]
    ):
        if not errors[node][1]:
            nearest_neighbors.setdefault(node, neighbor)
    labels = list(range(len(errors)))
    for a, b in [*edges, *nearest_neighbors.items()]:
        min_label, max_label = sorted([labels[a], labels[b]])
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def test_clustering_matches_brute_force_with_many_near_threshold_pairs(spark):
    # Synthetic errors with frames and words drawn from small vocabularies. Most share framework
    # frames, which puts their similarity just below the threshold.
    rng = Random(5)

    def random_tokens(count: int) -> list[str]:
        return ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count)]

    framework_frames = random_tokens(60)
    frames = random_tokens(250)
    words = random_tokens(12)
    errors = [
        (random_tokens(2), framework_frames + rng.sample(frames, 4)) for _ in range(700)
    ]
    errors += [(random_tokens(2), stack) for _, stack in errors[:40] + errors[:1] * 20]
    phrases = rng.sample(list(combinations(words, 6)), 300)
    errors += [(list(phrase), []) for phrase in phrases[:200]]
    errors += [
        (list(phrase), framework_frames + rng.sample(frames, 7))
        for phrase in phrases[200:]
    ]
    rng.shuffle(errors)

    rows = [
        (msg_id, f"<{' '.join(message)}>", "\n".join(f" at {frame}" for frame in stack))
        for msg_id, (message, stack) in enumerate(errors)
    ]
    clusters_df = cluster_errors(
        spark.createDataFrame(rows, "msg_id INT, summary STRING, detail STRING")
    )
    cluster_by_signature = dict(clusters_df.select("signature", "cluster_id").collect())
    cluster_ids = [cluster_by_signature[summary] for _, summary, _ in rows]
    expected = _brute_force_clusters(errors)
    assert len(set(cluster_ids)) == len(set(expected)) > 100
    assert cluster_ids == expected


def _count_shuffled_rows(work_dir: Path, *cli_args: str) -> int:
    """Run a CLI command with auto-broadcast disabled and count the shuffle records written."""
    event_log_dir = work_dir / "events"
    event_log_dir.mkdir()
    submit_args = (
        "--master local[4] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4"
        " --conf spark.sql.autoBroadcastJoinThreshold=-1 --conf spark.eventLog.enabled=true"
        " --conf spark.eventLog.compress=false --conf spark.eventLog.rolling.enabled=false"
        f" --conf spark.eventLog.dir={event_log_dir.as_uri()} pyspark-shell"
    )
    env_vars = {
        "PYSPARK_SUBMIT_ARGS": submit_args,
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }
    command = [sys.executable, "-m", "tocsin", *cli_args]
    subprocess.run(
        command, cwd=work_dir, env=os.environ | env_vars, check=True, timeout=600
    )
    with next(event_log_dir.glob("local-*")).open() as log:
        task_metrics = filter(
            None, (json.loads(event).get("Task Metrics") for event in log)
        )
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )


def test_long_stack_traces_are_not_shuffled_once_per_pair(spark, tmp_path):
    # Synthetic errors. Each stack trace has one near-duplicate, and its similarity to the rest
    # is just below the threshold.
    rng = Random(7)

    def random_tokens(count: int) -> list[str]:
        return ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count)]

    frames = random_tokens(900)
    stacks = [rng.sample(frames, 560) for _ in range(65)]
    errors = [
        (random_tokens(2), stack[:depth]) for stack in stacks for depth in (560, 400)
    ]
    rows = [
        {
            "msg_id": msg_id,
            "summary": " ".join(message),
            "detail": "\n at ".join(["", *stack]),
        }
        for msg_id, (message, stack) in enumerate(errors)
    ]
    data_dir = write_tables(tmp_path / "tables", {"error_history": rows})
    query_args = ["query", "models.clusters.error_summary_clusters", data_dir]
    shuffled_row_count = _count_shuffled_rows(
        tmp_path, *query_args, f"--output={tmp_path}/answer"
    )

    clusters_df = spark.read.parquet(f"{tmp_path}/answer")
    cluster_by_signature = dict(clusters_df.select("signature", "cluster_id").collect())
    assert [
        cluster_by_signature[row["summary"]] for row in rows
    ] == _brute_force_clusters(errors)
    assert len(set(cluster_by_signature.values())) == len(stacks)
    assert 0 < shuffled_row_count < 30 * sum(len(stack) for _, stack in errors)


def test_clusters_count_each_error_exactly_once(spark, tables):
    expected_sql = """
        SELECT regexp_replace(summary, '[0-9]+', '#', 'g'), count(*) FROM error_history
        WHERE summary IS NOT NULL GROUP BY ALL"""
    clusters_df = error_summary_clusters(spark, tables).select("signature", "errors")
    assert collect_row_counts(clusters_df) == collect_row_counts(
        query_duckdb(tables, expected_sql)
    )
