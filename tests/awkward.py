"""Small synthetic tables of edge-case rows for the tests.

Values are sampled from short lists, so keys collide and timestamps fall exactly on window
boundaries and gap thresholds. One hot key covers over a third of each log. Any column can be null.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime
from random import Random

ARCHIVE_START = 1_709_481_600
TOPIC_START = 1_711_900_800

SERVICES = [
    "gate",
    "Gate",
    "gate ",
    "",
    "helpdesk",
    "战报",
    "café",
    "cafe\u0301",
    "💥",
    "ｚ",
]
ADDRESSES = [
    *(
        "10.0.0.1",
        "10.0.0.0",
        "10.0.15.255",
        "10.0.16.0",
        "010.000.000.001",
        "10.9.0.0",
    ),
    *(
        "255.255.255.255",
        "0.0.0.0",
        "10.0.0.256",
        "10.0.0",
        " 10.0.0.1",
        "10.0.0.1\n",
        "",
    ),
    *("10.0.0.1:80", "::1", "10.0.0.١", "0010.0.0.1", "192.0.2.1"),
]
SUMMARIES = [
    "[net_stall] <lease timed out>: shard: 1, shard: 2, realm: a: b",
    "[net_stall] <lease timed out>: shard: 13, , plain, : empty, realm: ",
    "[peer_down]\t <>  \r\n next",
    " [Peer_Down] <a <b> c> was refused>: x: 1>: y: 2",
    "[bad1] > before < open",
    '<排行榜 💥 "quoted", back\\slash and a message of more than thirty characters>',
    "Timed Out after ٣ tries ",
    "",
]
DETAILS = [
    "boom\r\n  at a.b(c:1)\r\n\tat d.e(f:2) \n at a.b(c:1)\nat \nat  two\nthat is\n at no",
    "at d.e(f:2)\rat still the same line",
    ' "quoted", \\N and \\ ',
    "null",
    "",
]
DATES = [
    "2024-03-04",
    "2024-3-4",
    "2024-02-30",
    "1969-12-31",
    "1970-01-01",
    "2038-01-01",
    "",
]
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " \t\r\n",
        "null",
        "[]",
        '[{"logs":{}}]',
        "plain text",
        "{'logs':{}}",
        "{}",
    ),
    *(
        '{"logs":{"mtime":1',
        '{"logs":{"mtime":1}} tail',
        '{"logs":{"mtime":1}}}',
        '{"logs":""}',
    ),
    *('{"headers":[],"logs":{"mtime":"x"}}', '{"logs":null}', '{"Logs":{"mtime":5}}'),
    *('{"logs":{"mtime":1.5}}', '{"logs":{"mtime":" 5"}}', '{"logs":{"mtime":"+5"}}'),
    *('{"logs":{"mtime":2147483648}}', '{"logs":{"mtime":60,"level":true}}'),
    '{"headers":7,"logs":{"new \\"one\\"":[1],"o":{"a":null},"":false,"s":"true"}}',
]


class _EdgeCaseRandom(Random):
    def pick(self, values: list):
        """Return the first value (40%), None (5%) or a uniformly sampled value (55%)."""
        draw = self.random()
        return values[0] if draw < 0.4 else None if draw < 0.45 else self.choice(values)

    def time(self, base_time: int) -> int | None:
        if self.random() < 0.08:
            return self.choice([None, 0, 1, -1, -61, -301, -3601, -90_000, 547_500_000])
        offset = self.choice(
            [0, 0, 1, 59, 60, 120, 299, 300, 301, 600, 1799, 1800, 3600, 3601]
        )
        return base_time - base_time % 7200 - self.choice([0, 0, 0, 86_400]) + offset


def _generate_archive_rows(
    rng: _EdgeCaseRandom, num_messages: int, make_record
) -> list[dict]:
    rows = []
    for i in range(num_messages):
        arrival_time = ARCHIVE_START + i * 12 // num_messages * 190_000
        is_resend = rows and rng.random() < 0.05
        fields = (
            rows[-1]
            if is_resend
            else {"mtime": rng.time(arrival_time), **make_record()}
        )
        received_at = datetime.fromtimestamp(arrival_time + i / 7, UTC)
        row = {**fields, "msg_id": (i - 20) * 2**53 + 1, "received_at": received_at}
        rows += [row] * rng.choice([1] * 20 + [2, 9])
    rng.shuffle(rows)
    return rows


def _generate_topic_rows(
    rng: _EdgeCaseRandom, log_name: str, make_record
) -> list[dict]:
    rows = []
    for i in range(400):
        # 1,711,973,430 is the start timestamp of the drills' second input batch.
        arrival_time = 1_711_973_430 + i // 134 * 86_400 + (i % 134 - 67) * 10
        fields = {**make_record(), "mtime": rng.time(arrival_time)}
        fields = {
            name: str(value) if isinstance(value, int) and rng.random() < 0.1 else value
            for name, value in fields.items()
            if value is not None or rng.random() < 0.5
        }
        headers = {
            "app_id": rng.pick([1, "1", 2]),
            "log_name": rng.pick([log_name, "other"]),
        }
        payload = json.dumps(
            {"logs": fields, "headers": headers}, ensure_ascii=i % 2 == 0
        )
        if i % 15 == 0 and i // 15 < len(MALFORMED_PAYLOADS):
            payload = MALFORMED_PAYLOADS[i // 15]
        received_at = datetime.fromtimestamp(arrival_time, UTC)
        rows.append({"msg_id": i, "received_at": received_at, "payload": payload})
    return rows


def _make_executor_config(
    executor_id: int | None,
    unit: str,
    length: int,
    group_fields: list | None,
    **overrides,
) -> dict:
    return {
        "id": executor_id,
        "cycle_type": {"unit": unit, "n": length},
        "type": "count",
        "group_field": group_fields,
        "calculate_field": "ip",
        "store": {"target_db_name": "ops", "target_table_name": "same table"},
        **overrides,
    }


CONFLICTING_OR_INVALID_EXECUTORS = [
    _make_executor_config(1, "minute", 7, ["level", "mtime", "level"]),
    _make_executor_config(1, "hour", 1, [], calculate_field="Level"),
    _make_executor_config(2, "day", 1, []),
    _make_executor_config(None, "hour", 1, []),
    _make_executor_config(3, "hour", 1, None),
    None,
]
SPECIAL_NAME_EXECUTORS = [
    _make_executor_config(
        4, "hour", 5, ["ip"], store=None, result_field_name="a `b`.c"
    ),
    _make_executor_config(5, "minute", 1, ["it's.absent"]),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = _EdgeCaseRandom(seed)

    def make_error_record() -> dict:
        return {
            "pid": rng.pick([2**53 + 1, 2**53 + 3]),
            "related_app_id": rng.pick([1, 0, -1]),
            "child_app": rng.pick(SERVICES[:2] * 8 + SERVICES),
            "summary": rng.pick(SUMMARIES),
            "level": rng.pick([3, 1, 2, 4, 5, 0, 99]),
            "ip": rng.pick(ADDRESSES),
            "detail": rng.pick(DETAILS),
            "mdate": rng.pick(DATES),
        }

    def make_role_record() -> dict:
        return {
            "pid": rng.pick([1, 2]),
            "role_id": rng.pick(list(range(400))),
            "account_name": rng.pick(
                ["007", "7", "", "a", "A", *map(str, range(100, 160))]
            ),
            "upf": rng.pick([1, 2]),
            "server_id": rng.pick([1, 2, 30, 50, 53, 99]),
            "platform": rng.pick([500, 501]),
            "via": rng.pick(["1|500", ""]),
            "device_id": rng.pick(["0000-00", "", *(f"d{n}" for n in range(900))]),
            "ip": rng.pick(ADDRESSES),
        }

    def make_ban_record() -> dict:
        reason = {"category": rng.pick([1, 2, 3]), "auto": rng.pick([1, 0])}
        return (
            make_role_record()
            | reason
            | {"ban_key": rng.pick(["k", ""]), "is_retran": rng.pick([0, 1])}
        )

    # A chain of 39 merges, a path into a cycle, a self-merge, a reverted merge and a corrected one.
    merges = [(server, 0, server + 1) for server in range(1, 40)]
    merges += [
        (50, 0, 51),
        (51, 0, 52),
        (52, 0, 51),
        (53, 0, 53),
        (60, 0, 1),
        (60, 9, None),
    ]
    merges += [(61, 5, 1), (61, 5, 999)]
    merges += [(1, rng.time(TOPIC_START - n * 9000) or 0, 2) for n in range(260)]
    return {
        "error_history": _generate_archive_rows(rng, 900, make_error_record),
        "role_creations": _generate_archive_rows(rng, 500, make_role_record),
        "ban_history": _generate_archive_rows(rng, 300, make_ban_record),
        "error_messages": _generate_topic_rows(rng, "app_error", make_error_record),
        "ban_messages": _generate_topic_rows(rng, "bans", make_ban_record),
        "stored_error_alarms": [
            (1, "gate", summary, 3, "10.0.0.1", count, None, mtime)
            for summary, count, mtime in zip(
                SUMMARIES,
                ["007", "7\n", None, "", "1234567890", "-1", "٣", "999999999"],
                [None, 0, 2_000_000_000, 1_712_149_200] * 2,
            )
        ],
        "stored_ban_alarms": [
            (None, None, 0),
            (1, "x", ARCHIVE_START),
            (None, "y", 7),
            (3, "", -1800),
        ],
        "ip_ranges": [
            (0, 0, None, None, None),
            (167_772_161, 167_776_255, "国", "a,b", ""),
            (167_776_256, 169_000_000, "国", None, "市"),
            (2**32 - 2, 2**32 - 1, "top", "of", "space"),
        ],
        "server_versions": [
            (
                change_id,
                server,
                start,
                rng.pick(["1.0", "2.0"]),
                rng.pick(["open", "full"]),
                merged_into,
            )
            for change_id, (server, start, merged_into) in enumerate(merges)
        ],
        "alarm_rules": [
            *(
                (1, None, None, None, 0, None),
                (2, 1, 3, 3, 2, "page"),
                (3, 1, 3, 3, 2, "page"),
            ),
            *(
                (4, 0, 4, None, 1, "ticket"),
                (5, 1, 5, 2, 1, "never"),
                (6, 1, 1, 5, None, "off"),
            ),
        ],
        "metric_specs": [
            (1, [1, 1, None], "app_error", True, CONFLICTING_OR_INVALID_EXECUTORS),
            (2, [2, 1], "other", True, SPECIAL_NAME_EXECUTORS),
            (3, None, None, True, [_make_executor_config(6, "hour", 1, [])]),
            (4, [1], "bans", None, [_make_executor_config(7, "hour", 1, [])]),
        ],
    }
