from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException

from tests.llm.support import lower, table, with_conflicting_columns
from tests.support import assert_rows, collect_row_counts
from tocsin.llm.urls import drop_blocked, apply_url_rules
from tocsin.operators.joins import BROADCAST_LIMIT_SETTING
from tocsin.session import clone_session

RULE_COLUMNS = "verdict STRING, host STRING, path STRING"
RULES = [
    ("block", "net", "/"),
    ("allow", "Example.NET", "/en/"),
    ("block", "example.net", "/en/ad"),
    ("allow", "tie.example", "/"),
    ("block", "tie.example", "/"),
    ("block", "example", "/ab"),
    ("allow", "a.example", "/"),
    ("block", "whole.example", None),
    ("block", None, "/"),
    (None, "example", "/"),
    *(("block", f"site{n}.example", "/") for n in range(600)),
]
URLS = [
    None,
    "",
    "example.net/en/",
    "http://example.net",
    "http://example.net?to=/en/",
    "http://WWW.Example.Net/en/1#top",
    "http://example.net/EN/",
    "http://example.net/en/advert",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "x?u=a://É.net/é\n/b://c",
    "http://tie.example/",
    "http://a.example/ab",
    "http://whole.example",
    "://",
    "http://" + "a." * 5_000 + "example.net/en/" + "b/" * 5_000,
    *(f"https://m.site{n}.example/page" for n in range(590, 620)),
    *["http://example.net/de/"] * 50,
]


def _brute_force_verdict(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower(host), slash + path
    valid_rules = [
        (verdict, lower(domain), prefix or "")
        for verdict, domain, prefix in RULES
        if verdict and domain
    ]
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in valid_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize(
    ("prefix_bytes", "broadcast_limit"), [(4, "1000000"), (1, "0")]
)
def test_verdicts_match_brute_force_even_if_prefixes_collide(
    spark, prefix_bytes, broadcast_limit
):
    spark = clone_session(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit})
    pages_df = table(spark, "url STRING", zip(URLS))
    result_df = apply_url_rules(
        pages_df, table(spark, RULE_COLUMNS, RULES), prefix_bytes=prefix_bytes
    )
    assert_rows(result_df, map(_brute_force_verdict, URLS))


def test_drop_blocked_preserves_input_columns(spark):
    pages_df = with_conflicting_columns(
        table(spark, "url STRING, verdict STRING", zip(URLS[:9], URLS))
    )
    allowed_df = drop_blocked(
        pages_df, with_conflicting_columns(table(spark, RULE_COLUMNS, RULES)), "block"
    )
    assert collect_row_counts(allowed_df) == collect_row_counts(
        pages_df.filter("url LIKE '%#top'")
    )


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages_df = table(spark, "url STRING", [("a://b/c",)])
    empty_rules_df = table(spark, RULE_COLUMNS, [])
    assert_rows(
        apply_url_rules(pages_df, empty_rules_df),
        [("a://b/c", "b", "/c", None, "allow")],
    )
    assert apply_url_rules(
        pages_df.limit(0), table(spark, RULE_COLUMNS, RULES)
    ).isEmpty()
    with pytest.raises(PySparkException, match="unknown verdict deny"):
        apply_url_rules(pages_df, table(spark, RULE_COLUMNS, [("deny", "b", "/")]))
