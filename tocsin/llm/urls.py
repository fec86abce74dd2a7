"""Filter URLs with allowlists and blocklists of hosts and paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)

from tocsin.llm.rows import pack_columns, unpack_columns
from tocsin.llm.text import ascii_lower, null_to_empty
from tocsin.operators.joins import join_lookup
from tocsin.storage import materialize

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule` and its `verdict`.

    A rule (`host`, `path`, `verdict`) matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest rule takes precedence; ties go to the longer host, then to
    "block". If no rule matches, the verdict is `default`.

    Each URL is expanded into the host suffixes and path prefixes that could match a rule. These
    are joined to the rules on the first `prefix_bytes` of their SHA-256 digests, and matches are
    verified against the full digest, so the cost per URL does not grow with the number of rules.

    A null URL, or one without "://", has an empty host and path. Rows are evaluated independently.
    A null rule path is treated as empty; rules without a host or a verdict are ignored.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes from 1 to 7"
        )
    url = null_to_empty("url")
    parsed_df = pack_columns(
        pages,
        host=ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    )
    verdicts_df = _find_best_matching_rules(
        parsed_df.select("host", "path"), _validate_rules(rules), prefix_bytes
    )
    return unpack_columns(
        join_lookup(
            parsed_df, materialize(verdicts_df, "url-verdicts"), ["host", "path"]
        ),
        "host",
        "path",
        "rule",
        verdict=coalesce("verdict", lit(default)),
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows of `pages` that `apply_url_rules` allows, unchanged."""
    verdicts_df = apply_url_rules(pack_columns(pages, url=col("url")), rules, default)
    return unpack_columns(verdicts_df.filter("verdict = 'allow'"))


def _validate_rules(rules: DataFrame) -> DataFrame:
    verdict = col("verdict")
    verdict_error = raise_error(concat(lit("a rule has the unknown verdict "), verdict))
    valid_df = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        ascii_lower(col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        when(verdict.isin(*VERDICTS), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
    )
    return materialize(valid_df.distinct(), "url-rules")


def _find_best_matching_rules(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each distinct matched URL."""
    digest_prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast(
        "long"
    )
    precedence = struct(
        F.length(concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        concat("host", "path").alias("rule"),
        "digest",
    )
    rule_lookup_df = (
        rules.withColumn("digest", _digest("host", "path"))
        .groupBy(digest_prefix.alias("short"))
        .agg(collect_list(precedence).alias("rules"))
    )
    probes_df = _hash_url_expressions(urls, rules).withColumn("short", digest_prefix)
    verified_rules = F.filter("rules", lambda rule: rule["digest"] == col("digest"))
    return (
        join_lookup(
            probes_df, materialize(rule_lookup_df, "url-prefixes"), ["short"], "inner"
        )
        .select("host", "path", explode(verified_rules).alias("fitting"))
        .groupBy("host", "path")
        .agg(F.max("fitting").alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _hash_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute a `digest` per (host suffix, path prefix) pair, for the lengths found in `rules`."""
    n_labels = size(split("host", r"\."))
    path_length = F.length("path")
    label_counts, path_lengths = rules.agg(
        collect_set(n_labels), collect_set(path_length)
    ).first()
    suffixes = array(
        *(substring_index("host", ".", -count) for count in label_counts or [1])
    )
    prefixes = array(*(substring("path", 1, length) for length in path_lengths or [0]))
    return (
        urls.withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("prefix", explode(array_distinct(prefixes)))
        .select("host", "path", _digest("suffix", "prefix").alias("digest"))
    )


def _digest(host: str, path: str) -> Column:
    """Hash a host and path with SHA-256. "?" is a safe delimiter because neither contains it."""
    return unhex(sha2(concat_ws("?", host, path), 256))
