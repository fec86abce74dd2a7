"""Parse error summaries and details.

A summary usually has the format `[tag] <message>: name: value, name: value`, and a detail may
contain a stack trace. Input text is never truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

_TAG_PATTERN = r"\A\[([A-Za-z_]+)\]"
_MESSAGE_PATTERN = r"\A[^<]*+<([^>]*+)>"
ATTRIBUTES_MARKER = ">: "
STACK_ENTRY_MARKER = "at "


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), regexp_extract(text, pattern, 1))


def single_spaced(text: Column) -> Column:
    """Collapse runs of spaces, tabs and line breaks into single spaces and trim the result."""
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))


def signature(text: Column) -> Column:
    """Replace digit runs with '#' so errors that differ only in IDs or timings group together."""
    return regexp_replace(text, "[0-9]+", "#")


def tag(summary: Column) -> Column:
    """Extract the leading `[tag]` in lowercase, or null if absent."""
    return lower(_regexp_extract_or_null(summary, _TAG_PATTERN))


def message(summary: Column) -> Column:
    """Extract the text between the first '<' and the next '>', or null if absent."""
    return _regexp_extract_or_null(summary, _MESSAGE_PATTERN)


def extract_attribute_pairs(summary: Column) -> Column:
    """Extract an array of (attribute, place, value) structs, sorted by those fields in order."""
    marker_pos = instr(summary, ATTRIBUTES_MARKER)
    attributes_text = when(
        marker_pos > 0, substr(summary, marker_pos + len(ATTRIBUTES_MARKER))
    )
    entries = F.filter(split(attributes_text, ", "), lambda entry: entry.contains(": "))

    def parse_pair(entry: Column, index: Column) -> Column:
        return struct(
            substring_index(entry, ": ", 1).alias("attribute"),
            index.alias("place"),
            substr(entry, instr(entry, ": ") + 2).alias("value"),
        )

    return sort_array(transform(entries, parse_pair))


def keep_last_per_attribute(pairs: Column) -> Column:
    """Deduplicate the output of `extract_attribute_pairs`, keeping the last pair per attribute."""
    return F.filter(
        pairs,
        lambda pair, i: ~pair["attribute"].eqNullSafe(get(pairs, i + 1)["attribute"]),
    )


def extract_stack_frames(detail: Column) -> Column:
    """Extract stack frames, top first: the text after a leading "at " on each trimmed line."""
    lines = transform(split(detail, "\n"), lambda line: btrim(line, lit(" \t\r")))
    entries = F.filter(lines, lambda line: line.startswith(STACK_ENTRY_MARKER))
    return transform(
        entries, lambda entry: substr(entry, lit(len(STACK_ENTRY_MARKER) + 1))
    )


def words(text: Column) -> Column:
    """Tokenize `text` into lowercase words (empty if null). Each Chinese character is one token."""
    word_pattern = r"\p{IsHan}|[\p{L}_&&[^\p{IsHan}]]{2,}"
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(word_pattern), 0)
