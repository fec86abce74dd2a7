"""Column expressions for extracting words and sliding word windows (n-grams)."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of `pattern` in `text`, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def explode_word_windows(df: DataFrame, window_size: Column | int) -> DataFrame:
    """Explode `words` into one row per `window` of `window_size` words, with its 1-based `start`.

    A shorter or empty array yields a single shorter window, so no input row is dropped.
    """
    last_start = greatest(size("words") - window_size + 1, lit(1))
    return (
        df.withColumn("start", explode(sequence(lit(1), last_start)))
        .withColumn("window", F.slice("words", col("start"), window_size))
        .drop("words")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]
