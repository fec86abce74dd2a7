"""Small synthetic test corpora and reference implementations of the operators' text handling."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Column names used internally by the operators and join helpers.
CONFLICTING_COLUMNS = [
    *"row key words window start hash digest node label weight rank number count origin".split(),
    *"place cut epoch epochs spans found group content original size _digest _right_key".split(),
    "odd.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   WORDS\n",
    "It's 2024, isn't it?! They'll say: 'we've 3.14'...",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ Straße \u212a",
    "no\u00a0break em\u2003space next\x85line file\x1cseparator zero\u200bwidth",
    "中文，没有空格。 😀👍🏽 \u0301lone mark \x00 nul \u2581 block",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "a" * 3_000 + " " + "ab" * 2_000,
    "same line\nsame line\n \n \nsame line\r\n#*$%&|<> a b c d e a b c d e a",
]


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples, padding rows shorter than the schema with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records or [{}], schema))
    return df.limit(len(records)).repartition(num_partitions)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_COLUMNS, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic text of `num_words` synthetic words."""
    rng = random.Random(seed)
    syllables = "an ble ed er ing on re sh th tion".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with a very long text, null IDs, and duplicate IDs and rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000)]))
    return [*rows, (None, "no id"), (None, None), (3, "the id again"), rows[5], rows[5]]


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
