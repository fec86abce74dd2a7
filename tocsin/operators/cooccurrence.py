"""Pairwise co-occurrence counts over time slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, shiftright

# Salt the self-join to spread a hot time range across up to this many tasks.
_NUM_TILES = 8


def count_cooccurrences(
    occurrences: DataFrame, member_col: str, slot_col: str
) -> DataFrame:
    """Count the shared slots of each co-occurring member pair `a` < `b`, as `together`.

    `occurrences` has one row per member and slot, and slots are consecutive integers. Each
    member's slots are packed into 64-bit bitmaps, so two members are compared once per word
    rather than once per slot, and only pairs that actually co-occur are produced.
    """
    bitmaps = occurrences.groupBy(
        member_col, shiftright(slot_col, 6).alias("word")
    ).agg(expr(f"bit_or(shiftleft(1L, CAST(pmod({slot_col}, 64) AS INT))) AS bits"))
    left = bitmaps.toDF("a", "word", "bits_a").withColumn(
        "tile", pmod(F.hash("a"), lit(_NUM_TILES))
    )
    right = bitmaps.toDF("b", "word", "bits_b").withColumn(
        "tile", explode(sequence(lit(0), lit(_NUM_TILES - 1)))
    )
    return (
        left.join(right, ["word", "tile"])
        .filter("a < b AND (bits_a & bits_b) <> 0")
        .groupBy("a", "b")
        .agg(expr("sum(bit_count(bits_a & bits_b)) AS together"))
    )
