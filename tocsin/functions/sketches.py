"""Bounded-size sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14

# By default, a task falls back from hash to sort-based aggregation after 128 sketches.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def distinct_sketch(*columns: str) -> Column:
    """Aggregate the value combinations of `columns` into a HyperLogLog sketch.

    Estimate the distinct count with `hll_sketch_estimate`, and merge sketches with `hll_union_agg`.
    """
    return hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS)
