from __future__ import annotations

import pyarrow as pa

from tocsin.llm.batches import (
    BATCH_BYTES_SETTING,
    SMALL_BATCH_BYTES,
    apply_text_udf,
    use_small_batches,
)
from tocsin.session import clone_session


def test_small_batches_limit_udf_input_size_and_preserve_all_rows(spark):
    spark = clone_session(spark, {})
    use_small_batches(spark)
    docs = spark.range(700, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    batch_size_col = apply_text_udf(
        spark, lambda: lambda texts: pa.array([texts.nbytes] * len(texts)), "BIGINT"
    )
    batch_sizes = [size for (size,) in docs.select(batch_size_col).collect()]
    assert len(batch_sizes) == 700
    assert max(batch_sizes) < 1.1 * SMALL_BATCH_BYTES


def test_configured_batch_size_is_not_overridden(spark):
    spark = clone_session(spark, {BATCH_BYTES_SETTING: "12345"})
    use_small_batches(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"
