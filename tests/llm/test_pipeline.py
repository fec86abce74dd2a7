from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tocsin.llm.token_shards import read_token_shards
from tocsin.session import clone_session

BENCHMARK_ITEM = generate_text(-1, 15)


def _folder(spark, path, rows) -> str:
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0L AS n_chars"
    )
    docs.write.parquet(f"{path}/documents.parquet")
    table(spark, "doc_id BIGINT, toxic INT", []).write.parquet(f"{path}/labels.parquet")
    benchmark_df = table(spark, "item_id BIGINT, text STRING", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_applies_all_stages_and_writes_clean_documents(
    spark, tmp_path, is_empty
):
    clean_rows = [
        *make_edge_case_rows(),
        *((100 + n, generate_text(n, 150)) for n in range(2, 20)),
    ]
    # The toxic text is synthetic test data.
    rejected_rows = [
        (200, f"{generate_text(50, 100)}. You idiot, I will kill you."),
        (201, generate_text(2, 150)),
        (202, generate_text(3, 149)),
        (203, f"{generate_text(51, 100)} {BENCHMARK_ITEM.upper()}!"),
    ]
    shards_dir = str(tmp_path / "shards")
    spark = clone_session(spark, {corpus_pipeline.SHARDS_SETTING: shards_dir})
    data_dir = _folder(spark, tmp_path, [] if is_empty else clean_rows + rejected_rows)

    output_rows = corpus_pipeline.run(spark, data_dir).collect()
    expected_ids = (
        [] if is_empty else [doc_id for doc_id, text in set(clean_rows) if words(text)]
    )
    assert Counter(row.doc_id for row in output_rows) == Counter(expected_ids)
    assert read_token_shards(spark, shards_dir).count() == len(expected_ids)
