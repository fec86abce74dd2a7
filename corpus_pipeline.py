"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the previous stage's output. Results are materialized as Parquet in shared
storage, so losing an executor never triggers recomputation of an earlier stage. Stages that run
Python UDFs lower the session's Arrow batch size, unless already set, to save executor memory.

See the operators in `tocsin.llm` for how each stage handles nulls, empty texts and duplicate rows.
Extra columns pass through every stage except the last, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tocsin.llm.batches import use_small_batches
from tocsin.llm.decontamination import drop_contaminated
from tocsin.llm.mixing import assign_cyclic_weights, mix_sources
from tocsin.llm.near_duplicates import drop_near_duplicates
from tocsin.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    write_and_checksum_shards,
    train_toxicity_lexicon,
)
from tocsin.llm.toxicity import drop_toxic
from tocsin.storage import materialize, scratch_path

SHARDS_SETTING = "spark.tocsin.corpus.shards"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar, using a lexicon trained on their labels."""
    use_small_batches(spark)
    return drop_toxic(docs, train_toxicity_lexicon(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its word budget. Repeated documents keep their IDs."""
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return each document's shard location and checksum.

    Writes to the new directory configured by `SHARDS_SETTING`, or to shared storage if unset.
    """
    use_small_batches(spark)
    path = spark.conf.get(SHARDS_SETTING, None) or scratch_path(spark, "token-shards")
    return write_and_checksum_shards(docs, path)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_shards", encode_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
