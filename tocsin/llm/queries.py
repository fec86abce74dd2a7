"""Report queries that apply each operator to a full table in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from tocsin.llm.decontamination import find_contamination
from tocsin.llm.likelihood import (
    adapt_piece_model,
    read_piece_model,
    with_log_likelihood,
)
from tocsin.llm.minhash import MinHash
from tocsin.llm.mixing import assign_cyclic_weights, plan_mix
from tocsin.llm.near_duplicates import find_near_duplicate_groups
from tocsin.llm.quality import evaluate_quality
from tocsin.llm.text import null_to_empty
from tocsin.llm.token_counts import with_token_counts
from tocsin.llm.token_shards import read_token_shards, write_token_shards
from tocsin.llm.toxicity import Lexicon, learn_lexicon, with_toxicity
from tocsin.llm.urls import apply_url_rules
from tocsin.llm.vocabularies import resolve_vocabulary_path
from tocsin.llm.warc import ORIGINAL_PAGE_FIELD, PAGE_FIELD, read_warc, write_warc
from tocsin.llm.word_counts import count_words, score_with_word_model
from tocsin.storage import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES_SQL = """
    VALUES ('block', 'net', '/'),
           ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
    AS rules(verdict, host, path)"""
# Each model holds out one of five document folds from training.
_NUM_FOLDS = 5
_TOXICITY_TEST_FOLD = 0
_LIKELIHOOD_TEST_FOLD = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def train_toxicity_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the labels in `data_dir`, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, labels.filter(~_in_fold(_TOXICITY_TEST_FOLD)))


def write_and_checksum_shards(docs: DataFrame, path: str) -> DataFrame:
    """Write token shards to `path` and read back each document's offset, length and checksum."""
    write_token_shards(
        docs, path, resolve_vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    stored_docs = read_token_shards(docs.sparkSession, path, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token stream position and checksum after a shard round trip."""
    documents = read_table(spark, data_dir, "documents")
    return write_and_checksum_shards(documents, scratch_path(spark, "token-shards"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        expr("n_hit > 0 AS contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    documents = read_table(spark, data_dir, "documents")
    return with_token_counts(documents, resolve_vocabulary_path(TOKENIZER_FILE)).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities under subword (`score`) and word (`base_score`) models."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(_LIKELIHOOD_TEST_FOLD).alias("held_out")
    )
    word_counts = count_words(documents.filter("NOT held_out"))
    model = adapt_piece_model(
        read_piece_model(resolve_vocabulary_path(PIECE_MODEL_FILE)), word_counts
    )
    return score_with_word_model(
        with_log_likelihood(documents, model), word_counts
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(word_counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads and read back each page's record."""
    path = scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), path)
    headers = col("headers")
    payload_size = when(
        col("record_type") == "response", col("payload_bytes")
    ).otherwise(col("http_headers")["content-length"].cast("long"))
    return read_warc(spark, path, with_payloads=False).select(
        headers[PAGE_FIELD.lower()].cast("long").alias("page_id"),
        payload_size.alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers[ORIGINAL_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_toxicity(documents, train_toxicity_lexicon(documents, data_dir)).select(
        "doc_id",
        _in_fold(_TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "n_clauses",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and its outlier signals."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        concat_ws(",", "outliers").alias("outliers"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each page's URL against `URL_RULES_SQL`. URLs that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.sql(URL_RULES_SQL)).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, MinHash(shingle_words=3, threshold=0.85)
    ).drop("digest")


def _in_fold(fold: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS).eqNullSafe(
        fold
    )
