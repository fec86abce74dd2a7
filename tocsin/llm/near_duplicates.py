"""Near-duplicate detection with MinHash LSH over word shingles.

1. Collapse exact duplicates into one node.
2. Bucket nodes by signature band. A bucket's leader is the member with the most collisions, and
   all buckets with the same leader form a neighbourhood.
3. Verify each neighbourhood in tiles (block pairs) of bounded size, which emit only enough edges
   to connect their similar texts. Candidate pairs are never materialized.
4. Compute connected components from the edges.

Oversized neighbourhoods are pruned first, in linear time and without losing connectivity. Texts
that only share boilerplate are dropped, and those that match their leader are not compared with
each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from tocsin.llm.batches import apply_text_udf, slice_text_batches
from tocsin.llm.minhash import MinHash
from tocsin.llm.rows import filter_by_keys, pack_columns, unpack_columns
from tocsin.llm.text import (
    ascii_lower,
    null_to_empty,
    explode_word_windows,
    extract_words,
)
from tocsin.operators.graphs import connected_components
from tocsin.operators.joins import join_lookup, join_skewed
from tocsin.storage import materialize

BLOCK_BYTES = 1_500_000
# Fixed overhead added to each text's size, which limits a block to a few hundred texts.
_BYTES_PER_TEXT = 3_000
_EDGES_PER_BATCH = 10_000


def find_near_duplicate_groups(
    docs: DataFrame, scheme: MinHash | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group the rows of `docs` into connected components of similar texts.

    By default, texts are similar if their five-word shingle sets have a Jaccard similarity of at
    least 0.8. Words are split on ASCII whitespace and ASCII-lowercased, and a text shorter than a
    shingle counts as one. Every edge is verified against the full sets. A task holds two blocks of
    about `block_bytes` of text at a time; the block size does not affect the result.

    Returns one row per input row with `doc_id`, the text's `digest`, `n_shingles`, `component_id`
    (the group's minimum id) and `kept` (true for the group's representative). A text without words
    matches nothing and is kept. Grouping depends only on the text: null ids sort last, the digest
    breaks ties between equal ids, and duplicate rows get the same result.
    """
    scheme = scheme or MinHash()
    signature_col = apply_text_udf(
        docs.sparkSession,
        lambda: scheme.sign,
        "STRUCT<n_shingles BIGINT, signature BINARY>",
    )
    signatures = docs.select(
        "doc_id",
        _digest(),
        (octet_length(null_to_empty("text")).cast("long") + _BYTES_PER_TEXT).alias(
            "weight"
        ),
        signature_col.alias("signed"),
    ).select("doc_id", "digest", "weight", "signed.*")
    doc_nodes = materialize(
        signatures.withColumn("node", monotonically_increasing_id()), "signatures"
    )
    by_text = doc_nodes.filter("n_shingles > 0").groupBy(
        "digest", "weight", "n_shingles", "signature"
    )
    nodes = materialize(
        by_text.agg(F.min("node").alias("node"), F.min("doc_id").alias("doc_id")),
        "texts",
    )
    representatives = _select_representatives(
        nodes,
        connected_components(_build_similarity_edges(docs, nodes, scheme, block_bytes)),
    )

    representative = col("keeper")
    is_representative = representative["doc_id"].eqNullSafe(col("doc_id")) & (
        representative["digest"] == col("digest")
    )
    return join_skewed(doc_nodes, representatives, ["digest"], "left").select(
        "doc_id",
        "digest",
        "n_shingles",
        coalesce(representative["doc_id"], "doc_id").alias("component_id"),
        (representative.isNull() | is_representative).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash | None = None) -> DataFrame:
    """Return one unchanged row per near-duplicate group, even if that row is itself duplicated."""
    key_counts = (
        find_near_duplicate_groups(docs, scheme)
        .groupBy(struct("doc_id", "digest").alias("key"), "kept")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1"), "surplus-documents"
    )
    key = struct("doc_id", _digest())
    unique_docs = filter_by_keys(docs, key, duplicate_keys.select("key"), "anti")
    kept_duplicate_keys = duplicate_keys.filter("kept").select("key")
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    duplicates_by_key = pack_columns(
        filter_by_keys(docs, key, kept_duplicate_keys, "semi"), key=key
    ).groupBy("key")
    return unique_docs.union(
        unpack_columns(
            duplicates_by_key.agg(min_by("row", to_json("row")).alias("row"))
        )
    )


def _digest() -> Column:
    return unhex(substring(sha2(null_to_empty("text"), 256), 1, 32)).alias("digest")


def _build_similarity_edges(
    docs: DataFrame, nodes: DataFrame, scheme: MinHash, block_bytes: int
) -> DataFrame:
    """Build edges (`a`, `b`) that give the same components as all similar candidate pairs."""
    colliding_nodes = _find_colliding_nodes(nodes, scheme)
    candidates = colliding_nodes.select("digest", "node", "n_shingles", "signature")
    texts = join_lookup(docs.select(_digest(), "text"), candidates, ["digest"], "inner")
    texts = materialize(
        texts.drop("digest").dropDuplicates(["node"]), "candidate-texts"
    )
    verify = partial(_verify_candidates, texts, scheme, block_bytes)

    members = _build_neighbourhoods(colliding_nodes, block_bytes)
    initial_members = members.withColumns(
        {"label": col("node"), "seeks": expr("node <> leader")}
    )
    crowded_members = members.filter("is_crowded")
    if crowded_members.isEmpty():
        return verify(initial_members)

    crowded_members = materialize(
        _prune_low_overlap_members(crowded_members, texts, scheme), "crowds"
    )
    leader_matches = verify(_assign_best_leaders(crowded_members)).filter("a <> leader")
    labels = materialize(
        leader_matches.selectExpr("a AS node", "leader AS label"), "followers"
    )
    relabelled_members = (
        join_skewed(
            crowded_members, labels.toDF("leader", "leader_label"), ["leader"], "left"
        )
        .join(labels, "node", "left")
        .withColumn("label", coalesce("label", "node"))
        .withColumn("seeks", expr("label <> coalesce(leader_label, leader)"))
        .drop("leader_label")
    )
    remaining_members = materialize(
        initial_members.filter("NOT is_crowded").unionByName(relabelled_members),
        "members",
    )
    return verify(remaining_members).select("a", "b").union(labels)


def _find_colliding_nodes(nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the nodes in shared LSH `buckets`, with those buckets' total size as `collisions`."""
    band_starts = lit(list(range(1, scheme.hashes + 1, scheme.band_hashes)))
    bucket = xxhash64("band", substring("signature", col("band"), scheme.band_hashes))
    node_buckets = nodes.withColumn("band", explode(band_starts)).select(
        "node", bucket.alias("bucket")
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    colliding_nodes = (
        join_lookup(node_buckets, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("collisions")
        )
    )
    return materialize(colliding_nodes.join(nodes, "node"), "colliding")


def _build_neighbourhoods(colliding_nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per `node` and `leader` of its buckets. Leaders are members too."""
    node_buckets = colliding_nodes.select(
        "node", "weight", "collisions", explode("buckets").alias("bucket")
    )
    leaders = node_buckets.groupBy("bucket").agg(
        F.max(struct("collisions", "node")).alias("rank")
    )
    members = (
        join_skewed(node_buckets, leaders, ["bucket"])
        .selectExpr("rank.node AS leader", "rank", "node", "weight")
        .distinct()
    )
    members = materialize(members, "neighbourhoods")
    is_crowded = (F.sum("weight") > 2 * block_bytes).alias("is_crowded")
    crowded_leaders = materialize(
        members.groupBy("leader").agg(is_crowded).filter("is_crowded"), "crowded"
    )
    return join_lookup(members, crowded_leaders, ["leader"]).fillna(
        {"is_crowded": False}
    )


def _prune_low_overlap_members(
    crowded_members: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Drop members that share too few shingles to reach the similarity threshold.

    Overlap is measured against all oversized neighbourhoods combined. A hash collision makes a
    shingle look shared, so it can never cause a member to be dropped.
    """
    words = extract_words(ascii_lower(col("text"))).alias("words")
    members = texts.join(crowded_members, "node", "semi").select(
        "node", "n_shingles", words
    )
    threshold = scheme.threshold
    low_overlap_nodes = (
        explode_word_windows(members, scheme.shingle_words)
        .groupBy(xxhash64("window"))
        .agg(
            *map(
                expr, ["min(node) node", "max(node) last", "min(n_shingles) n_shingles"]
            )
        )
        .filter("node = last")
        .groupBy("node", "n_shingles")
        .agg(count("*").alias("own"))
        .filter(
            f"(n_shingles - own) * {threshold.denominator} < n_shingles * {threshold.numerator}"
        )
    )
    return crowded_members.join(low_overlap_nodes, "node", "anti")


def _assign_best_leaders(crowded_members: DataFrame) -> DataFrame:
    """Build star graphs in which each node is probed by its leader with the most collisions."""
    assignments = crowded_members.groupBy("node", "weight").agg(
        F.max("rank")["node"].alias("leader")
    )
    leaders = crowded_members.filter("node = leader").select(assignments.columns)
    stars = assignments.filter("node <> leader").union(leaders)
    return materialize(
        stars.selectExpr("*", "node AS label", "node = leader AS seeks"), "stars"
    )


def _verify_candidates(
    texts: DataFrame, scheme: MinHash, block_bytes: int, members: DataFrame
) -> DataFrame:
    """Compare each probe (a member with `seeks` set) with the rest of its neighbourhood.

    Returns the neighbourhood's `leader`, each label `a` connected to others within a tile, and
    the minimum of those connected labels, `b`.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spread a neighbourhood's tiles over consecutive partitions, so large tiles do not land in
    # the same one by chance.
    partition_id = pmod(F.hash("leader") + col("tile"), num_partitions).cast("int")
    payloads = texts.select("node", "signature", col("text").cast("binary"))
    return (
        join_skewed(_build_tiles(members, block_bytes), payloads, ["node"])
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("leader", "tile", desc("seeks"), "node")
        .select(
            "leader", "tile", "among_seekers", "seeks", "label", "signature", "text"
        )
        .mapInArrow(
            partial(_compute_edge_batches, scheme), "leader BIGINT, a BIGINT, b BIGINT"
        )
    )


def _build_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash members into blocks, probe blocks first, and pair each probe block with later blocks.

    Probes in the same block are compared with each other in their tile with the first non-probe
    block. Most neighbourhoods therefore need a single tile, and one without probes needs none.
    """
    block_counts = members.groupBy("leader").agg(
        expr(f"ceil(sum(IF(seeks, weight, 0)) / {block_bytes}) AS seeking"),
        expr(f"greatest(ceil(sum(IF(seeks, 0, weight)) / {block_bytes}), 1) AS sought"),
    )
    block_expr = "IF(seeks, pmod(xxhash64(node), seeking), seeking + pmod(xxhash64(node), sought))"
    return (
        join_skewed(members, block_counts.filter("seeking > 0"), ["leader"])
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other", expr("explode(sequence(0, seeking - 1 + IF(seeks, sought, 0)))")
        )
        .filter("other <> block")
        .selectExpr(
            "leader",
            "greatest(block, other) * seeking + least(block, other) AS tile",
            "greatest(block, other) = seeking AS among_seekers",
            "block < other AS seeks",
            "label",
            "node",
        )
    )


def _compute_edge_batches(
    scheme: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in slice_text_batches(batches) for row in batch.to_pylist())
    tiles = (list(tile) for _, tile in groupby(rows, itemgetter("leader", "tile")))
    edges = (edge for tile in tiles for edge in _compute_tile_edges(scheme, tile))
    for batch in batched(edges, _EDGES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch)


def _compute_tile_edges(scheme: MinHash, tile: list[dict]) -> list[dict]:
    get_fields = itemgetter("seeks", "label", "signature", "text")
    probe_flags, labels, signatures, texts = zip(*map(get_fields, tile), strict=True)
    merged_labels = scheme.merged_labels(
        texts, signatures, labels, sum(probe_flags), tile[0]["among_seekers"]
    )
    roots = dict(zip(labels, merged_labels.tolist(), strict=True))
    sizes = Counter(roots.values())
    return [
        {"leader": tile[0]["leader"], "a": a, "b": b}
        for a, b in roots.items()
        if sizes[b] > 1
    ]


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each `digest` to `keeper`, the id and digest of its group's representative document."""
    labelled_nodes = nodes.join(components, "node", "left").select(
        "doc_id", "digest", coalesce("component", "node").alias("component")
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "digest")
    representatives = labelled_nodes.groupBy("component").agg(
        F.min(sort_key).alias("keeper")
    )
    return join_skewed(labelled_nodes, representatives, ["component"]).select(
        "digest", "keeper"
    )
