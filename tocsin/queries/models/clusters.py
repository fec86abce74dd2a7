"""Cluster differently worded errors by root cause, so that one fault raises one alarm.

Summaries that differ only in numbers share a signature. Signatures with the same message form a
group (the `kind` column), unless their stack traces have no line in common.

Each group gets two TF-IDF vectors: one over the n-grams of its full summaries and non-trace
details, and one over its stack trace lines. Groups with similar traces are merged regardless of
their text, and a group without traces is merged with its nearest neighbor by text similarity.

The result matches an all-pairs comparison. Groups with identical trace vectors are merged first.
Prefix filtering then buckets groups by their rarest features. Every group is compared with its
bucket's leader, and those that do not match the leader by trace are compared with the whole
bucket, in tiles of bounded size.

Vectors grow with the log, so they are not replicated per pair. Groups are assigned to batches (the
`panel` column), and a vector is sent to a batch once for all its candidates there. Smaller vectors
are shuffled to larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    lit,
    log1p,
    log2,
    pmod,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tocsin import logs
from tocsin.functions import errortext
from tocsin.functions.nulls import all_not_null
from tocsin.operators.graphs import connected_components
from tocsin.operators.joins import join_skewed
from tocsin.operators.ranking import first_per_key
from tocsin.storage import materialize

MIN_SIMILARITY = 0.7
# Slightly below the similarity threshold, so that rounding never prunes a borderline pair.
_MIN_SUFFIX_NORM = MIN_SIMILARITY - 1e-6
_GROUPS_PER_BLOCK = 256
# Candidates within a batch are encoded as the bits of one long.
_BITMASK_WIDTH = 64
_FEATURES_PER_SLICE = 1 << 15
_FEATURE_KEY = ["in_trace", "feature"]
_SYMMETRIC_PAIRS_SQL = "stack(2, a, b, b, a) AS (kind, other)"


def _extract_features(texts: DataFrame) -> DataFrame:
    """Count the errors containing each hashed n-gram and trace line per signature, as `seen`."""

    def build_ngrams(tokens_col: str) -> Column:
        bigrams_sql = f"transform({tokens_col}, (word, at) -> concat_ws(' ', word, get({tokens_col}, at + 1)))"
        return concat(tokens_col, expr(bigrams_sql))

    def hash_features(terms: Column, in_trace: bool) -> Column:
        trace_flag = lit(in_trace).alias("in_trace")
        distinct_terms = array_distinct(terms)
        return transform(
            distinct_terms,
            lambda term: struct(trace_flag, xxhash64(term).alias("feature")),
        )

    trace = when(col("is_traced"), col("detail")).otherwise("")
    trace_lines = array_remove(
        transform(split(trace, "\n"), errortext.single_spaced), ""
    )
    tokenized = texts.withColumns(
        {
            "words": errortext.words(col("signature")),
            "noted": errortext.words(when(~col("is_traced"), col("detail"))),
        }
    )
    ngrams = concat(build_ngrams("words"), build_ngrams("noted"))
    return (
        tokenized.select(
            "*",
            inline(
                concat(hash_features(ngrams, False), hash_features(trace_lines, True))
            ),
        )
        .groupBy("signature", *_FEATURE_KEY)
        .agg(F.sum("errors").alias("seen"))
    )


def _group_signatures(signatures: DataFrame, features: DataFrame) -> DataFrame:
    """Add each signature's group ID as the `kind` column."""

    def link_to_most_frequent(df: DataFrame, keys: list[str]) -> DataFrame:
        most_frequent = df.groupBy(*keys).agg(expr("min((-errors, id)).id AS b"))
        return join_skewed(df, most_frequent, keys)

    shared_line_edges = link_to_most_frequent(
        features.filter("in_trace"), ["message", "feature"]
    )
    no_trace_edges = link_to_most_frequent(signatures, ["message"]).filter(
        "NOT is_traced"
    )
    edges = shared_line_edges.selectExpr("id AS a", "b").union(
        no_trace_edges.select("id", "b")
    )
    return materialize(
        _label_components(signatures, "id", edges, "kind"), "error-kinds"
    )


def _assign_batches(features: DataFrame) -> DataFrame:
    """Assign each group to a batch (`panel`) of groups with similar feature counts.

    The largest groups get the lowest batch `number`. Batches with more features are split into
    more `slices`, so that large vectors are spread over many tasks.
    """
    sizes = features.groupBy("kind").agg(count("*").alias("size"))
    sizes = materialize(
        sizes.withColumn("magnitude", floor(log2("size"))), "profile-sizes"
    )
    size_histogram = sizes.groupBy("magnitude").agg(count("*").alias("peers"))
    offset = expr("sum(peers) OVER (ORDER BY magnitude DESC) - peers")
    batch_number = expr(f"(larger + pmod(xxhash64(kind), peers)) DIV {_BITMASK_WIDTH}")
    num_slices = ceil(
        F.sum("size").over(Window.partitionBy("number")) / _FEATURES_PER_SLICE
    )
    batches = (
        sizes.join(broadcast(size_histogram.withColumn("larger", offset)), "magnitude")
        .withColumn("number", batch_number)
        .select("kind", struct("number", num_slices.alias("slices")).alias("panel"))
    )
    return materialize(batches, "kind-panels")


def _group_bit(group_col: str) -> Column:
    """Hash a group ID to its bit in the batch's candidate bitmask. Collisions are possible."""
    return expr(f"shiftleft(1L, pmod(hash({group_col}), {_BITMASK_WIDTH}))")


def _build_feature_vectors(features: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each group's TF-IDF weights, L2-normalizing text and trace features separately."""
    term_counts = join_skewed(features, groups.select("id", "kind"), ["id"])
    term_counts = term_counts.groupBy("kind", *_FEATURE_KEY).agg(
        F.sum("seen").alias("seen")
    )
    idf = log1p(groups.filter("id = kind").count() / count("*")).alias("rarity")
    weighted = join_skewed(
        term_counts, term_counts.groupBy(*_FEATURE_KEY).agg(idf), _FEATURE_KEY
    )
    weighted = materialize(
        weighted.withColumn("weight", expr("seen * rarity")), "kind-features"
    )
    norms = weighted.groupBy("kind", "in_trace").agg(
        expr("sqrt(sum(weight * weight)) AS norm")
    )
    batched = join_skewed(weighted, _assign_batches(weighted), ["kind"])
    vectors = join_skewed(batched, norms, ["kind", "in_trace"])
    vectors = vectors.selectExpr(
        "kind", "panel", *_FEATURE_KEY, "weight / norm AS weight"
    )
    return materialize(vectors, "profiles")


def _find_duplicate_traces(vectors: DataFrame) -> DataFrame:
    """Map each group with a duplicate trace vector to the lowest group ID (`first`) sharing it."""
    digest = expr("(count(*), bit_xor(xxhash64(feature, round(weight, 12)))) AS digest")
    digests = materialize(
        vectors.filter("in_trace").groupBy("kind").agg(digest), "trace-digests"
    )
    canonical_ids = digests.groupBy("digest").agg(F.min("kind").alias("first"))
    return (
        join_skewed(digests, canonical_ids, ["digest"])
        .filter("kind <> first")
        .select("kind", "first")
    )


def _build_prefix_index(vectors: DataFrame) -> DataFrame:
    """Index each group by every feature (`bucket`) that could be the rarest shared with a match.

    `reach` is the suffix norm: the L2 norm of the vector excluding rarer features. The cosine
    similarity of two groups is at most the product of their suffix norms at their rarest shared
    feature.
    """
    shared_features = vectors.groupBy(*_FEATURE_KEY).count().filter("count > 1")
    frequency_window = Window.partitionBy("kind", "in_trace").orderBy(
        desc("count"), "feature"
    )
    suffix_norm = sqrt(F.sum(expr("weight * weight")).over(frequency_window))
    entries = join_skewed(vectors, shared_features, _FEATURE_KEY).select(
        "kind",
        "panel",
        xxhash64(*_FEATURE_KEY).alias("bucket"),
        suffix_norm.alias("reach"),
    )
    return materialize(entries.filter(col("reach") >= _MIN_SUFFIX_NORM), "kind-buckets")


def _repartition_evenly(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by `keys` with an explicit partition count.

    Otherwise AQE would coalesce partitions based on their size before the rows fan out.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _build_candidate_masks(candidates: DataFrame) -> DataFrame:
    """Prune candidates by suffix norm and build a bitmask (`seats`) per group and target batch."""
    viable_pairs = candidates.filter(
        col("reach") * col("other_reach") >= _MIN_SUFFIX_NORM
    )
    pair_sql = "struct(panel, kind), struct(other_panel AS panel, other AS kind)"
    pairs = viable_pairs.selectExpr(
        f"greatest({pair_sql}) AS guest", f"least({pair_sql}) AS host"
    )
    is_same_batch = expr("guest.panel = host.panel AS at_home")
    candidate_bits = pairs.select(
        "guest.kind", "host.panel", is_same_batch, _group_bit("host.kind").alias("seat")
    )
    masks = candidate_bits.groupBy("kind", "panel", "at_home").agg(
        bit_or("seat").alias("seats")
    )
    return materialize(masks, "panel-visits")


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each probe group (`seeks`) with every other member of its bucket, once per pair.

    Each tile joins a block of a bucket's probes to a block of its members, so a skewed bucket is
    spread over as many tasks as it has tiles.
    """
    block_counts = members.groupBy("bucket").agg(
        ceil(count_if("seeks") / _GROUPS_PER_BLOCK).alias("height"),
        ceil(count("*") / _GROUPS_PER_BLOCK).alias("width"),
    )
    with_block_counts = join_skewed(
        members, block_counts.filter("height > 0"), ["bucket"]
    )
    probes = with_block_counts.filter("seeks").selectExpr(
        "bucket",
        "pmod(xxhash64(kind), height) AS down",
        "explode(sequence(0, width - 1)) AS across",
        "kind",
        "panel",
        "reach",
    )
    candidates = with_block_counts.selectExpr(
        "bucket",
        "explode(sequence(0, height - 1)) AS down",
        "pmod(xxhash64(kind), width) AS across",
        "kind AS other",
        "panel AS other_panel",
        "reach AS other_reach",
        "seeks AS other_seeks",
    )
    tile_keys = ["bucket", "down", "across"]
    pairs = _repartition_evenly(probes, tile_keys).join(
        _repartition_evenly(candidates, tile_keys), tile_keys
    )
    return pairs.filter("kind < other OR NOT other_seeks")


def _products(masks: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the weight `product` for each feature shared by a candidate pair (`a`, `b`).

    Vector `a` is shuffled to the slices of `b`'s batch, so rows fan out only after the shuffle.
    """
    replicated = join_skewed(vectors.drop("panel"), masks, ["kind"])
    combined = replicated.unionByName(vectors, allowMissingColumns=True).withColumns(
        {"panel": col("panel.number"), "slice": pmod("feature", "panel.slices")}
    )
    target_weight = expr(
        "IF(seats IS NULL, struct(kind AS b, weight AS b_weight), NULL)"
    )
    target_weights = collect_list(target_weight).over(
        Window.partitionBy("panel", "slice", *_FEATURE_KEY)
    )
    return (
        _repartition_evenly(combined, ["panel", "slice"])
        .withColumn("hosts", target_weights)
        .filter("seats IS NOT NULL")
        .select("kind", "at_home", "seats", "in_trace", "weight", inline("hosts"))
        .filter(
            (col("seats").bitwiseAND(_group_bit("b")) != 0)
            & expr("b < kind OR NOT at_home")
        )
        .selectExpr("kind AS a", "b", "in_trace", "weight * b_weight AS product")
    )


def _compute_cosine_similarities(masks: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return similar pairs with text similarity (`wording`) and a trace match flag (`by_traces`)."""
    products = _products(masks, vectors)
    similarities = products.groupBy("a", "b").agg(
        expr("round(sum(IF(in_trace, product, 0)), 9) AS traces"),
        expr("round(sum(IF(in_trace, 0, product)), 9) AS wording"),
    )
    is_trace_match = expr(
        f"greatest(traces, (traces + wording) / 2) >= {MIN_SIMILARITY} AS by_traces"
    )
    scored_pairs = similarities.select("a", "b", "wording", is_trace_match)
    similar_pairs = scored_pairs.filter(f"by_traces OR wording >= {MIN_SIMILARITY}")
    return materialize(similar_pairs, "kind-similarities")


def _find_similar_pairs(prefix_index: DataFrame, vectors: DataFrame) -> DataFrame:
    """Find similar pairs per bucket, skipping those already linked by trace through its leader."""
    leaders = prefix_index.groupBy("bucket").agg(
        expr("max((reach, kind, panel)) AS leader")
    )
    leaders = leaders.selectExpr(
        "bucket",
        "leader.kind AS other",
        "leader.panel AS other_panel",
        "leader.reach AS other_reach",
    )
    leader_pairs = join_skewed(prefix_index, leaders, ["bucket"]).filter(
        "kind <> other"
    )
    leader_matches = _compute_cosine_similarities(
        _build_candidate_masks(leader_pairs), vectors
    )
    trace_matches = leader_matches.filter("by_traces").selectExpr(
        _SYMMETRIC_PAIRS_SQL, "false AS seeks"
    )
    members = join_skewed(
        leader_pairs, trace_matches, ["kind", "other"], "left"
    ).fillna({"seeks": True})
    members = members.select("bucket", "kind", "panel", "reach", "seeks")
    members = materialize(members, "bucket-members")
    return leader_matches.union(
        _compute_cosine_similarities(
            _build_candidate_masks(_generate_candidate_pairs(members)), vectors
        )
    )


def _build_similarity_edges(vectors: DataFrame) -> DataFrame:
    """Build edges that yield the same connected components as all-pairs cosine similarity."""
    duplicate_edges = _find_duplicate_traces(vectors)
    duplicate_keys = duplicate_edges.selectExpr("kind", "true AS in_trace")
    similar_pairs = _find_similar_pairs(
        _build_prefix_index(vectors.join(duplicate_keys, ["kind", "in_trace"], "anti")),
        vectors,
    )
    trace_edges = similar_pairs.filter("by_traces")
    # Limit a group without traces to one edge, so it cannot bridge groups with dissimilar traces.
    text_edges = (
        similar_pairs.filter(f"wording >= {MIN_SIMILARITY}")
        .selectExpr(_SYMMETRIC_PAIRS_SQL, "wording")
        .join(vectors.filter("in_trace").select("kind").distinct(), "kind", "anti")
        .transform(first_per_key, ["kind"], [desc("wording"), "other"])
    )
    return (
        trace_edges.select("a", "b")
        .union(text_edges.select("kind", "other"))
        .union(duplicate_edges)
    )


def _label_components(
    df: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Label each row with the smallest node ID in its connected component."""
    joined = join_skewed(
        df, connected_components(edges).toDF(node_col, label_col), [node_col], "left"
    )
    return joined.withColumn(label_col, coalesce(label_col, node_col))


def cluster_errors(errors: DataFrame) -> DataFrame:
    """Return one row per signature with its cluster's ID, most frequent signature and size.

    A cluster's ID is its smallest `msg_id`.
    """
    texts = (
        errors.filter(all_not_null("summary"))
        .groupBy(
            errortext.signature(col("summary")).alias("signature"),
            errortext.signature(coalesce("detail", lit(""))).alias("detail"),
        )
        .agg(F.min("msg_id").alias("id"), count("*").alias("errors"))
        .withColumn(
            "is_traced", size(errortext.extract_stack_frames(col("detail"))) > 0
        )
    )
    texts = materialize(texts, "error-texts")
    signature = col("signature")
    normalized_message = concat_ws(
        " ", errortext.words(coalesce(errortext.message(signature), signature))
    )
    signatures = texts.groupBy("signature").agg(
        F.min("id").alias("id"),
        F.sum("errors").alias("errors"),
        bool_or("is_traced").alias("is_traced"),
        when(normalized_message != "", normalized_message)
        .otherwise(signature)
        .alias("message"),
    )
    signatures = materialize(signatures, "signatures")
    features = join_skewed(_extract_features(texts), signatures, ["signature"]).drop(
        "signature"
    )
    features = materialize(features, "signature-features")

    groups = _group_signatures(signatures, features)
    members = _label_components(
        groups,
        "kind",
        _build_similarity_edges(_build_feature_vectors(features, groups)),
        "cluster_id",
    )
    clusters = members.groupBy("cluster_id").agg(
        expr("min((-errors, id, signature)).signature AS cluster_signature"),
        count("*").alias("cluster_signatures"),
        F.sum("errors").alias("cluster_errors"),
    )
    assignments = members.select("signature", "errors", "cluster_id")
    return join_skewed(assignments, clusters, ["cluster_id"])


def error_summary_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's error signatures by text and stack trace similarity."""
    return cluster_errors(logs.read(spark, data_dir, "error_history"))
