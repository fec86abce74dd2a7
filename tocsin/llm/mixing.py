"""Mix data sources to target weights, with exact word budgets.

Each source's documents are sorted in a pseudorandom order determined only by id, text and seed.
The source is repeated for as many full epochs as its budget allows, and the remainder is filled
in sort order, which may truncate the last document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tocsin.llm.rows import pack_columns, unpack_columns
from tocsin.llm.text import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    null_to_empty,
    extract_words,
)
from tocsin.operators.joins import join_lookup
from tocsin.operators.sequences import row_number, apply_window_functions
from tocsin.storage import materialize

_MIN_RANGE_BITS = 8
_DOCUMENTS_PER_RANGE = 1_000_000


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    source_names = docs.selectExpr(
        "source IS NULL AS is_null", "coalesce(source, '') AS name"
    ).distinct()
    ranked = apply_window_functions(
        materialize(source_names, "sources"),
        [],
        ["is_null", "name"],
        place=row_number(),
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        expr("IF(is_null, NULL, name) AS source"),
        get(lit(list(cycle)), cycle_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of `docs` (`doc_id`, `text`, `source`).

    The total budget is `scale` times the corpus word count, allocated by `weights` (`source`,
    `weight`). Each source is capped at `max_epochs` times its size, and any shortfall is
    redistributed to the other sources. A source's sampled word count equals its rounded target.

    Returns `doc_id`, `source`, `size`, `source_size`, `target` and `taken`. Null is treated as a
    regular source. Sources without a positive weight contribute nothing, and multiple weights for
    a source are summed. Rows with the same id, text and source share a sort position; if the
    budget runs out there, they are consumed sequentially so that at most one is truncated.
    """
    plan = _build_plan(docs, weights, scale, max_epochs, seed)
    return plan.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        (expr("epochs * size") + _last_epoch_words()).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    epoch_column: str | None = None,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row once per epoch that samples it.

    If a budget runs out mid-document, the last copy's `text` is truncated. Rows without words are
    dropped. If set, `epoch_column` holds the 0-based epoch of each copy. Text is not shuffled,
    since each row only compares its sort key with its source's cutoff. The exception is duplicate
    rows at the cutoff, which have to be numbered.
    """
    cutoffs = (
        _build_plan(docs, weights, scale, max_epochs, seed)
        .filter("left >= 0 AND left < size * copies")
        .selectExpr(
            "origin",
            "epochs",
            "place AS cut",
            "size",
            "left",
            "copies > 1 AS is_repeated",
        )
    )
    cutoffs = materialize(cutoffs, "mix-cuts")
    packed = pack_columns(
        docs.filter(col("text").rlike(WORD_PATTERN)),
        origin=_null_safe_source_key(),
        place=_place(seed),
    )
    sampled = (
        _with_cutoffs(packed, cutoffs)
        .withColumn("last_share", _last_epoch_words())
        .withColumn("epoch", explode(sequence(lit(0), "epochs")))
        .filter("epoch < epochs OR place < cut OR place = cut AND last_share > 0")
    )
    text = col("row.text")
    words_with_whitespace = extract_words(
        text, rf"\G{WHITESPACE_PATTERN}*{WORD_PATTERN}"
    )
    truncated = concat_ws(
        "", F.slice(words_with_whitespace, 1, col("last_share").cast("int"))
    )
    output_columns = {
        "text": when(expr("epoch = epochs AND place = cut"), truncated).otherwise(text)
    }
    if epoch_column:
        output_columns[epoch_column] = col("epoch")
    return unpack_columns(sampled, **output_columns)


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return struct("source")


def _place(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", null_to_empty("text"))


def _last_epoch_words() -> Column:
    """Return the word count sampled from this `copy` in the last epoch, after earlier copies."""
    return expr("least(size, greatest(left - (copy - 1) * size, 0))")


def _with_cutoffs(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join rows to their source's cutoff. `copy` numbers rows at the cutoff and is 1 elsewhere."""
    df = join_lookup(df, cutoffs, ["origin"], "inner")
    if cutoffs.filter("is_repeated").isEmpty():
        return df.withColumn("copy", lit(1))
    is_tied = expr("is_repeated AND place = cut")
    # Duplicates may differ in other columns, so order by row content to keep runs deterministic.
    tiebreakers = {
        "content": xxhash64(to_json("row")),
        "serial": monotonically_increasing_id(),
    }
    tied = materialize(df.filter(is_tied).withColumns(tiebreakers), "mix-ties")
    row_numbers = apply_window_functions(
        tied.select("origin", *tiebreakers),
        ["origin"],
        list(tiebreakers),
        copy=row_number(),
    )
    row_numbers = materialize(row_numbers.select("serial", "copy"), "mix-copies")
    numbered = join_lookup(tied, row_numbers, ["serial"], "inner").drop(*tiebreakers)
    return df.filter(~is_tied).withColumn("copy", lit(1)).unionByName(numbered)


def _build_plan(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return each document with `left`, the last-epoch budget remaining before it is sampled."""
    if scale < 0 or max_epochs < 1:
        raise ValueError("scale cannot be negative, and max_epochs is at least 1")
    doc_sizes = docs.select(
        _null_safe_source_key().alias("origin"),
        _place(seed).alias("place"),
        "doc_id",
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    deduplicated = doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
    doc_stats = materialize(deduplicated, "document-sizes")
    budgets = _compute_source_budgets(doc_stats, weights, scale, max_epochs)
    prefix_sums = _with_word_prefix_sums(
        join_lookup(doc_stats, budgets, ["origin"], "inner")
    )
    return prefix_sums.withColumn("left", expr("last_epoch - words_before"))


def _compute_source_budgets(
    doc_stats: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target`, split into full `epochs` and remaining `last_epoch` words."""
    weights_by_source = weights.filter("weight > 0").groupBy(
        _null_safe_source_key().alias("origin")
    )
    sources = (
        doc_stats.groupBy("origin")
        .agg(expr("sum(size * copies) AS source_size"), expr("count(*) AS n_documents"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    sources = materialize(sources, "mix-sources")
    word_cap = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    target = least(
        word_cap, col("weight") * _solve_words_per_weight(sources, word_cap, scale)
    )
    return (
        sources.withColumn("target", target)
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", expr("budget DIV greatest(source_size, 1)"))
        .withColumn("last_epoch", expr("budget - epochs * source_size"))
    )


def _solve_words_per_weight(
    sources: DataFrame, word_cap: Column, scale: float
) -> float:
    """Find words per unit weight by water-filling, so uncapped sources cover any shortfall."""
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = word_cap <= col("weight") * rate
        corpus_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, word_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return rate
        rate = max(rate, (scale * corpus_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _with_word_prefix_sums(doc_stats: DataFrame) -> DataFrame:
    """Add per-source prefix sums of word counts, without sorting a whole source in one task.

    Sort keys are uniform hashes, so their leading bits partition a source into balanced ranges.
    Each range is sorted and summed independently, then offset by the total of earlier ranges.
    """
    required_bits = ceil(log2(col("n_documents") / _DOCUMENTS_PER_RANGE))
    shift = 64 - greatest(required_bits, lit(_MIN_RANGE_BITS)).cast("int")
    bucketed = doc_stats.withColumns(
        {
            "range": call_function("shiftright", col("place"), shift),
            "words": expr("size * copies"),
        }
    )
    source_window = Window.partitionBy("origin").orderBy("range")
    range_offsets = (
        bucketed.groupBy("origin", "range")
        .agg(F.sum("words").alias("words"))
        .select(
            "origin",
            "range",
            (F.sum("words").over(source_window) - col("words")).alias("start"),
        )
    )
    range_window = Window.partitionBy("origin", "range").orderBy(
        "place", "doc_id", "size"
    )
    with_offsets = join_lookup(
        bucketed, materialize(range_offsets, "mix-ranges"), ["origin", "range"], "inner"
    )
    words_before = col("start") + F.sum("words").over(range_window) - col("words")
    return with_offsets.withColumn("words_before", words_before)
