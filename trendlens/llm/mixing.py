"""Temperature sampling: weight each source by a power of its share of the tokens.

The exponent ranges from 1 (original distribution) to 0 (uniform) and is found by bisection.
Each source's documents are hashed into blocks, which are read in a new seeded permutation each
epoch until the source's token budget is exhausted. Only the last block is partially sampled.
Planning uses token counts only; texts are joined just to the plan, which has a few rows per block.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.corpus import wrap_with_unique_key
from trendlens.llm.expressions import WORD_PATTERN, text_or_empty
from trendlens.operators.joins import join_lookup
from trendlens.operators.sequences import prepare_sequences
from trendlens.sources.scratch import materialize_as_table

# Default target entropy, as a fraction of the way from the corpus entropy to the uniform entropy.
DEFAULT_FLATTENING = 0.75

_EXPONENT_TOLERANCE = 1e-9


class Mixture(NamedTuple):
    """The sampled ``docs``, the ``exponent``, and each source's token count, weight and budget."""

    docs: DataFrame
    exponent: float
    sources: DataFrame


def words_and_end(doc: Column) -> Column:
    """Estimate a document's token count without a tokenizer: its word count plus an end token."""
    return F.regexp_count(text_or_empty(doc["text"]), F.lit(WORD_PATTERN)) + 1


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    total_tokens: int | None = None,
    tokens: Callable[[Column], Column] = words_and_end,
    blocks: int = 256,
    seed: int = 0,
    names: tuple[str, str] = ("epoch", "progress"),
) -> Mixture:
    """Sample ``total_tokens`` across sources, defaulting to the token count of the corpus.

    The weights reach ``target_entropy``, in bits, unless a source would exceed ``max_epochs``. Each
    source meets its budget to within half a document. A row is emitted once per ``epoch`` in which
    it is sampled. ``progress`` is the fraction of the source's budget consumed before the row's
    block; sorting by it interleaves the sources evenly. ``names`` renames these two columns.

    Null is treated as its own source. Null or empty text counts as one token, and documents are
    never split. Duplicate rows and rows with null ids are sampled independently. Sources of equal
    size get equal weights. Empty input gives empty output.
    Existing columns with the output names are overwritten; all others are preserved.
    """
    records = wrap_with_unique_key(docs).withColumns(
        {
            # Wrap the source in a struct to make the join key null-safe.
            "origin": F.struct("doc.source"),
            "block": F.pmod(F.xxhash64(F.lit("block"), F.lit(seed), "key"), blocks),
        }
    )
    token_count = F.greatest(tokens(F.col("doc")).cast("long"), F.lit(1)).alias(
        "tokens"
    )
    index = materialize_as_table(records.select("origin", "block", "key", token_count))
    block_sizes = materialize_as_table(
        index.groupBy("origin", "block").agg(F.sum("tokens").alias("size"))
    )
    sources = block_sizes.groupBy("origin").agg(F.sum("size").alias("tokens"))

    # Safe to collect: any number of sources totalling n tokens have under sqrt(2n) distinct sizes.
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    total = float(sizes @ counts if total_tokens is None else total_tokens)
    exponent = solve_exponent(sizes, counts, target_entropy, max_epochs, total)
    weight = F.pow("tokens", exponent) / max(float(sizes**exponent @ counts), 1.0)
    sources = sources.withColumns(
        {"weight": weight, "budget": F.rint(weight * total).cast("long")}
    )

    plan = _with_cutoffs(_schedule_blocks(block_sizes, sources, seed), index, seed)
    sampled = join_lookup(records, plan, ["origin", "block"]).filter(
        F.col("is_whole") | (_sampling_hash(seed) <= F.col("cutoff"))
    )
    doc = (
        F.col("doc")
        .withField(names[0], F.col("epoch"))
        .withField(names[1], F.col("progress"))
    )
    source_stats = sources.select("origin.source", "tokens", "weight", "budget")
    return Mixture(
        sampled.select(doc.alias("doc")).select("doc.*"), exponent, source_stats
    )


def solve_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    target_entropy: float | None,
    max_epochs: float,
    total_tokens: float,
) -> float:
    """Find the sampling exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each.

    Lowering the exponent raises both the entropy and the smallest source's epoch count. It is
    lowered until either ``target_entropy`` or ``max_epochs`` is reached.
    """
    if not len(sizes):
        return 1.0
    if total_tokens > max_epochs * (sizes @ counts):
        raise ValueError(
            f"{total_tokens:.0f} tokens take more than {max_epochs} epochs"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ counts

    if target_entropy is None:
        target_entropy = entropy(1) + DEFAULT_FLATTENING * (entropy(0) - entropy(1))

    def can_decrease(exponent: float) -> bool:
        epochs = (weights(exponent) * total_tokens / sizes).max()
        return entropy(exponent) < target_entropy and epochs < max_epochs

    low, high = 0.0, 1.0
    while high - low > _EXPONENT_TOLERANCE:
        middle = (low + high) / 2
        low, high = (low, middle) if can_decrease(middle) else (middle, high)
    return high


def _schedule_blocks(
    block_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Schedule blocks per source and epoch. ``left`` is the budget remaining before each block."""
    last_epoch = F.expr("greatest(budget - 1, 0) div tokens").cast("int")
    permuted = (
        join_lookup(block_sizes, sources, ["origin"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", F.xxhash64(F.lit(seed), "origin", "epoch", "block"))
    )
    ordered_blocks = prepare_sequences(permuted, ["origin"], ["epoch", "turn", "block"])
    running_totals = ordered_blocks.with_running_total("spent", F.col("size")).result()
    remaining_budget = F.col("budget") - F.col("spent") + F.col("size")
    return materialize_as_table(
        running_totals.filter(remaining_budget > 0).select(
            "origin",
            "block",
            "epoch",
            remaining_budget.alias("left"),
            (remaining_budget >= F.col("size")).alias("is_whole"),
            (1 - F.try_divide(remaining_budget, F.col("budget"))).alias("progress"),
        )
    )


def _with_cutoffs(schedule: DataFrame, index: DataFrame, seed: int) -> DataFrame:
    """Add a ``cutoff`` to partial blocks: the hash of the last document at least half in budget."""
    candidates = join_lookup(
        index, schedule.filter(~F.col("is_whole")), ["origin", "block"]
    )
    ordered_docs = prepare_sequences(
        candidates.withColumn("draw", _sampling_hash(seed)), ["origin"], ["draw", "key"]
    )
    cutoffs = (
        ordered_docs.with_running_total("spent", F.col("tokens"))
        .result()
        .filter(2 * F.col("spent") - F.col("tokens") <= 2 * F.col("left"))
        .groupBy(*schedule.columns)
        .agg(F.max("draw").alias("cutoff"))
    )
    return (
        schedule.filter("is_whole")
        .unionByName(cutoffs, allowMissingColumns=True)
        .drop("left")
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit("draw"), F.lit(seed), "key")
