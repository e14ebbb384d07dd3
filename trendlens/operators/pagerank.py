"""Weighted PageRank for undirected graphs, with a guaranteed error bound."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.graphs import symmetrize_edges, node_degrees
from trendlens.operators.joins import make_lookup_joiner
from trendlens.operators.sizes import size_in_bytes
from trendlens.sources.scratch import materialize, materialize_with_metrics

DAMPING = 0.85
TOLERANCE = 0.001
STEPS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the ``strength`` and PageRank ``score`` of each ``node``. Exact scores sum to 1.

    Stops once no score would change by more than ``tolerance`` times the teleport term. Errors
    propagate like the teleport term, so each score's relative error is then at most ``tolerance``.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    initial = node_degrees(edges).select(
        "node", "strength", *_zero_columns("score", "older")
    )
    nodes, metrics = materialize_with_metrics(
        initial,
        count=F.count("*"),
        strength=F.sum("strength"),
        bytes=size_in_bytes(initial),
    )
    if metrics["count"] == 0:
        return nodes.drop("older")
    teleport = (1 - damping) / metrics["count"]

    # Zero-weight self-loops carry each node's state forward, avoiding a second join per iteration.
    self_loops = nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0)
    )
    join_edges = make_lookup_joiner(
        materialize(symmetrize_edges(edges).union(self_loops)),
        ["src"],
        metrics["bytes"],
    )
    is_self_loop = F.col("src") == F.col("dst")
    inflow = F.sum(F.col("score") * F.col("weight") / F.col("strength"))

    state = nodes.withColumn(
        "score", teleport + damping * F.col("strength") / metrics["strength"]
    )
    coefficients = _chebyshev_weights(damping)
    while True:
        for coefficient in islice(coefficients, STEPS_PER_CHECKPOINT):
            aggregated = (
                join_edges(state.withColumnRenamed("node", "src"))
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    F.sum("weight").alias("strength"),
                    (teleport + damping * inflow).alias("plain"),
                    F.max(F.when(is_self_loop, F.col("score"))).alias("old"),
                    F.max(F.when(is_self_loop, F.col("older"))).alias("older"),
                )
            )
            state = aggregated.select(
                "node",
                "strength",
                (
                    coefficient * F.col("plain") + (1 - coefficient) * F.col("older")
                ).alias("score"),
                F.col("old").alias("older"),
                "plain",
            )
        state, residual = materialize_with_metrics(
            state, most=F.max(F.abs(F.col("plain") - F.col("older")))
        )
        if residual["most"] <= tolerance * teleport:
            return state.select("node", "strength", F.col("plain").alias("score"))


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights, which cut the iteration count to about a third.

    This is valid because the transition matrix of an undirected graph has real eigenvalues
    (Golub and Varga, 1961).
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _zero_columns(*names: str) -> list:
    return [F.lit(0.0).alias(name) for name in names]
