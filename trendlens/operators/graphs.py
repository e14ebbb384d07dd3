"""Shared graph utilities. A graph is a DataFrame of undirected edges (``src``, ``dst``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import join_lookup


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *other_cols
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Compute the ``degree`` and ``strength`` (sum of edge weights) of each ``node``."""
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
    )


def relabel_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Relabel each group in ``group_col`` with its smallest node and add a group size column."""
    labelled = members.withColumnRenamed(group_col, "_label")
    group_stats = labelled.groupBy("_label").agg(
        F.min("node").alias(group_col), F.count("*").alias(f"{group_col}_size")
    )
    return join_lookup(labelled, group_stats, ["_label"]).drop("_label")


def resolve_merges(merges: list[DataFrame]) -> DataFrame:
    """Map each node in the first DataFrame to its final ``parent`` after all merges.

    Later DataFrames are smaller, so they are joined first.
    """
    resolved = merges[-1]
    for mapping in reversed(merges[:-1]):
        parents = resolved.select(
            F.col("node").alias("parent"), F.col("parent").alias("_final")
        )
        resolved = join_lookup(mapping, parents, ["parent"], "left").select(
            "node", F.coalesce("_final", "parent").alias("parent")
        )
    return resolved
