"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into its neighbour with the lowest random rank. This shrinks the graph
by a constant factor regardless of topology, so even long chains take only O(log n) passes.
"""

import math
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators import components_task
from trendlens.operators.graphs import symmetrize_edges, resolve_merges, relabel_groups
from trendlens.operators.joins import make_lookup_joiner, materialize_with_size
from trendlens.sources.scratch import materialize_as_table, materialize_with_metrics

# Pickle the task module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(components_task)

_ENDPOINT_COLUMNS = ("src", "dst")

# Edges are coalesced into fewer tasks as the graph shrinks, so each task sees more of a component.
_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node id) and ``component_size``."""
    remaining = edges.select("src", "dst").distinct()
    merges = []
    for seed in count():
        remaining = materialize_as_table(_rewire_as_stars(remaining, seed))
        lowest_ranked = F.least(
            *[
                F.struct(_rank(endpoint, seed), F.col(endpoint).alias("node"))
                for endpoint in _ENDPOINT_COLUMNS
            ]
        )
        parents, parent_bytes = materialize_with_size(
            symmetrize_edges(remaining)
            .groupBy(F.col("src").alias("node"))
            .agg(F.min(lowest_ranked)["node"].alias("parent"))
        )
        merges.append(parents)
        for endpoint in _ENDPOINT_COLUMNS:
            joined = make_lookup_joiner(remaining, [endpoint], parent_bytes)(
                parents.withColumnRenamed("node", endpoint)
            )
            remaining = joined.withColumn(endpoint, F.col("parent")).drop("parent")
        contracted_edges = remaining.filter(F.col("src") != F.col("dst")).select(
            F.least(*_ENDPOINT_COLUMNS).alias("src"),
            F.greatest(*_ENDPOINT_COLUMNS).alias("dst"),
        )
        remaining, metrics = materialize_with_metrics(
            contracted_edges.distinct(), edges=F.count("*")
        )
        if metrics["edges"] == 0:
            break
        remaining = remaining.coalesce(math.ceil(metrics["edges"] / _EDGES_PER_TASK))
    return relabel_groups(
        resolve_merges(merges).withColumnRenamed("parent", "component"), "component"
    )


def _rank(node_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_col)


def _rewire_as_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Rewire each partition's local connected components as star graphs.

    Connectivity is preserved, and a star contracts in a single pass. This avoids a long tail of
    passes once the graph is small.
    """
    ranks = [
        _rank(endpoint, seed).alias(f"{endpoint}_rank")
        for endpoint in _ENDPOINT_COLUMNS
    ]
    return edges.select(*_ENDPOINT_COLUMNS, *ranks).mapInArrow(
        components_task.as_stars, edges.schema
    )
