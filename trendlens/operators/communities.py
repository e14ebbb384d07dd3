"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

In each *sweep*, all nodes choose their best neighbouring community in parallel. Once sweeps converge,
each community is collapsed into one node of a smaller graph. This repeats until modularity plateaus.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import or_zero
from trendlens.operators.graphs import symmetrize_edges, resolve_merges, relabel_groups
from trendlens.operators.joins import make_lookup_joiner
from trendlens.operators.sizes import size_in_bytes
from trendlens.sources.scratch import materialize_as_table, materialize_with_metrics

# The only stopping criterion: the relative modularity gain of a sweep, or a whole level, falls
# below this threshold. A smaller value takes more iterations for slightly better communities.
MIN_GAIN = 0.01


def communities(edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each ``node`` with its ``community`` (the minimum node id) and ``community_size``."""
    # Add a self-loop to every node to hold its internal weight once it represents a community.
    with_self_loop = F.inline(
        F.array(
            F.struct("dst", "weight"),
            F.struct(F.col("src").alias("dst"), _zero_weight()),
        )
    )
    arcs = symmetrize_edges(edges.select("src", "dst", "weight")).select(
        "src", with_self_loop
    )
    merges = []
    while True:
        level = _Level(arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
        parents, improved = level.divide(min_gain)
        merges.append(parents)
        if not improved:
            break
        arcs = level.coarsen(parents)
    return relabel_groups(
        resolve_merges(merges).withColumnRenamed("parent", "community"), "community"
    )


def _zero_weight():
    return F.lit(0).alias("weight")


class _Level:
    """One graph of the hierarchy, with weighted arcs in both directions and a self-loop per node."""

    def __init__(self, arcs: DataFrame):
        self.arcs = materialize_as_table(arcs)
        strength = F.sum("weight")
        singletons = self.arcs.groupBy(
            F.col("src").alias("node"), F.col("src").alias("community")
        ).agg(strength.alias("strength"), strength.alias("volume"))
        self.alone, metrics = materialize_with_metrics(
            singletons, weight=F.sum("strength"), bytes=size_in_bytes(singletons)
        )
        self.weight = float(metrics["weight"] or 1)
        self.node_bytes = metrics["bytes"]
        self.with_neighbours = make_lookup_joiner(self.arcs, ["dst"], self.node_bytes)

    def divide(self, min_gain: float) -> tuple[DataFrame, bool]:
        """Return the best community assignment and whether it beats singletons by ``min_gain``."""
        state, history = self.alone, []
        for seed in count():
            assignments, metrics = materialize_with_metrics(
                self._sweep(state, seed),
                modularity=or_zero(F.sum("modularity")),
                moves=F.count_if(F.col("chosen") != F.col("community")),
            )
            current_modularity = metrics["modularity"]
            has_converged = seed > 0 and current_modularity - history[-1][
                0
            ] <= min_gain * abs(current_modularity)
            history.append((current_modularity, assignments))
            if has_converged or not metrics["moves"]:
                break
            reassigned = assignments.select(
                "node", "strength", F.col("chosen").alias("community")
            )
            volumes = reassigned.groupBy("community").agg(
                F.sum("strength").alias("volume")
            )
            state = make_lookup_joiner(reassigned, ["community"], self.node_bytes)(
                volumes
            )
        best_modularity, best_assignments = max(history, key=lambda entry: entry[0])
        improved = best_modularity - history[0][0] > min_gain * abs(best_modularity)
        return (
            best_assignments.select("node", F.col("community").alias("parent")),
            improved,
        )

    def coarsen(self, parents: DataFrame) -> DataFrame:
        """Return the arcs with both endpoints replaced by their communities."""
        arcs = self.arcs
        for endpoint in ("src", "dst"):
            join = make_lookup_joiner(arcs, [endpoint], self.node_bytes)
            joined = join(parents.withColumnRenamed("node", endpoint))
            arcs = joined.withColumn(endpoint, F.col("parent")).drop("parent")
        return arcs

    def _sweep(self, state: DataFrame, seed: int) -> DataFrame:
        """Return each node's ``chosen`` community and its contribution to the current modularity."""
        loop_weight = F.when(F.col("src") == F.col("dst"), F.col("weight"))
        community_weights = (
            self.with_neighbours(
                state.withColumnRenamed("node", "dst").drop("strength")
            )
            .groupBy(F.col("src").alias("node"), "community", "volume")
            .agg(F.sum("weight").alias("tie"), F.sum(loop_weight).alias("loop"))
        )
        community_weights = make_lookup_joiner(
            community_weights, ["node"], self.node_bytes
        )(self.alone.select("node", "strength"))

        strength = F.col("strength")
        is_current = F.col("loop").isNotNull()
        volume_without_node = F.col("volume") - F.when(is_current, strength).otherwise(
            0
        )
        gain = (
            F.col("tie")
            - or_zero("loop")
            - strength / self.weight * volume_without_node
        )
        candidate = F.struct(
            gain.alias("pull"), is_current, "volume", "community", "tie"
        )
        candidates = community_weights.groupBy("node", "strength").agg(
            F.max(candidate).alias("best"),
            F.max(F.when(is_current, candidate)).alias("home"),
        )

        # Two nodes that move simultaneously could swap communities forever. Moves toward a larger
        # community cannot form such a cycle; of the other moves, only a random half are applied.
        best, current = F.col("best"), F.col("home")
        is_larger = F.struct(best["volume"], best["community"]) > F.struct(
            current["volume"], current["community"]
        )
        is_sampled = (current["volume"] > strength) & (
            F.xxhash64(F.lit(seed), "node") % 2 == 0
        )
        expected_weight = strength / self.weight * current["volume"]
        return candidates.select(
            "node",
            "strength",
            "home.community",
            F.when(is_larger | is_sampled, best["community"])
            .otherwise(current["community"])
            .alias("chosen"),
            ((current["tie"] - expected_weight) / self.weight).alias("modularity"),
        )
