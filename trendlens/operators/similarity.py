"""Exact top-k Jaccard similarity search without an all-pairs comparison.

Items are sorted by ascending frequency. Two sets are compared in the *group* of their first shared
item, which must come early enough to allow a sufficient overlap (prefix filtering; Chaudhuri,
Ganti and Kaushik, 2006). Each member is compared with the few smallest sets in its group, which
are the best matches among sets that share no further items. Any better match must share another
item, so the group is split by that item and the step repeats. The cost of a frequent item is
therefore linear, not quadratic, in the number of sets that contain it.

Once a group fits in one task, that task runs all its remaining steps. A hot group is searched in
shards, with its smallest sets replicated to each, and is then split by Spark. Items and groups are
represented by 64-bit hashes.
"""

import math
from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.numbers import total
from trendlens.operators import similarity_task
from trendlens.operators.joins import broadcast_if_small, join_lookup
from trendlens.operators.ranking import top_n_per_group
from trendlens.operators.skew import find_hot_keys
from trendlens.schemas import DOUBLE, LONG, make_schema
from trendlens.session import HOT_KEY_ROWS, get_shuffle_partitions
from trendlens.sources.scratch import (
    materialize_as_table,
    materialize,
    materialize_with_metrics,
)
from trendlens.sources.tables import empty_table

PARTNERS = make_schema(id=LONG, similar_id=LONG, similarity=DOUBLE)

# Minimum estimated work (members times remaining items) for a group to be spread across tasks.
MIN_SHARED_WORK = 10_000_000

# Pickle the task module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(similarity_task)


def find_top_k_similar(sets: DataFrame, k: int, min_similarity: float) -> DataFrame:
    """Return the top ``k`` ``similar_id`` per ``id`` scoring at least ``min_similarity`` (> 0).

    ``sets`` must have a unique ``id`` and ``items``, a non-empty sorted array of distinct items.
    """
    search_sets, duplicate_matches = _split_excess_duplicates(
        sets.select("id", "items"), k
    )
    # A match must exceed the member's threshold ("bar"), which rises once it has k matches.
    # A member is kept while it could exceed the lowest active threshold in its group.
    threshold = F.lit(math.nextafter(min_similarity, 0))
    members = _encode_items_by_rarity(search_sets).withColumns(
        {"bar": threshold, "lowest_bar": threshold}
    )
    top_matches = empty_table(sets.sparkSession, PARTNERS)
    for depth in count(1):
        members = materialize(_split(members, depth))
        hot_keys = find_hot_keys(members, ["group"])
        if hot_keys is None:
            return (
                _update_top_k(top_matches, members, k, depth)
                .select(*PARTNERS.names)
                .union(duplicate_matches)
            )
        members = members.join(
            _summarize_hot_groups(hot_keys, members, k), "group", "left"
        )
        top_matches = materialize_as_table(
            _update_top_k(top_matches, _shard_hot_groups(members), k, depth)
        )
        members = _filter_active_groups(
            members.filter("is_crowded"), top_matches.filter(F.col("position") == k)
        )


def _split_excess_duplicates(sets: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the sets to search (at most ``k + 1`` copies each) and matches for excess copies."""
    ids = F.collect_list("id").over(Window.partitionBy("items"))
    search_sets = materialize(
        top_n_per_group(sets, ["items"], ["id"], k + 1).withColumn("ids", ids)
    )
    capped_sets = search_sets.filter(F.col("position") > k).select("items", "ids")
    excess = join_lookup(sets, capped_sets, ["items"]).filter(
        F.col("id") > F.array_max("ids")
    )
    match_ids = F.explode(F.slice(F.sort_array("ids"), 1, k))
    return search_sets, excess.select("id", match_ids, F.lit(1.0)).toDF(*PARTNERS.names)


def _encode_items_by_rarity(sets: DataFrame) -> DataFrame:
    """Hash items found in multiple sets into ``codes``, rarest first, with all sets in one group."""
    exploded = sets.select(
        "id", F.size("items").alias("size"), F.explode("items").alias("item")
    )
    encoded = exploded.select("id", "size", F.xxhash64("item").alias("code"))
    shared_codes = encoded.groupBy("code").count().filter(F.col("count") > 1)
    return (
        join_lookup(encoded, shared_codes, ["code"])
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "code")))["code"].alias(
                "codes"
            )
        )
        .withColumns({"group": F.lit(0), "used": F.lit(0)})
    )


def _split(members: DataFrame, depth: int) -> DataFrame:
    """Assign each member to one subgroup per code that could be its next shared item."""
    remaining_codes = F.slice("codes", F.col("used") + 1, F.size("codes"))
    return (
        members.select("*", F.posexplode(remaining_codes).alias("skipped", "code"))
        .withColumn("group", F.xxhash64("group", "code"))
        .withColumn("used", F.col("used") + F.col("skipped") + 1)
        .withColumn("most_shared", depth + F.size("codes") - F.col("used"))
        .filter(_similarity_upper_bound() > F.col("lowest_bar"))
        .select("id", "size", "codes", "bar", "group", "used", "most_shared")
    )


def _update_top_k(
    top_matches: DataFrame, members: DataFrame, k: int, depth: int
) -> DataFrame:
    """Search each group locally, merge with ``top_matches`` and keep the top ``k`` per ``id``."""
    grouped = _share_out(members).sortWithinPartitions("group", "size", "id")
    matches = grouped.mapInArrow(
        partial(similarity_task.best_partners, k=k, depth=depth), PARTNERS
    )
    candidates = (
        matches.union(top_matches.select(*PARTNERS.names)).repartition("id").distinct()
    )
    return top_n_per_group(candidates, ["id"], [F.desc("similarity"), "similar_id"], k)


def _share_out(members: DataFrame) -> DataFrame:
    """Repartition groups by estimated work, since a few dense groups can dominate the search.

    A group that exceeds the per-task budget is replicated to several tasks. Each uses the whole
    group as candidates, but finds matches only for its assigned subset of the members.
    """
    remaining_items = F.sum(F.size("codes") - F.col("used")).cast("double")
    group_work, metrics = materialize_with_metrics(
        members.groupBy("group").agg((F.count("*") * remaining_items).alias("work")),
        work=total("work"),
    )
    shuffle_partitions = get_shuffle_partitions(members.sparkSession)
    num_tasks = min(
        max(int(metrics["work"] / MIN_SHARED_WORK), shuffle_partitions),
        3 * shuffle_partitions,
    )
    task_budget = max(metrics["work"] / num_tasks, MIN_SHARED_WORK)
    # Safe to broadcast: fewer than num_tasks groups can exceed the budget.
    heavy_groups = F.broadcast(group_work.filter(F.col("work") > task_budget))
    num_replicas = F.coalesce(F.ceil(F.col("work") / task_budget), F.lit(1))
    is_assigned = F.pmod(F.xxhash64(F.lit("part"), "id"), num_replicas) == F.col("part")
    return (
        members.join(heavy_groups, "group", "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .repartitionById(
            num_tasks,
            ((F.pmod("group", num_tasks) + F.col("part")) % num_tasks).cast("int"),
        )
        .withColumn("bar", F.when(is_assigned, F.col("bar")).otherwise(1.0))
        .select(
            "id",
            "size",
            "codes",
            "bar",
            "used",
            F.xxhash64("group", "part").alias("group"),
        )
    )


def _summarize_hot_groups(hot_keys: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Find each hot group's ``smallest`` sets and whether its active members overflow one task."""
    members = members.join(hot_keys, "group")
    smallest = (
        top_n_per_group(members, ["group"], ["size", "id"], k + 1)
        .groupBy("group", "_ways")
        .agg(F.collect_list("id").alias("smallest"), F.min("size").alias("least_size"))
    )
    is_oversized = F.count_if(
        _similarity_upper_bound() > F.col("bar")
    ) > HOT_KEY_ROWS.of(members.sparkSession)
    oversized_flags = members.groupBy("group").agg(is_oversized.alias("is_crowded"))
    return broadcast_if_small(
        materialize_as_table(smallest.join(oversized_flags, "group"))
    )


def _shard_hot_groups(members: DataFrame) -> DataFrame:
    """Shard hot groups. Active members are replicated if they fit, finishing the group's search."""
    is_active = _similarity_upper_bound() > F.col("bar")
    is_replicated = F.array_contains("smallest", F.col("id")) | (
        is_active & ~F.col("is_crowded")
    )
    hash_shard = F.array(F.pmod(F.xxhash64("id"), "_ways"))
    shards = F.when(is_replicated, F.sequence(F.lit(0), F.col("_ways") - 1)).otherwise(
        hash_shard
    )
    return members.withColumn("shard", F.explode(shards)).select(
        "id",
        "size",
        "codes",
        "bar",
        "used",
        F.xxhash64("group", "shard").alias("group"),
    )


def _filter_active_groups(members: DataFrame, kth_best: DataFrame) -> DataFrame:
    """Update thresholds and keep the hot groups where a member could still find a better match."""
    updated = materialize_as_table(
        members.join(kth_best, "id", "left").withColumn(
            "bar", F.greatest("bar", "similarity")
        )
    )
    active_members = updated.filter(
        _similarity_upper_bound(F.col("least_size")) > F.col("bar")
    )
    active_groups = active_members.groupBy("group").agg(
        F.min("bar").alias("lowest_bar")
    )
    return join_lookup(updated.drop("_ways"), active_groups, ["group"])


def _similarity_upper_bound(min_size: Column | int = 0) -> Column:
    """Return an upper bound on a member's similarity to sets of at least ``min_size`` items."""
    max_overlap = F.col("most_shared")
    return max_overlap / (F.col("size") + F.greatest(min_size - max_overlap, F.lit(0)))
