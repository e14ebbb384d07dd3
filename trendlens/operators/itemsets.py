"""Exact frequent itemset mining. Input rows have ``items``, a sorted array of distinct items.

Combinations are generated from each row's array, one item at a time, and partially aggregated in
each task. There are no self-joins, so an item that appears in most rows adds no extra cost.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import (
    join_lookup,
    make_lookup_joiner,
    materialize_with_size,
)
from trendlens.operators.sizes import size_in_bytes
from trendlens.session import get_shuffle_partitions
from trendlens.sources.scratch import materialize, materialize_with_metrics

# Longer arrays are pruned of infrequent items and repartitioned before pairs are generated.
LONG_LIST = 64

# Target number of combinations per task. Smaller tasks are not worth the overhead.
COMBINATIONS_PER_TASK = 200_000


def count_frequent_items(sets: DataFrame, min_count: int) -> DataFrame:
    """Return each ``item`` that appears in at least ``min_count`` sets, with its ``count``."""
    return _count_frequent(
        sets.select(F.explode("items").alias("item")), ["item"], min_count
    )


def count_frequent_pairs(sets: DataFrame, min_count: int, longest: int) -> DataFrame:
    """Return the ``count`` of each pair ``item_1`` < ``item_2`` in at least ``min_count`` sets.

    Each set must have a unique ``id`` and at most ``longest`` items.
    """
    if longest <= LONG_LIST:
        prefixes = _explode_next_item(sets.select("items"), "item_1")
    else:
        is_long = F.size("items") > LONG_LIST
        exploded = sets.filter(is_long).select("id", F.explode("items").alias("item"))
        pruned = (
            join_lookup(
                exploded, count_frequent_items(sets, min_count), ["item"], "left_semi"
            )
            .groupBy("id")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
        )
        repartitioned = (
            _explode_next_item(pruned, "item_1").repartition("id", "item_1").drop("id")
        )
        prefixes = _explode_next_item(
            sets.filter(~is_long).select("items"), "item_1"
        ).unionByName(repartitioned)
    return _count_frequent(
        _explode_next_item(prefixes, "item_2"), ["item_1", "item_2"], min_count
    )


def find_frequent_itemsets(sets: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return each frequent itemset of two to ``max_size`` ``items``, with its ``count``.

    As in Apriori, each level extends only frequent itemsets (Agrawal and Srikant, 1994). Before each
    level, sets are pruned to the items used by the previous one (Park, Chen and Yu, 1995), then
    duplicates are merged and the result is materialized. Unlike FP-growth, this stops at
    ``max_size``, so a few long, similar sets do not trigger a search of all their subsets.
    """
    sets = materialize(sets.groupBy("items").count())
    item_cols = ["item_1"]
    levels = []
    num_active_items = None
    exploded = sets.withColumn("item_1", F.explode("items"))
    level, level_bytes = materialize_with_size(
        _count_frequent(exploded, item_cols, min_count, "count")
    )
    for size in range(2, max_size + 1):
        active_items = level.select(
            F.explode(F.array(*item_cols)).alias("item")
        ).distinct()
        active_items, metrics = materialize_with_metrics(
            active_items, items=F.count("*"), bytes=size_in_bytes(active_items)
        )
        if metrics["items"] != num_active_items:
            sets = _prune_sets(sets, active_items, metrics["bytes"], size)
            num_active_items = metrics["items"]
        prefixes = _generate_prefixes(sets, item_cols)
        if size > 2:
            prefixes = make_lookup_joiner(
                prefixes, item_cols, level_bytes, "left_semi"
            )(level)
        item_cols = [*item_cols, f"item_{size}"]
        candidates = prefixes.withColumn(item_cols[-1], F.explode("items"))
        level, level_bytes = materialize_with_size(
            _count_frequent(candidates, item_cols, min_count, "count")
        )
        levels.append(level.select(F.array(*item_cols).alias("items"), "count"))
    return reduce(DataFrame.union, levels)


def _prune_sets(
    sets: DataFrame, active_items: DataFrame, active_bytes: int, min_size: int
) -> DataFrame:
    """Prune inactive items, drop sets below ``min_size``, merge duplicates and materialize."""
    sets_with_id = sets.withColumn("id", F.monotonically_increasing_id())
    exploded = sets_with_id.select("id", "count", F.explode("items").alias("item"))
    return materialize(
        make_lookup_joiner(exploded, ["item"], active_bytes, "left_semi")(active_items)
        .groupBy("id", "count")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") >= min_size)
        .groupBy("items")
        .agg(F.sum("count").alias("count"))
    )


def _generate_prefixes(sets: DataFrame, item_cols: list[str]) -> DataFrame:
    """Generate all extendable prefixes in ``item_cols``, repartitioned for the expected workload."""
    num_combinations = sets.agg(
        F.sum(_n_choose_k(F.size("items"), len(item_cols) + 1))
    ).first()[0]
    num_tasks = math.ceil((num_combinations or 1) / COMBINATIONS_PER_TASK)
    prefixes = _explode_next_item(sets, item_cols[0])
    prefixes = prefixes.repartition(
        min(num_tasks, get_shuffle_partitions(sets.sparkSession))
    )
    return reduce(_explode_next_item, item_cols[1:], prefixes).filter(
        F.size("items") > 0
    )


def _n_choose_k(n: Column, k: int) -> Column:
    return math.prod((n - i) / (i + 1) for i in range(k))


def _explode_next_item(rows: DataFrame, name: str) -> DataFrame:
    """Explode ``items`` into the column ``name``, keeping only the subsequent items in ``items``."""
    remaining_items = F.slice("items", F.col("_index") + 2, F.size("items"))
    exploded = rows.select("*", F.posexplode("items").alias("_index", name))
    return exploded.withColumn("items", remaining_items).drop("_index")


def _count_frequent(
    rows: DataFrame, item_cols: list[str], min_count: int, weight_col: str | None = None
) -> DataFrame:
    support = F.sum(weight_col) if weight_col else F.count("*")
    return (
        rows.groupBy(*item_cols)
        .agg(support.alias("count"))
        .filter(F.col("count") >= min_count)
    )
