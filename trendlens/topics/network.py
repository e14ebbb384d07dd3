"""Topic co-occurrence, topic graph analytics and topic-based repository similarity."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import or_zero
from trendlens.functions.repos import has_topics, topic_set
from trendlens.operators.communities import communities
from trendlens.operators.components import connected_components
from trendlens.operators.graphs import node_degrees
from trendlens.operators.itemsets import (
    find_frequent_itemsets,
    count_frequent_items,
    count_frequent_pairs,
)
from trendlens.operators.joins import make_lookup_joiner, materialize_with_size
from trendlens.operators.pagerank import pagerank
from trendlens.operators.similarity import find_top_k_similar
from trendlens.sources.scratch import materialize
from trendlens.trends.cohorts import MIN_TOPIC_COUNT

# Frequent itemset limits: maximum size, and minimum support as 1 in N repositories with topics.
MAX_ITEMSET_SIZE = 4
MIN_SUPPORT_DIVISOR = 5000

MAX_SIMILAR_REPOS = 5
MIN_SIMILARITY = 0.5


def get_topic_sets(repos: DataFrame) -> DataFrame:
    """Return ``id`` and sorted distinct topics (``items``) for each repository with topics."""
    return repos.filter(has_topics("topics")).select(
        "id", topic_set("topics").alias("items")
    )


def build_topic_edges(repos: DataFrame, min_count: int = MIN_TOPIC_COUNT) -> DataFrame:
    """Build edges between topics that co-occur at least ``min_count`` times, weighted by count."""
    max_topics = repos.agg(or_zero(F.max(F.array_size("topics")))).first()[0]
    return count_frequent_pairs(get_topic_sets(repos), min_count, max_topics).toDF(
        "src", "dst", "weight"
    )


def topic_pairs(repos: DataFrame, min_count: int = MIN_TOPIC_COUNT) -> DataFrame:
    """Compute Jaccard similarity and lift for each frequent topic pair."""
    topic_sets = get_topic_sets(repos)
    counts, lookup_size = materialize_with_size(
        count_frequent_items(topic_sets, min_count)
    )
    pairs = build_topic_edges(repos, min_count).toDF("topic_a", "topic_b", "together")
    for topic_col, count_col in (("topic_a", "count_a"), ("topic_b", "count_b")):
        pairs = make_lookup_joiner(pairs, [topic_col], lookup_size)(
            counts.toDF(topic_col, count_col)
        )
    pair_count, count_a, count_b = (
        F.col(name).cast("double") for name in ("together", "count_a", "count_b")
    )
    return pairs.select(
        "topic_a",
        "topic_b",
        "together",
        "count_a",
        "count_b",
        (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
        (
            pair_count * topic_sets.agg(F.count("*")).scalar() / (count_a * count_b)
        ).alias("lift"),
    )


def frequent_topic_sets(
    repos: DataFrame, min_count: int = MIN_TOPIC_COUNT, max_size: int = MAX_ITEMSET_SIZE
) -> DataFrame:
    """Find frequent itemsets of two or more topics (technology stacks), with exact counts."""
    topic_sets = get_topic_sets(repos)
    min_support = max(min_count, math.ceil(topic_sets.count() / MIN_SUPPORT_DIVISOR))
    return find_frequent_itemsets(topic_sets, min_support, max_size).select(
        F.col("items").alias("topics"),
        F.size("items").alias("set_size"),
        F.col("count").alias("repo_count"),
    )


def topic_rank(repos: DataFrame) -> DataFrame:
    """Compute the weighted PageRank of each topic in the co-occurrence graph."""
    return pagerank(build_topic_edges(repos)).withColumnRenamed("node", "topic")


def topic_components(repos: DataFrame) -> DataFrame:
    """Find the connected components of the topic co-occurrence graph."""
    edges = materialize(build_topic_edges(repos))
    labeled_nodes = (
        node_degrees(edges).drop("strength").join(connected_components(edges), "node")
    )
    return labeled_nodes.withColumnRenamed("node", "topic")


def topic_communities(repos: DataFrame) -> DataFrame:
    """Detect communities of densely connected topics in the co-occurrence graph."""
    edges = materialize(build_topic_edges(repos))
    labeled_nodes = node_degrees(edges).drop("degree").join(communities(edges), "node")
    return labeled_nodes.withColumnRenamed("node", "topic")


def similar_repos(
    repos: DataFrame, k: int = MAX_SIMILAR_REPOS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find each repository's ``k`` nearest neighbors by topic set similarity."""
    return find_top_k_similar(get_topic_sets(repos), k, min_similarity)
