"""Topic queries over the ``repos`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.tables import read_table
from trendlens.topics import network, popularity


def rising_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 topics by gain in share of new repositories."""
    return popularity.rising_topics(read_table(spark, data_dir, "repos"))


def language_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 20 most used topics with their lift."""
    return popularity.language_top_topics(read_table(spark, data_dir, "repos"))


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent topic pairs with their Jaccard similarity and lift."""
    return network.topic_pairs(read_table(spark, data_dir, "repos"))


def frequent_topic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four topics."""
    return network.frequent_topic_sets(read_table(spark, data_dir, "repos"))


def topic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank of each topic in the co-occurrence graph."""
    return network.topic_rank(read_table(spark, data_dir, "repos"))


def topic_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the topic co-occurrence graph."""
    return network.topic_components(read_table(spark, data_dir, "repos"))


def topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the topic co-occurrence graph."""
    return network.topic_communities(read_table(spark, data_dir, "repos"))


def similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five similar repositories for each repository."""
    return network.similar_repos(read_table(spark, data_dir, "repos"))
