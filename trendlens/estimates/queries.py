"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.estimates import sketches
from trendlens.sources.tables import read_table


def approx_cohort_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct owners and topics per cohort."""
    return sketches.cohort_owners(read_table(spark, data_dir, "repos"))


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of stars per cohort."""
    return sketches.star_quantiles(read_table(spark, data_dir, "repos"))


def approx_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's heavy-hitter topics with estimated counts."""
    return sketches.heavy_topics(read_table(spark, data_dir, "repos"))


def approx_repos_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative counts of distinct repositories collected."""
    return sketches.repos_seen(read_table(spark, data_dir, "repo_snapshots"))
