"""Queries that train and apply models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.learning import popularity, segments, tagging, themes
from trendlens.sources.tables import read_table


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repository's language from its topics and description."""
    return tagging.predict_language(read_table(spark, data_dir, "repos", spread=True))


def suggest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five topics for each untagged or held-out repository."""
    return tagging.suggest_topics(read_table(spark, data_dir, "repos", spread=True))


def predict_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repository's log star count from its other fields."""
    return popularity.predict_stars(read_table(spark, data_dir, "repos"))


def predict_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of at least 10% star growth after a repository is first collected."""
    return popularity.predict_breakouts(read_table(spark, data_dir, "repo_snapshots"))


def repo_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories into five segments by stars, forks, open issues and size."""
    return segments.repo_segments(read_table(spark, data_dir, "repos"))


def description_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from descriptions and compute their share per creation year."""
    return themes.description_themes(read_table(spark, data_dir, "repos", spread=True))
