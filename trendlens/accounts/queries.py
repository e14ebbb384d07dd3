"""Account queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.accounts import lookups, owners
from trendlens.sources.tables import read_table


def user_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw profile and repository list for each looked-up account."""
    return lookups.user_bundles(read_table(spark, data_dir, "user_lookups"))


def user_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language distribution of each looked-up account's repository list."""
    return lookups.user_language_mix(read_table(spark, data_dir, "user_lookups"))


def user_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each looked-up account's profile and its 100 most-starred stored repositories."""
    return lookups.user_portfolios(
        read_table(spark, data_dir, "user_lookups"),
        read_table(spark, data_dir, "repos"),
    )


def owner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for all owners, ranked by stars."""
    return owners.owner_leaderboard(read_table(spark, data_dir, "repos"))


def owner_language_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count owners who kept or changed their main language, by year and language pair."""
    return owners.owner_language_moves(read_table(spark, data_dir, "repos"))


def owner_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners connected by repository transfers."""
    return owners.owner_transfer_groups(read_table(spark, data_dir, "repo_snapshots"))
