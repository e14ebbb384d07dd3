"""Queries on the write log in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trendlens.history import changes, current
from trendlens.sources.keyed_table import KeyedTable
from trendlens.sources.scratch import scratch_folder
from trendlens.sources.tables import read_table


def latest_snapshots(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compact the log into a stored table with one record per repository."""
    return _stored(
        current.latest_snapshots(_read_writes(spark, data_dir)), ["id"], store
    )


def repo_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each repository's name and language."""
    return _stored(
        changes.repo_history(_read_writes(spark, data_dir)), ["id", "version"], store
    )


def canonical_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge compact and detailed records into one row per repository."""
    return current.canonical_repos(
        read_table(spark, data_dir, "repos"), _read_writes(spark, data_dir)
    )


def search_repos(
    spark: SparkSession,
    data_dir: str,
    language: str = "Python",
    year: int = 2025,
    pages: Sequence[int] = range(1, 11),
) -> DataFrame:
    """Return pages of the most-starred repositories for a language and creation year."""
    return current.search_repos(_read_writes(spark, data_dir), language, year, pages)


def dormancy_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each cohort not updated for over a year when last collected."""
    return current.dormancy_by_cohort(_read_writes(spark, data_dir))


def cohorts_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort totals as of the end of every month."""
    return changes.cohorts_as_of_month(_read_writes(spark, data_dir))


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 repositories per week by net star gain."""
    return changes.trending_repos(_read_writes(spark, data_dir))


def stars_earned_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stars gained and lost per language and month."""
    return changes.stars_earned_monthly(_read_writes(spark, data_dir))


def language_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repository language switches by from/to language pair."""
    return changes.language_switches(_read_writes(spark, data_dir))


def _read_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_snapshots")


def _stored(df: DataFrame, key_cols: list[str], store: str | None) -> DataFrame:
    """Overwrite the table at ``store`` (a scratch table if unset) with ``df`` and read it back."""
    spark = df.sparkSession
    table = KeyedTable(
        spark, store or scratch_folder(spark, "store"), df.schema, key_cols
    )
    table.replace(df)
    return table.read()
