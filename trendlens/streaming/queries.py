"""Queries that run a streaming job over a full input table, writing to scratch storage."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendlens.plans.ingest import RepoStore
from trendlens.plans.queries import create_seeded_store
from trendlens.session import shuffle_partitions_at_most
from trendlens.sources import files
from trendlens.sources.scratch import scratch_folder
from trendlens.sources.tables import read_table, stream_table, table_location
from trendlens.streaming import crawls, repos
from trendlens.streaming.live import LiveTable

INPUT_BYTES_PER_PARTITION = 32 * 1024 * 1024


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all available responses into the compact store and return its contents."""
    store = RepoStore(spark, create_seeded_store(spark, data_dir))
    return _run_streaming_job(
        spark, data_dir, "search_pages", crawls.follow_landed_pages, store, spread=True
    )


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request health metrics per crawler."""
    return _run_streaming_job(
        spark, data_dir, "search_pages", crawls.follow_request_health, spread=True
    )


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request sessions of each crawl run."""
    return _run_streaming_job(
        spark, data_dir, "search_pages", crawls.follow_crawl_sessions
    )


def stream_cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository counts and star totals per cohort, based on the latest snapshots."""
    return _run_streaming_job(
        spark, data_dir, "repo_snapshots", repos.follow_cohort_totals
    )


def stream_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-starred repositories, based on the latest snapshots."""
    return _run_streaming_job(spark, data_dir, "repo_snapshots", repos.follow_top_repos)


def stream_new_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly discovered repositories per day and language."""
    known_repos = read_table(spark, data_dir, "repos")
    return _run_streaming_job(
        spark, data_dir, "repo_snapshots", repos.follow_new_repos, known_repos
    )


def stream_star_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for repositories that crossed a star milestone."""
    return _run_streaming_job(
        spark, data_dir, "repo_snapshots", repos.follow_star_milestones
    )


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic counts per creation year from the NDJSON export."""
    return _run_streaming_job(
        spark, data_dir, "repo_lines", repos.follow_topic_counts, spread=True
    )


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    follow: Callable[..., LiveTable],
    *inputs: object,
    spread: bool = False,
) -> DataFrame:
    """Run a streaming job over the entire input table and return its final output.

    Spark cannot coalesce small state store partitions, and each one writes files in every batch.
    The input size is known here, so it is used to cap the number of shuffle partitions.
    """
    input_bytes = files.folder_bytes(spark, table_location(data_dir, table))
    max_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // INPUT_BYTES_PER_PARTITION
    )
    stream = stream_table(spark, data_dir, table, spread)
    with shuffle_partitions_at_most(spark, max_partitions):
        live_table = follow(stream, *inputs, scratch_folder(spark, "stream"))
    return live_table.finish()
