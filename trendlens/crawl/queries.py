"""Crawl queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.crawl import grid, ranges, records, reports, responses
from trendlens.sources.tables import read_table


def search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per search result item, with its request metadata."""
    return responses.search_items(_read_pages(spark, data_dir))


def normalize_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize search result items into compact records."""
    return responses.deduplicate_items(
        records.compact_records(_read_pages(spark, data_dir)).drop("fetched_at")
    )


def normalize_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize search result items into detailed records."""
    return responses.deduplicate_items(
        records.detailed_records(_read_pages(spark, data_dir)).drop("fetched_at")
    )


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses accepted for ingestion."""
    return reports.accepted_pages(
        _read_pages(spark, data_dir), _read_grid(spark, data_dir)
    )


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records received and written per ingested page, with running totals."""
    return reports.ingest_progress(_read_accepted_requests(spark, data_dir))


def ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion totals per run, with year and cohort subtotals."""
    return reports.ingest_totals(_read_accepted_requests(spark, data_dir))


def store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert count and resulting store size for each search by the compact crawler."""
    stored_repos = read_table(spark, data_dir, "repos")
    return reports.store_growth(
        _read_pages(spark, data_dir),
        _read_grid(spark, data_dir),
        stored_repos,
        "compact",
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retry outcomes, failed requests and wait time per run."""
    return reports.retry_outcomes(read_table(spark, data_dir, "search_pages"))


def crawl_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page to resume from for each run and grid cell."""
    return reports.resume_points(
        _read_pages(spark, data_dir), _read_grid(spark, data_dir)
    )


def search_cap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each search's reported matches that was received."""
    return reports.search_cap_coverage(_read_pages(spark, data_dir))


def search_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search results whose language differs from the query language."""
    return reports.search_mismatches(_read_pages(spark, data_dir))


def run_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories added, retained and dropped since each search's previous run."""
    return reports.run_churn(_read_pages(spark, data_dir))


def select_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored repositories for the configured languages and years."""
    return grid.select_cohorts(
        read_table(spark, data_dir, "repos"), _read_grid(spark, data_dir)
    )


def top_repos_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-starred repositories in each grid cell, up to its page limit."""
    return grid.top_repos_per_cohort(
        read_table(spark, data_dir, "repos"), _read_grid(spark, data_dir)
    )


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store's coverage of each grid cell."""
    return grid.grid_coverage(
        read_table(spark, data_dir, "repos"), _read_grid(spark, data_dir)
    )


def plan_search_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each configured search into creation date ranges that fit within its result cap."""
    writes = read_table(spark, data_dir, "repo_snapshots")
    return ranges.plan_search_ranges(writes, _read_grid(spark, data_dir))


def _read_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.accepted_requests(
        _read_pages(spark, data_dir), _read_grid(spark, data_dir)
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages", spread=True)


def _read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_grid")
