"""Queries that run the jobs on a data folder's tables and write output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.exports.queries import unpack_export
from trendlens.history.current import as_compact, latest_writes
from trendlens.operators.joins import broadcast_if_small
from trendlens.operators.keyed import KEPT
from trendlens.plans import analyze, ingest
from trendlens.plans.cohort_counts import merge_and_recount
from trendlens.plans.refresh import refresh
from trendlens.plans.search import search_cells
from trendlens.plans.upkeep import upsert_columns
from trendlens.sources import files
from trendlens.sources.keyed_table import KeyedTable
from trendlens.sources.scratch import scratch_folder
from trendlens.sources.tables import read_table, table_location
from trendlens.trends.cohorts import COHORT_KEYS
from trendlens.trends.results import (
    COHORT_COUNTS_SCHEMA,
    LENIENT_PROFILE,
    STRICT_PROFILE,
    Profile,
)


def create_seeded_store(spark: SparkSession, data_dir: str) -> str:
    """Seed a compact store from the ``repos`` table and return its path."""
    store_path = scratch_folder(spark, "store")
    repos = read_table(spark, data_dir, "repos")
    ingest.RepoStore(spark, store_path).seed(repos, _repos_bytes(spark, data_dir))
    return store_path


def ingest_compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed responses into a seeded compact store and return its records."""
    store_path = create_seeded_store(spark, data_dir)
    return ingest.load_landed_pages(
        spark, *_get_crawl_locations(data_dir), store_path, ingest.COMPACT
    ).store.read()


def ingest_detailed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed responses into a new detailed store and return its records."""
    store_path = scratch_folder(spark, "store")
    return ingest.load_landed_pages(
        spark, *_get_crawl_locations(data_dir), store_path, ingest.DETAILED
    ).store.read()


def load_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both crawlers' responses, write reports, and run their searches against the stores."""
    store_path = create_seeded_store(spark, data_dir)
    report_root = scratch_folder(spark, "reports")

    def run_for_crawler(crawler: ingest.Crawler) -> DataFrame:
        report_folder = files.join_path(report_root, crawler.name)
        load_result = ingest.load_landed_pages(
            spark,
            *_get_crawl_locations(data_dir),
            store_path,
            crawler,
            report_folder=report_folder
        )
        return search_cells(
            load_result.store, read_table(spark, data_dir, "search_grid")
        )

    return run_for_crawler(ingest.COMPACT).union(run_for_crawler(ingest.DETAILED))


def analyze_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default analysis and return its manifest. All control totals are integers."""
    return _analyze(spark, data_dir, LENIENT_PROFILE)


def analyze_export_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict analysis and return its manifest."""
    return _analyze(spark, data_dir, STRICT_PROFILE)


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end refresh and return the published cohort metrics."""
    store_path = create_seeded_store(spark, data_dir)
    output_path = scratch_folder(spark, "refresh")
    return refresh(
        spark, *_get_crawl_locations(data_dir), store_path, output_path
    ).cohort_overview()


def upsert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest detailed records and return every stored row with its merge action."""
    store = _create_scratch_store(spark, data_dir, "*")
    actions = broadcast_if_small(
        upsert_columns(store, _read_detailed_batch(spark, data_dir))
    )
    return store.read().join(actions, "id", "left").fillna(KEPT, ["action"])


def refresh_cohorts_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest detailed records and return the cohort counts before and after."""
    store = _create_scratch_store(
        spark, data_dir, "id", "language", "created_year", "stars"
    )
    counts = KeyedTable(
        spark, scratch_folder(spark, "counts"), COHORT_COUNTS_SCHEMA, COHORT_KEYS
    )
    return merge_and_recount(store, counts, _read_detailed_batch(spark, data_dir))


def _get_crawl_locations(data_dir: str) -> tuple[str, str]:
    return table_location(data_dir, "search_pages"), table_location(
        data_dir, "search_grid"
    )


def _analyze(spark: SparkSession, data_dir: str, profile: Profile) -> DataFrame:
    export_path = unpack_export(spark, data_dir)
    output_path = scratch_folder(spark, "results")
    return analyze.analyze_export(spark, export_path, output_path, profile).manifest


def _repos_bytes(spark: SparkSession, data_dir: str) -> int:
    return files.folder_bytes(spark, table_location(data_dir, "repos"))


def _create_scratch_store(
    spark: SparkSession, data_dir: str, *columns: str
) -> KeyedTable:
    repos = read_table(spark, data_dir, "repos").select(*columns)
    store = KeyedTable(spark, scratch_folder(spark, "store"), repos.schema, ["id"])
    store.seed(repos, _repos_bytes(spark, data_dir))
    return store


def _read_detailed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_compact(latest_writes(read_table(spark, data_dir, "repo_snapshots")))
