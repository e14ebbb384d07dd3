"""Ingestion job: load landed search responses into a store with one record per repository."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlens.crawl import records, reports
from trendlens.crawl.responses import (
    SEARCH,
    filter_before_first_gap,
    group_records_by_request,
    filter_to_grid,
)
from trendlens.functions.numbers import total
from trendlens.plans.upkeep import upsert_latest
from trendlens.schemas import (
    COMPACT_RECORD_SCHEMA,
    DETAILED_RECORD_SCHEMA,
    GRID_CELL_SCHEMA,
    SEARCH_PAGE_SCHEMA,
    extend,
)
from trendlens.sources import files, ndjson
from trendlens.sources.keyed_table import KeyedTable
from trendlens.sources.scratch import materialize, materialize_with_metrics
from trendlens.sources.tables import read_landed, repartition_if_few_row_groups

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Crawler:
    """A crawler's name in the landed responses, its record schema and its normalizer."""

    name: str
    schema: StructType
    normalize: Callable[..., DataFrame]


COMPACT = Crawler("compact", COMPACT_RECORD_SCHEMA, records.compact_records)
DETAILED = Crawler("detailed", DETAILED_RECORD_SCHEMA, records.detailed_records)
CRAWLERS = {crawler.name: crawler for crawler in (COMPACT, DETAILED)}


class RepoStore:
    """Store of the latest record per repository for one crawler.

    Each record tracks its source response, so a late or replayed response never overwrites newer
    data. Crawlers can share a location because each writes to its own subfolder.
    """

    def __init__(self, spark: SparkSession, location: str, crawler: Crawler = COMPACT):
        self.crawler = crawler
        schema = extend(crawler.schema, **records.WRITE_ORDER_TYPES)
        self.table = KeyedTable(
            spark, files.join_path(location, crawler.name), schema, ["id"]
        )

    def seed(self, repos: DataFrame, input_bytes: int | None = None) -> None:
        """Initialize a new store from existing records. Any response takes precedence over them.

        Does nothing if the store is already initialized, so the call is idempotent.
        """
        if self.table.version() == 0:
            seed_records = repos.withColumns(
                dict.fromkeys(records.WRITE_ORDER, F.lit(None))
            )
            self.table.seed(seed_records, input_bytes)

    def upsert(self, batch: DataFrame) -> None:
        """Upsert the batch's latest record per id, unless a newer one is already stored."""
        with self.table.listed_once():
            upsert_latest(
                self.table, batch.filter(F.col("id").isNotNull()), records.WRITE_ORDER
            )

    def read(self) -> DataFrame:
        """Read the stored records."""
        return self.table.read().select(*self.crawler.schema.names)

    def size(self) -> int:
        """Return the number of stored records."""
        return self.read().count()

    def read_existing(self) -> DataFrame:
        """Read the stored records. Raises if the store is missing, as its path may be mistyped."""
        if self.table.version() == 0:
            raise FileNotFoundError(f"there is no store at {self.table.root}")
        return self.read()


@dataclass(frozen=True)
class LoadResult:
    """Metrics and outputs of a load. ``written`` counts records before deduplication by id."""

    written: int
    without_id: int
    store_size: int
    store: RepoStore
    requests: DataFrame

    def progress(self) -> DataFrame:
        """Return counts of items received and written per loaded page, with running totals."""
        return reports.ingest_progress(self.requests)

    def totals(self) -> DataFrame:
        """Return each run's load totals per search, per year and overall."""
        return reports.ingest_totals(self.requests)

    def write_reports(self, folder: str) -> None:
        """Write the ``progress`` and ``totals`` reports to subfolders, overwriting earlier ones."""
        ndjson.write_result(self.progress(), files.join_path(folder, "progress"))
        ndjson.write_result(self.totals(), files.join_path(folder, "totals"))


def load_landed_pages(
    spark: SparkSession,
    landing_path: str,
    grid_path: str,
    store_path: str,
    crawler: Crawler = COMPACT,
    file_format: str = "parquet",
    report_folder: str | None = None,
    count_store: Callable[[RepoStore], int] = RepoStore.size,
) -> LoadResult:
    """Upsert the records from the crawler's accepted responses, creating the store if needed.

    Each response body is read and parsed once and never shuffled. The store is updated atomically
    at the end, so an interrupted load is safe to rerun. The reports reuse the parsed records.

    ``count_store`` is called once, after the upsert, and returns the store's row count. A job that
    scans the whole store next can do so in this callback to avoid an extra pass.
    """
    matches_crawler = F.col("crawler") == crawler.name
    landed = read_landed(spark, landing_path, SEARCH_PAGE_SCHEMA, file_format)
    pages = repartition_if_few_row_groups(landed.filter(matches_crawler), landing_path)
    cells = read_landed(spark, grid_path, GRID_CELL_SCHEMA, file_format).filter(
        matches_crawler
    )
    normalized = crawler.normalize(filter_to_grid(pages, cells), keep=[*SEARCH, "page"])
    batch = filter_before_first_gap(materialize(normalized))
    id_count = F.size(F.array_compact("ids"))
    requests, metrics = materialize_with_metrics(
        group_records_by_request(batch),
        written=total(id_count),
        without_id=total(F.size("ids") - id_count),
    )
    store = RepoStore(spark, store_path, crawler)
    store.upsert(batch)
    result = LoadResult(
        metrics["written"], metrics["without_id"], count_store(store), store, requests
    )
    if report_folder:
        result.write_reports(report_folder)
    logger.info(
        "wrote %d records and skipped %d without an id; the store holds %d",
        result.written,
        result.without_id,
        result.store_size,
    )
    return result
