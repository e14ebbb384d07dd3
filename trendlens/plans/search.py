"""Queries over the ingested repository stores that emulate the search API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.crawl.grid import PER_PAGE, cells
from trendlens.functions.times import utc_day
from trendlens.operators.joins import join_lookup
from trendlens.operators.ranking import page_number, paginate, with_row_number
from trendlens.plans.ingest import COMPACT, Crawler, RepoStore
from trendlens.trends.cohorts import COHORT_KEYS

_RESULT_COLUMNS = ["page", "position", "full_name", "stars", "total_count"]


def search_store(
    spark: SparkSession,
    store_path: str,
    language: str,
    year: int,
    pages: Sequence[int],
    crawler: Crawler = COMPACT,
) -> DataFrame:
    """Return pages of stored repositories for a language and creation year, by stars descending."""
    repos = _read_searchable_repos(RepoStore(spark, store_path, crawler))
    matches = repos.filter((F.col("language") == language) & (F.col("year") == year))
    total_count = matches.count()
    paginated = paginate(matches, _order_by_stars_desc(), pages, PER_PAGE, total_count)
    return paginated.withColumn("total_count", F.lit(total_count).cast("long")).select(
        "id", *_RESULT_COLUMNS
    )


def search_cells(store: RepoStore, grid: DataFrame) -> DataFrame:
    """Return all matches, paginated, for each grid cell configured for the store's crawler."""
    crawler_cells = cells(grid.filter(F.col("crawler") == store.crawler.name))
    matches = join_lookup(
        _read_searchable_repos(store),
        crawler_cells.select("cell_id", "crawler", *COHORT_KEYS),
        COHORT_KEYS,
    )
    ranked = with_row_number(
        matches.drop(*COHORT_KEYS), ["cell_id"], _order_by_stars_desc()
    )
    totals = ranked.groupBy("cell_id").agg(F.count("*").alias("total_count"))
    position_in_page = ((F.col("position") - 1) % PER_PAGE + 1).cast("int")
    return (
        join_lookup(ranked, totals, ["cell_id"])
        .withColumns(
            {"page": page_number("position", PER_PAGE), "position": position_in_page}
        )
        .select("cell_id", "id", "crawler", *_RESULT_COLUMNS)
    )


def _read_searchable_repos(store: RepoStore) -> DataFrame:
    """Read the columns needed for search from either crawler's store.

    Detailed records use the year of ``created_at``, since their ``year`` is only the query year.
    """
    name_col, year_col = "name", F.col("created_year")
    if store.crawler is not COMPACT:
        name_col = "full_name"
        year_col = F.year(utc_day("created_at"))
    aliased_columns = [F.col(name_col).alias("full_name"), year_col.alias("year")]
    return store.read_existing().select("id", "language", "stars", *aliased_columns)


def _order_by_stars_desc() -> list[Column]:
    return [F.desc("stars"), F.asc("id")]
