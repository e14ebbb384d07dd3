"""Compare the store with the search grid: coverage and top repositories per grid cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.crawl.responses import CELL
from trendlens.functions.numbers import or_zero
from trendlens.operators.ranking import page_number, top_n_per_group
from trendlens.trends.cohorts import (
    COHORT_KEYS,
    compute_cohort_stats,
    filter_cohort_repos,
)

# Search API limits: page size and maximum number of results per search.
PER_PAGE = 100
SEARCH_CAP = 1000


def configured_years(grid: DataFrame) -> range:
    """Return the range from the earliest to the latest year in the grid, inclusive."""
    min_year, max_year = grid.agg(F.min("query_year"), F.max("query_year")).first()
    return range(0) if min_year is None else range(min_year, max_year + 1)


def select_cohorts(repos: DataFrame, grid: DataFrame) -> DataFrame:
    """Return repositories whose language and ``year`` exactly match a grid cell."""
    cohort_repos = filter_cohort_repos(repos)
    return cohort_repos.join(cells(grid), COHORT_KEYS, "left_semi").select(
        *cohort_repos.columns
    )


def top_repos_per_cohort(repos: DataFrame, grid: DataFrame) -> DataFrame:
    """Paginate each cell's most-starred repositories up to its page limit, as a crawl would."""
    max_capacity = grid.agg(or_zero(F.max(cell_capacity()))).first()[0]
    candidates = select_cohorts(repos, grid).select("id", *COHORT_KEYS, "name", "stars")
    page = page_number("position", PER_PAGE).alias("page")
    return (
        top_n_per_group(candidates, COHORT_KEYS, [F.desc("stars"), "id"], max_capacity)
        .join(cells(grid), COHORT_KEYS)
        .filter(F.col("position") <= cell_capacity())
        .select("cell_id", "id", *COHORT_KEYS, "position", page, "name", "stars")
    )


def grid_coverage(repos: DataFrame, grid: DataFrame) -> DataFrame:
    """Return stored repository and star totals per cell, flagging cells at their page limit."""
    cell_stats = cells(grid).join(compute_cohort_stats(repos), COHORT_KEYS, "left")
    return cell_stats.select(
        "cell_id",
        *CELL,
        or_zero("rows").alias("repo_count"),
        or_zero("stars").alias("stars_sum"),
        (or_zero("rows") >= cell_capacity()).alias("at_cap"),
    )


def cells(grid: DataFrame) -> DataFrame:
    """Add the cohort join keys, ``language`` and ``year``, to the grid."""
    return grid.withColumns(
        {"language": F.col("query_language"), "year": F.col("query_year")}
    )


def cell_capacity() -> Column:
    """Return the maximum number of repositories allowed by a cell's page limit."""
    return F.col("max_pages").cast("long") * PER_PAGE
