"""Plan date ranges for the next crawl so that each search fits within its page limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.crawl.grid import cell_capacity, cells
from trendlens.functions.numbers import or_zero
from trendlens.functions.times import utc_day
from trendlens.history.current import latest_writes
from trendlens.trends.cohorts import COHORT_KEYS


def plan_search_ranges(writes: DataFrame, grid: DataFrame) -> DataFrame:
    """Greedily split each cell's year into consecutive UTC date ranges that fit its capacity.

    Counts use each repository's latest write. A single day over capacity cannot be split and is
    flagged ``over_cap``. Only daily counts are collected, so a cell has at most 366 map entries.
    """
    created_date = utc_day("created_at")
    daily_counts = (
        latest_writes(writes)
        .groupBy(
            "language", F.year(created_date).alias("year"), created_date.alias("day")
        )
        .count()
        .filter(F.col("day").isNotNull())
        .groupBy(*COHORT_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias(
                "created"
            )
        )
    )
    year_start, year_end = (
        F.make_date("year", *map(F.lit, day)) for day in [(1, 1), (12, 31)]
    )
    remaining_days = F.sequence(F.date_add(year_start, 1), year_end)
    ranges = F.aggregate(
        remaining_days, F.array(_single_day_range(year_start)), _add_day_to_ranges
    )
    output_cols = [
        "cell_id",
        "first_day",
        "last_day",
        "crawler",
        "query_language",
        "repo_count",
    ]
    return (
        cells(grid)
        .join(daily_counts, COHORT_KEYS, "left")
        .select("*", F.inline(ranges))
        .select(*output_cols, (F.col("repo_count") > cell_capacity()).alias("over_cap"))
    )


def _single_day_range(day: Column) -> Column:
    count = or_zero(F.try_element_at("created", day)).alias("repo_count")
    return F.struct(day.alias("first_day"), day.alias("last_day"), count)


def _add_day_to_ranges(ranges: Column, day: Column) -> Column:
    """Extend the last range with ``day`` if it stays within capacity, or start a new range."""
    last_range = F.element_at(ranges, -1)
    day_range = _single_day_range(day)
    merged_count = last_range["repo_count"] + day_range["repo_count"]
    merged_range = last_range.withField("last_day", day).withField(
        "repo_count", merged_count
    )
    updated_ranges = F.array_append(
        F.slice(ranges, 1, F.size(ranges) - 1), merged_range
    )
    return F.when(merged_count <= cell_capacity(), updated_ranges).otherwise(
        F.array_append(ranges, day_range)
    )
