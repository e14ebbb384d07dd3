"""The seven trend results in the default (lenient) profile, shown on the dashboard.

Null star counts are treated as 0, and each result drops only rows missing its grouping keys.
Functions that take ``stats`` expect the output of ``compute_cohort_stats``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import (
    or_zero,
    percent,
    percent_change,
    round_exact,
    round_scaled,
)
from trendlens.functions.repos import is_non_empty
from trendlens.trends.cohorts import (
    COHORT_KEYS,
    MIN_TOPIC_COUNT,
    TOP_REPOS_LIMIT,
    count_frequent_topics,
    get_top_repos_by_stars,
    year_window,
    language_history_window,
)


def cohort_counts(stats: DataFrame) -> DataFrame:
    """Return ``repo_count`` and ``stars_sum`` per cohort, unsorted."""
    return stats.select(
        *COHORT_KEYS,
        F.col("rows").alias("repo_count"),
        or_zero("stars").alias("stars_sum"),
    )


def lang_year_counts(stats: DataFrame) -> DataFrame:
    """Return repository and star totals per cohort, sorted by year and language."""
    return cohort_counts(stats).orderBy("year", "language")


def explode_topics(repos: DataFrame) -> DataFrame:
    """Return one row per non-empty topic entry, skipping repositories whose year is null or 0."""
    repos_with_year = repos.filter(F.col("created_year") != 0)
    exploded = repos_with_year.select(
        F.explode("topics").alias("topic"), F.col("created_year").alias("year")
    )
    return exploded.filter(is_non_empty("topic"))


def topic_counts(repos: DataFrame, min_count: int = MIN_TOPIC_COUNT) -> DataFrame:
    """Count topic occurrences per year, including duplicates and repositories with no language."""
    return count_frequent_topics(explode_topics(repos), min_count)


def star_averages(stats: DataFrame) -> DataFrame:
    """Compute mean stars per cohort to two decimal places, highest first."""
    return stats.select(
        *COHORT_KEYS,
        or_zero("stars").alias("total_stars"),
        F.col("rows").alias("repo_count"),
        _mean_stars("rows", 2).alias("avg_stars"),
    ).orderBy(F.desc("avg_stars"), *COHORT_KEYS)


def top_languages(stats: DataFrame) -> DataFrame:
    """Sort each year's languages by non-null id count, with mean stars as a whole number."""
    return stats.select(
        *COHORT_KEYS,
        F.col("with_id").alias("repo_count"),
        or_zero("stars").alias("total_stars"),
        _mean_stars("with_id", 0).alias("avg_stars"),
    ).orderBy("year", F.desc("repo_count"), "language")


def growth_rates(stats: DataFrame) -> DataFrame:
    """Compute percent change in repositories and stars from a language's previous observed year."""
    lag_cols = {
        "prev_year_count": F.lag("repo_count")
        .over(language_history_window())
        .cast("double"),
        "prev_year_stars": F.lag("stars_sum")
        .over(language_history_window())
        .cast("double"),
    }
    growth_cols = {
        "growth_pct": _growth_percent("repo_count", "prev_year_count"),
        "growth_stars_pct": _growth_percent("stars_sum", "prev_year_stars"),
    }
    rates = cohort_counts(stats).withColumns(lag_cols).withColumns(growth_cols)
    return rates.orderBy(F.desc("year"), F.desc("growth_pct"), "language")


def top_repos(repos: DataFrame, k: int = TOP_REPOS_LIMIT) -> DataFrame:
    """Return the ``k`` most-starred repositories, filling null year, stars and forks with 0."""
    filled = repos.select(
        "id",
        "name",
        "language",
        or_zero("created_year").alias("year"),
        or_zero("stars").alias("stars"),
        or_zero("forks").alias("forks"),
    )
    return get_top_repos_by_stars(filled, k)


def market_share(stats: DataFrame) -> DataFrame:
    """Compute each language's percentage of yearly repositories and stars to two decimal places."""
    counts = stats.select(
        *COHORT_KEYS,
        F.col("rows").alias("lang_count"),
        or_zero("stars").alias("star_sum"),
    )
    year_total_cols = {
        "year_total": F.sum("lang_count").over(year_window()),
        "year_star_total": F.sum("star_sum").over(year_window()),
    }
    share_cols = {
        "share_pct": round_scaled(percent("lang_count", "year_total"), 2),
        "share_pct_stars": round_scaled(percent("star_sum", "year_star_total"), 2),
    }
    shares = counts.withColumns(year_total_cols).withColumns(share_cols)
    return shares.orderBy("year", F.desc("share_pct"), "language")


def _mean_stars(count_col: str, decimal_places: int) -> Column:
    return round_scaled(F.try_divide(or_zero("stars"), count_col), decimal_places)


def _growth_percent(current_col: str, previous_col: str) -> Column:
    return F.when(
        F.col(previous_col) > 0,
        round_exact(percent_change(current_col, previous_col), 2),
    )
