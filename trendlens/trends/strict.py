"""The seven trend results in the strict profile.

Only repositories with a language and a creation year are included, and null star counts stay null
instead of defaulting to 0. Functions that take ``stats`` expect the output of
``compute_cohort_stats``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import percent, percent_change, round_half_up
from trendlens.trends.cohorts import (
    COHORT_KEYS,
    MIN_TOPIC_COUNT,
    TOP_REPOS_LIMIT,
    count_frequent_topics,
    filter_cohort_repos,
    get_top_repos_by_stars,
    year_window,
    language_history_window,
)


def lang_year_counts(stats: DataFrame) -> DataFrame:
    """Return each cohort's non-null repository ID count and star total, by year and language."""
    return _select_cohort_counts(stats).orderBy("year", "language")


def topic_counts(repos: DataFrame, min_count: int = MIN_TOPIC_COUNT) -> DataFrame:
    """Count occurrences per topic and year. Null and empty topics form separate groups."""
    exploded_topics = filter_cohort_repos(repos).select(
        F.explode("topics").alias("topic"), "year"
    )
    return count_frequent_topics(exploded_topics, min_count)


def star_averages(stats: DataFrame) -> DataFrame:
    """Return the unrounded mean of each cohort's non-null star counts, in descending order."""
    means = stats.select(
        *COHORT_KEYS, F.try_divide("stars", "with_stars").alias("avg_stars")
    )
    return means.orderBy(F.desc("avg_stars"), *COHORT_KEYS)


def top_languages(stats: DataFrame) -> DataFrame:
    """Rank languages by repository count within each year. Ties share a rank and leave a gap."""
    rank = F.rank().over(year_window().orderBy(F.desc("repo_count")))
    return (
        _select_cohort_counts(stats)
        .withColumn("rank", rank)
        .orderBy("year", "rank", "language")
    )


def growth_rates(stats: DataFrame) -> DataFrame:
    """Return the percent change in each language's star *share* since its previous observed year.

    Rows where the change is undefined are dropped.
    """
    growth = round_half_up(percent_change("share_pct_stars", "prev_share_pct"), 2)
    return (
        _compute_star_shares(stats)
        .withColumn(
            "prev_share_pct", F.lag("share_pct_stars").over(language_history_window())
        )
        .withColumn("growth_stars_pct", growth)
        .filter(F.col("growth_stars_pct").isNotNull())
        .orderBy(F.desc("year"), F.desc("growth_stars_pct"), "language")
    )


def top_repos(repos: DataFrame, k: int = TOP_REPOS_LIMIT) -> DataFrame:
    """Return the ``k`` most-starred repositories that belong to a cohort, preserving nulls."""
    return get_top_repos_by_stars(filter_cohort_repos(repos), k)


def market_share(stats: DataFrame) -> DataFrame:
    """Return each language's unrounded percentage of total stars per year."""
    shares = _compute_star_shares(stats).select(*COHORT_KEYS, "share_pct_stars")
    return shares.orderBy("year", F.desc("share_pct_stars"), "language")


def _select_cohort_counts(stats: DataFrame) -> DataFrame:
    return stats.select(
        *COHORT_KEYS,
        F.col("with_id").alias("repo_count"),
        F.col("stars").alias("stars_sum")
    )


def _compute_star_shares(stats: DataFrame) -> DataFrame:
    return (
        _select_cohort_counts(stats)
        .select("year", "language", "repo_count", "stars_sum")
        .withColumn("year_star_total", F.sum("stars_sum").over(year_window()))
        .withColumn("share_pct_stars", percent("stars_sum", "year_star_total"))
    )
