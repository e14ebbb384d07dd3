"""The cohort table, which feeds five of the seven trend results, and its rollups.

Cohorts are partially aggregated before the shuffle, so a dominant language causes no skew.
Window functions then run only on this small table, never on repository-level rows.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendlens.functions.numbers import percent_change, total
from trendlens.functions.repos import is_non_empty, owner_of
from trendlens.operators.ranking import with_row_number

COHORT_KEYS = ["language", "year"]

# Minimum occurrences for a topic to be reported, and the number of top repositories to return.
MIN_TOPIC_COUNT = 5
TOP_REPOS_LIMIT = 20


def filter_cohort_repos(repos: DataFrame) -> DataFrame:
    """Rename ``created_year`` to ``year`` and drop rows with a null language or year."""
    return repos.withColumnRenamed("created_year", "year").filter(
        F.col("language").isNotNull() & F.col("year").isNotNull()
    )


def compute_cohort_stats(repos: DataFrame) -> DataFrame:
    """Count rows, non-null ids and non-null star values, and sum stars, per cohort.

    ``stars`` is null if every star count in the cohort is null.
    """
    return (
        filter_cohort_repos(repos)
        .groupBy(*COHORT_KEYS)
        .agg(
            F.count("*").alias("rows"),
            F.count("id").alias("with_id"),
            F.count("stars").alias("with_stars"),
            F.sum("stars").alias("stars"),
        )
    )


def year_window() -> WindowSpec:
    """Return a window partitioned by year."""
    return Window.partitionBy("year")


def language_history_window() -> WindowSpec:
    """Return a window partitioned by language and ordered by year. Missing years are skipped."""
    return Window.partitionBy("language").orderBy("year")


def count_frequent_topics(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Count rows per topic and year, keeping counts of at least ``min_count``, highest first."""
    counts = occurrences.groupBy("topic", "year").count()
    return counts.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "topic", "year"
    )


def get_top_repos_by_stars(repos: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` by stars. Exports may repeat ids, so all output columns break ties."""
    top_k = repos.orderBy(F.desc("stars"), "name", "id", *COHORT_KEYS, "forks").limit(k)
    return top_k.select("name", *COHORT_KEYS, "stars", "forks")


def sum_by_language(counts: DataFrame) -> DataFrame:
    """Sum cohort counts across all years for each non-empty language."""
    return (
        counts.filter(is_non_empty("language"))
        .groupBy("language")
        .agg(
            total("repo_count").alias("repo_count"),
            total("stars_sum").alias("stars_sum"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def language_sort_order() -> list:
    """Return sort keys with stars first, since repository counts plateau at the search cap."""
    return [F.desc("stars_sum"), F.desc("repo_count"), "first_year", "language"]


def language_totals(counts: DataFrame) -> DataFrame:
    """Rank languages by their all-time totals, computed from cohort counts."""
    ranked = with_row_number(sum_by_language(counts), [], language_sort_order())
    return ranked.withColumn("position", F.col("position").cast("int"))


def calendar_growth(counts: DataFrame, years: range) -> DataFrame:
    """Build a gap-filled series over ``years`` for each language, with year-over-year growth.

    Cohorts before the range still count as a previous year and toward ``cumulative_repos``.
    """
    calendar = F.sequence(F.lit(years.start - 1), F.lit(years.stop - 1))
    is_cohort_year = F.col("shown") == F.col("year")
    agg_exprs = [
        total(F.when(is_cohort_year, F.col(c))).alias(c)
        for c in ("repo_count", "stars_sum")
    ]
    filled = (
        counts.repartition("language")
        .withColumn("shown", F.explode(F.array_union(F.array("year"), calendar)))
        .groupBy("language", F.col("shown").alias("year"))
        .agg(*agg_exprs)
    )
    return (
        filled.withColumn(
            "cumulative_repos", F.sum("repo_count").over(language_history_window())
        )
        .withColumn("previous", F.lag("repo_count").over(language_history_window()))
        .withColumn("growth_pct", percent_change("repo_count", "previous"))
        .filter(F.col("year").between(years.start, years.stop - 1))
        .drop("previous")
    )


def cohort_subtotals(repos: DataFrame) -> DataFrame:
    """Aggregate repositories, stars and exact distinct owners over a language and year cube."""
    level = F.get(
        F.lit(["cohort", "language", "year", "all"]), F.grouping_id().cast("int")
    )
    return (
        filter_cohort_repos(repos)
        .groupBy(*COHORT_KEYS, owner_of("name").alias("owner"))
        .agg(F.count("*").alias("repos"), F.sum("stars").alias("stars"))
        .cube(*COHORT_KEYS)
        .agg(
            level.alias("level"),
            F.sum("repos").alias("repo_count"),
            total("stars").alias("stars_sum"),
            F.count_distinct("owner").alias("owner_count"),
        )
        .select("level", *COHORT_KEYS, "repo_count", "stars_sum", "owner_count")
    )
