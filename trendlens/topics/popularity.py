"""Topic rankings by year and by language."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.numbers import or_zero, total
from trendlens.functions.repos import is_non_empty
from trendlens.operators.joins import join_lookup
from trendlens.operators.ranking import top_n_per_group
from trendlens.trends.cohorts import MIN_TOPIC_COUNT

TOP_TOPICS_LIMIT = 20


def rising_topics(
    repos: DataFrame, k: int = TOP_TOPICS_LIMIT, min_count: int = MIN_TOPIC_COUNT
) -> DataFrame:
    """Return each year's top ``k`` topics by year-over-year gain in share of new repositories."""
    repos_with_year = repos.select(
        F.col("created_year").alias("year"), "topics"
    ).dropna(subset="year")
    year_totals = repos_with_year.groupBy("year").agg(
        F.count("*").cast("decimal(18)").alias("size")
    )
    year_pairs = year_totals.join(
        year_totals.select(
            F.try_add("year", F.lit(1)).alias("year"), F.col("size").alias("prev_size")
        ),
        "year",
    )
    topic_window = Window.partitionBy("topic").orderBy(F.col("year").cast("long"))
    prev_year_window = topic_window.rangeBetween(-1, -1)
    counts = (
        _explode_topics(repos_with_year)
        .groupBy("topic", "year")
        .agg(F.count("*").alias("repo_count"))
        .withColumn("prev_count", or_zero(F.sum("repo_count").over(prev_year_window)))
        .filter(F.col("repo_count") >= min_count)
    )
    # Scaling the gain by both years' totals gives an integer, so ties compare exactly.
    scaled_gain = F.col("repo_count") * F.col("prev_size") - F.col(
        "prev_count"
    ) * F.col("size")
    rising = (
        join_lookup(counts, year_pairs, ["year"])
        .withColumn("lead", scaled_gain)
        .filter(scaled_gain > 0)
    )
    gain = (
        100
        * F.col("lead").cast("double")
        / (F.col("size") * F.col("prev_size")).cast("double")
    )
    return top_n_per_group(rising, ["year"], [F.desc("lead"), "topic"], k).select(
        "year",
        "position",
        "topic",
        "repo_count",
        "prev_count",
        gain.alias("gain_points"),
    )


def language_top_topics(
    repos: DataFrame, k: int = TOP_TOPICS_LIMIT, min_count: int = MIN_TOPIC_COUNT
) -> DataFrame:
    """Return each language's ``k`` most used topics. ``lift`` above 1 means overrepresented."""
    repos_with_language = repos.filter(is_non_empty("language"))
    counts = (
        _explode_topics(repos_with_language)
        .groupBy("topic", "language")
        .agg(F.count("*").alias("repo_count"), total("stars").alias("stars_sum"))
        .withColumn("topic_size", F.sum("repo_count").over(Window.partitionBy("topic")))
        .filter(F.col("repo_count") >= min_count)
    )
    language_sizes = repos_with_language.groupBy("language").agg(
        F.count("*").alias("language_size")
    )
    overall_share = (
        F.col("topic_size") / language_sizes.agg(F.sum("language_size")).scalar()
    )
    lift = F.col("repo_count") / F.col("language_size") / overall_share
    return (
        top_n_per_group(counts, ["language"], [F.desc("repo_count"), "topic"], k)
        .join(language_sizes, "language")
        .select(
            "language",
            "position",
            "topic",
            "repo_count",
            "stars_sum",
            lift.alias("lift"),
        )
    )


def _explode_topics(repos: DataFrame) -> DataFrame:
    """Return one row per repository and distinct non-empty ``topic``."""
    return repos.withColumn("topic", F.explode(F.array_distinct("topics"))).filter(
        is_non_empty("topic")
    )
