"""Dashboard queries. Each publishes the results it needs from a data directory, then reads them."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.dashboard import feeds
from trendlens.plans.analyze import publish_results
from trendlens.sources.scratch import scratch_folder
from trendlens.sources.tables import read_table
from trendlens.trends.results import LENIENT_PROFILE


def dashboard_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seven feeds as numbered chart points."""
    return feeds.all_feeds(spark, _publish_results(spark, data_dir, *feeds.FEEDS))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository count, language count, years covered and top language."""
    return feeds.summary(spark, _publish_results(spark, data_dir, "lang_year_counts"))


def top_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language with the most stars in the stored cohort counts."""
    return feeds.top_language(
        spark, _publish_results(spark, data_dir, "lang_year_counts")
    )


def view_lang_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cohort counts, sorted by year."""
    return _read_view(spark, data_dir, "lang_year_counts")


def view_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored topic counts, sorted by count descending."""
    return _read_view(spark, data_dir, "topic_counts")


def view_star_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored star averages, sorted by year, then average descending."""
    return _read_view(spark, data_dir, "star_averages")


def view_top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored language rankings for each year."""
    return _read_view(spark, data_dir, "top_languages")


def view_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored non-null growth rates, sorted by year, then rate descending."""
    return _read_view(spark, data_dir, "growth_rates")


def view_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored top repositories, sorted by stars descending."""
    return _read_view(spark, data_dir, "top_repos")


def view_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored market shares, sorted by year, then star share descending."""
    return _read_view(spark, data_dir, "market_share")


def _read_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feeds.read_feed(spark, _publish_results(spark, data_dir, name), name)


def _publish_results(spark: SparkSession, data_dir: str, *names: str) -> str:
    results_dir = scratch_folder(spark, "results")
    result_specs = {name: LENIENT_PROFILE[name] for name in names}
    publish_results(read_table(spark, data_dir, "repos"), results_dir, result_specs)
    return results_dir
