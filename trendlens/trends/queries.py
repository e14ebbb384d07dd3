"""Trend queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.crawl.grid import configured_years
from trendlens.sources.tables import read_table
from trendlens.trends import cohorts, distribution, forecast, lenient, spellings, strict


def lang_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository and star totals per language and creation year."""
    return lenient.lang_year_counts(_load_cohort_stats(spark, data_dir))


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for topics used at least five times in a creation year."""
    return lenient.topic_counts(read_table(spark, data_dir, "repos"))


def star_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean stars per cohort, treating null star counts as 0."""
    return lenient.star_averages(_load_cohort_stats(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's languages by descending repository count."""
    return lenient.top_languages(_load_cohort_stats(spark, data_dir))


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repository and star growth from each language's previous observed year."""
    return lenient.growth_rates(_load_cohort_stats(spark, data_dir))


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-starred repositories."""
    return lenient.top_repos(read_table(spark, data_dir, "repos"))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's percentage of a year's repositories and stars."""
    return lenient.market_share(_load_cohort_stats(spark, data_dir))


def lang_year_counts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository and star totals per cohort, preserving null star totals."""
    return strict.lang_year_counts(_load_cohort_stats(spark, data_dir))


def topic_counts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic occurrences per year in repositories with a language, including blank topics."""
    return strict.topic_counts(read_table(spark, data_dir, "repos"))


def star_averages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean of non-null star counts per cohort."""
    return strict.star_averages(_load_cohort_stats(spark, data_dir))


def top_languages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages within each year, giving ties the same rank."""
    return strict.top_languages(_load_cohort_stats(spark, data_dir))


def growth_rates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth in each language's star share from its previous observed year."""
    return strict.growth_rates(_load_cohort_stats(spark, data_dir))


def top_repos_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-starred repositories with a non-null language and year."""
    return strict.top_repos(read_table(spark, data_dir, "repos"))


def market_share_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's unrounded percentage of a year's stars."""
    return strict.market_share(_load_cohort_stats(spark, data_dir))


def language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages across all years by total stars, then repository count."""
    return cohorts.language_totals(_load_cohort_counts(spark, data_dir))


def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled yearly series with year-over-year growth and a running total."""
    return cohorts.calendar_growth(
        _load_cohort_counts(spark, data_dir), _load_configured_years(spark, data_dir)
    )


def cohort_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repositories, stars and owners at every level from cohort to grand total."""
    return cohorts.cohort_subtotals(read_table(spark, data_dir, "repos"))


def sampling_cap_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in language shares from sampling only each cohort's top repositories."""
    return distribution.sampling_cap_bias(read_table(spark, data_dir, "repos"))


def star_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each cohort's stars are in its top repositories."""
    return distribution.star_concentration(read_table(spark, data_dir, "repos"))


def repo_cohort_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each repository by stars, overall and within its cohort."""
    return distribution.repo_cohort_ranks(read_table(spark, data_dir, "repos"))


def forecast_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each language's share of new repositories one year ahead."""
    return forecast.forecast_language_share(
        _load_cohort_counts(spark, data_dir), _load_configured_years(spark, data_dir)
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find languages and topics whose counts are split by case or whitespace differences."""
    return spellings.spelling_variants(read_table(spark, data_dir, "repos"))


def _load_cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.compute_cohort_stats(read_table(spark, data_dir, "repos"))


def _load_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenient.cohort_counts(_load_cohort_stats(spark, data_dir))


def _load_configured_years(spark: SparkSession, data_dir: str) -> range:
    return configured_years(read_table(spark, data_dir, "search_grid"))
