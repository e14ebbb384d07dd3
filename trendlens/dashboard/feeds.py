"""The seven chart feeds and the summary metrics, read from a results directory.

A missing result yields an empty feed, so a dashboard can start before the first analysis finishes.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.numbers import or_zero, total
from trendlens.functions.text import NOT_AVAILABLE, format_count, format_span
from trendlens.operators.ranking import with_row_number
from trendlens.schemas import select_fields
from trendlens.sources import files, ndjson
from trendlens.trends.cohorts import language_sort_order, sum_by_language
from trendlens.trends.results import LENIENT_PROFILE


@dataclass(frozen=True)
class Feed:
    """Chart configuration for one result.

    Rows are sorted by year if ``by_year`` is set, then by value descending if ``by_value`` is set.
    The ``fallback`` column fills null values and breaks ties; label and year break remaining ties.
    """

    label: str
    value: str
    by_year: bool = True
    by_value: bool = True
    fallback: str | None = None
    needs_value: bool = False

    def shown_value(self) -> Column:
        """Return the value to plot, coalesced with ``fallback`` if one is set."""
        return (
            F.coalesce(self.value, self.fallback)
            if self.fallback
            else F.col(self.value)
        )

    def sort_keys(self) -> dict[str, Column]:
        """Return ascending sort keys, cast to the same type for all feeds. Nulls sort as 0."""
        keys = {
            "year_key": or_zero("year") if self.by_year else F.lit(0),
            "value_key": -or_zero(self.shown_value()) if self.by_value else F.lit(0),
            "fallback_key": -or_zero(self.fallback) if self.fallback else F.lit(0),
        }
        return {name: key.cast("double") for name, key in keys.items()}


FEEDS = {
    "lang_year_counts": Feed("language", "repo_count", by_value=False),
    "topic_counts": Feed("topic", "count", by_year=False),
    "star_averages": Feed("language", "avg_stars"),
    "top_languages": Feed("language", "repo_count"),
    "growth_rates": Feed("language", "growth_pct", needs_value=True),
    "top_repos": Feed("name", "stars", by_year=False),
    "market_share": Feed("language", "share_pct_stars", fallback="share_pct"),
}


def read_feed(spark: SparkSession, results_dir: str, name: str) -> DataFrame:
    """Read all columns of one stored result, sorted in display order."""
    feed = FEEDS[name]
    return _read_feed_rows(spark, results_dir, name).orderBy(
        *feed.sort_keys().values(), feed.label, "year"
    )


def all_feeds(spark: SparkSession, results_dir: str) -> DataFrame:
    """Union all feeds into rows of ``position``, ``label``, ``year`` and ``value``, sorting once."""

    def read_chart_points(name: str) -> DataFrame:
        feed = FEEDS[name]
        chart_cols = filter(None, [feed.label, "year", feed.value, feed.fallback])
        return _read_feed_rows(spark, results_dir, name, *chart_cols).select(
            F.lit(name).alias("feed"),
            *[key.alias(key_name) for key_name, key in feed.sort_keys().items()],
            F.col(feed.label).alias("label"),
            "year",
            feed.shown_value().cast("double").alias("value"),
        )

    all_points = reduce(DataFrame.union, map(read_chart_points, FEEDS))
    sort_cols = [name for name in all_points.columns if name not in ("feed", "value")]
    numbered = with_row_number(all_points, ["feed"], sort_cols)
    return numbered.select("feed", "position", "label", "year", "value")


def top_language(spark: SparkSession, results_dir: str) -> DataFrame:
    """Return one row with the most-starred language over all years, or ``N/A`` if there is none."""
    language_totals = sum_by_language(
        _read_feed_rows(spark, results_dir, "lang_year_counts")
    )
    top_ranked = language_totals.orderBy(*language_sort_order()).limit(1)
    return top_ranked.agg(
        F.coalesce(F.max("language"), F.lit(NOT_AVAILABLE)).alias("top_language")
    )


def summary(spark: SparkSession, results_dir: str) -> DataFrame:
    """Return the summary metrics as one row, with ``N/A`` placeholders if there are no results."""
    metrics = _read_feed_rows(spark, results_dir, "lang_year_counts").agg(
        format_count(total("repo_count")).alias("total_repos"),
        F.count_distinct("language").alias("languages"),
        format_span(F.min("year"), F.max("year")).alias("years_covered"),
    )
    return metrics.withColumn("top_language", top_language(spark, results_dir).scalar())


def _read_feed_rows(
    spark: SparkSession, results_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the rows that a feed displays, selecting the given columns or all by default."""
    schema = (
        select_fields(LENIENT_PROFILE[name].schema, *columns)
        if columns
        else LENIENT_PROFILE[name].schema
    )
    df = ndjson.read_result(spark, files.join_path(results_dir, name), schema)
    feed = FEEDS[name]
    return df.filter(feed.shown_value().isNotNull()) if feed.needs_value else df
