"""Linear forecast of each language's share of new repositories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import percent
from trendlens.sources.scratch import materialize_with_metrics
from trendlens.trends.cohorts import year_window

DECIMAL_PLACES = 9


def forecast_language_share(counts: DataFrame, years: range) -> DataFrame:
    """Regress share on year by least squares and forecast one year past the last fitted year.

    The fit uses the years in ``years`` with at least one repository. A language missing from such
    a year has a share of 0, which adds nothing to the sums, so no gap filling is needed.
    With only one fitted year the regression is undefined, and the slope and forecast are null.
    """
    in_range = counts.filter(F.col("year").between(years.start, years.stop - 1))
    share = percent("repo_count", F.sum("repo_count").over(year_window()))
    shares, metrics = materialize_with_metrics(
        in_range.select("language", "year", share.alias("share")),
        years=F.collect_set("year"),
    )
    fitted_years = metrics["years"] or [0]
    mean_year = sum(fitted_years) / len(fitted_years)
    sum_of_squares = sum((year - mean_year) ** 2 for year in fitted_years)
    next_year = max(fitted_years) + 1

    slope = F.try_divide(
        F.sum((F.col("year") - mean_year) * F.col("share")), F.lit(sum_of_squares)
    )
    projected = F.sum("share") / len(fitted_years) + slope * (next_year - mean_year)
    clamped = (
        F.when(projected < 0, 0.0).when(projected > 100, 100.0).otherwise(projected)
    )
    return shares.groupBy("language").agg(
        F.round(slope, DECIMAL_PLACES).alias("slope"),
        F.lit(next_year).alias("forecast_year"),
        F.round(clamped, DECIMAL_PLACES).alias("forecast_share_pct"),
    )
