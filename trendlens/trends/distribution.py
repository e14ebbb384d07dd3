"""Star distribution within cohorts: concentration, ranks and top-N sampling bias.

All metrics are exact. They are computed from each cohort's histogram of star counts, which is far
smaller than the cohort, so no cohort's repositories are ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.numbers import or_zero, percent
from trendlens.operators.joins import join_lookup
from trendlens.operators.ranking import histogram, with_count_above
from trendlens.trends.cohorts import COHORT_KEYS, filter_cohort_repos

# Number of repositories in one, five and ten pages of search results.
SAMPLING_CAPS = (100, 500, 1000)


def sampling_cap_bias(
    repos: DataFrame, caps: Sequence[int] = SAMPLING_CAPS
) -> DataFrame:
    """Compare each language's yearly share before and after truncating cohorts at each cap."""
    cumulative_counts = with_count_above(
        _build_star_histogram(repos), COHORT_KEYS, "stars"
    )
    sampled_count = _count_in_top_n(F.col("cap"))
    cohort_totals = (
        cumulative_counts.withColumn("cap", F.explode(F.lit(list(caps))))
        .groupBy(*COHORT_KEYS, "cap")
        .agg(
            F.sum("frequency").alias("repo_count"),
            _weighted_star_sum(F.col("frequency")).alias("stars_sum"),
            F.sum(sampled_count).alias("kept_count"),
            _weighted_star_sum(sampled_count).alias("kept_stars"),
        )
    )
    year_cap_window = Window.partitionBy("year", "cap")
    return cohort_totals.withColumns(
        {
            "share_pct": percent(
                "repo_count", F.sum("repo_count").over(year_cap_window)
            ),
            "kept_share_pct": percent(
                "kept_count", F.sum("kept_count").over(year_cap_window)
            ),
        }
    )


def star_concentration(repos: DataFrame) -> DataFrame:
    """Compute median stars, the star share of the top 1% and the Gini coefficient per cohort."""
    cohort_size = F.col("repo_count")
    count_above = F.col("above")
    frequency = F.col("frequency")

    def get_stars_at(position: Column) -> Column:
        return F.max(
            F.when(
                position.between(count_above + 1, count_above + frequency),
                F.col("stars"),
            )
        )

    median = (
        get_stars_at(F.floor((cohort_size + 1) / 2)) / 2
        + get_stars_at(F.floor(cohort_size / 2) + 1) / 2
    )
    # Sum of pairwise differences: add each value once per smaller row, subtract it per larger row.
    # Cast to decimal because the products overflow 64 bits in large cohorts.
    count_below = cohort_size - count_above - frequency
    pairwise_diff_sum = F.sum(
        (F.col("stars") * frequency).cast("decimal(19)") * (count_below - count_above)
    )
    stars_sum = _weighted_star_sum(frequency)
    return (
        _add_cumulative_counts(_build_star_histogram(repos))
        .groupBy(*COHORT_KEYS, "repo_count")
        .agg(
            stars_sum.alias("stars_sum"),
            median.alias("median_stars"),
            percent(
                _weighted_star_sum(_count_in_top_n(F.ceil(cohort_size / 100))),
                stars_sum,
            ).alias("top_share_pct"),
            F.try_divide(
                pairwise_diff_sum.cast("double"), cohort_size.cast("double") * stars_sum
            ).alias("gini"),
        )
    )


def repo_cohort_ranks(repos: DataFrame) -> DataFrame:
    """Compute each repository's overall rank, cohort rank and cohort percentile by stars."""
    star_histogram = _build_star_histogram(repos)
    overall_histogram = star_histogram.groupBy("stars").agg(
        F.sum("frequency").alias("frequency")
    )
    overall_ranks = with_count_above(overall_histogram, [], "stars").select(
        "stars", (F.col("above") + 1).alias("overall_rank")
    )
    cohort_ranks = _add_cumulative_counts(star_histogram).select(
        *COHORT_KEYS,
        "stars",
        (F.col("above") + 1).alias("cohort_rank"),
        percent(F.col("repo_count") - F.col("above"), "repo_count").alias(
            "cohort_percentile"
        ),
    )
    ranked = join_lookup(
        _select_cohort_stars(repos),
        cohort_ranks.join(overall_ranks, "stars"),
        [*COHORT_KEYS, "stars"],
    )
    return ranked.select(
        "id", *COHORT_KEYS, "stars", "overall_rank", "cohort_rank", "cohort_percentile"
    )


def _select_cohort_stars(repos: DataFrame) -> DataFrame:
    return filter_cohort_repos(repos).select(
        "id", *COHORT_KEYS, or_zero("stars").alias("stars")
    )


def _build_star_histogram(repos: DataFrame) -> DataFrame:
    return histogram(_select_cohort_stars(repos), COHORT_KEYS, "stars")


def _add_cumulative_counts(star_histogram: DataFrame) -> DataFrame:
    """Add ``above`` (repositories with more stars) and the cohort's ``repo_count`` to each row."""
    cohort_sizes = star_histogram.groupBy(*COHORT_KEYS).agg(
        F.sum("frequency").alias("repo_count")
    )
    return with_count_above(star_histogram, COHORT_KEYS, "stars").join(
        cohort_sizes, COHORT_KEYS
    )


def _count_in_top_n(n: Column) -> Column:
    """Count the repositories in a histogram row that are in the cohort's top ``n`` by stars."""
    return F.greatest(F.lit(0), F.least("frequency", n - F.col("above")))


def _weighted_star_sum(repo_count: Column) -> Column:
    return F.sum(repo_count * F.col("stars"))
