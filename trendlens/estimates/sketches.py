"""Distinct counts, quantiles and heavy hitters. Only sketches and counts are shuffled, not rows.

Sketches are merged per shard first, so no reducer receives a sketch from every task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.repos import is_non_empty, owner_of
from trendlens.functions.times import utc_day
from trendlens.history.current import filter_writes_with_id
from trendlens.operators.joins import join_lookup
from trendlens.operators.ranking import histogram, with_count_above
from trendlens.operators.skew import task_shard
from trendlens.trends.cohorts import COHORT_KEYS, filter_cohort_repos
from trendlens.trends.lenient import explode_topics

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and counts small sets exactly.
HLL_PRECISION = 14

PERCENTILES = (50, 90, 99)

# Tracking this many topics bounds the error at 0.05% of the year's topic occurrences. A 0.4%
# threshold therefore includes every topic with a share of at least 0.5% and none below 0.3%.
TRACKED_TOPICS = 6000
HEAVY_HITTER_SHARE = 0.004

RECENT_DAYS = 30


def cohort_owners(repos: DataFrame) -> DataFrame:
    """Return each cohort's exact size and its estimated distinct owner and topic counts."""
    is_first_row = F.coalesce("index", F.lit(0)) == 0
    # The sketch ignores empty strings, so add a suffix to make sure empty owners are counted.
    owner = F.concat(owner_of("name"), F.lit("/"))
    return (
        filter_cohort_repos(repos)
        .select(
            *COHORT_KEYS, "name", F.posexplode_outer("topics").alias("index", "topic")
        )
        .withColumn("shard", task_shard())
        .groupBy(*COHORT_KEYS, "shard")
        .agg(
            F.count_if(is_first_row).alias("repos"),
            _hll_sketch(F.when(is_first_row, owner)).alias("owners"),
            _hll_sketch(F.when(is_non_empty("topic"), F.col("topic"))).alias("topics"),
        )
        .groupBy(*COHORT_KEYS)
        .agg(
            F.sum("repos").alias("repo_count"),
            F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("owner_count"),
            F.hll_sketch_estimate(F.hll_union_agg("topics")).alias("topic_count"),
        )
    )


def star_quantiles(repos: DataFrame) -> DataFrame:
    """Compute the median, upper percentiles and maximum of non-null star counts per cohort.

    Star counts have low cardinality, so their histogram is as small as a sketch and is exact.
    """
    star_histogram = histogram(
        filter_cohort_repos(repos).filter(F.col("stars").isNotNull()),
        COHORT_KEYS,
        "stars",
    )
    cohort_sizes = star_histogram.groupBy(*COHORT_KEYS).agg(
        F.sum("frequency").alias("repo_count")
    )

    def compute_percentile(percent: int) -> Column:
        is_at_or_above = 100 * F.col("above") <= (100 - percent) * F.col("repo_count")
        return F.min(F.when(is_at_or_above, F.col("stars"))).alias(f"p{percent}")

    return (
        join_lookup(
            with_count_above(star_histogram, COHORT_KEYS, "stars"),
            cohort_sizes,
            COHORT_KEYS,
        )
        .groupBy(*COHORT_KEYS, "repo_count")
        .agg(*map(compute_percentile, PERCENTILES), F.max("stars").alias("max_stars"))
    )


def heavy_topics(repos: DataFrame) -> DataFrame:
    """Return each year's heavy-hitter topics with estimated counts and the exact yearly total."""
    sketch = F.call_function("approx_top_k_accumulate", "topic", F.lit(TRACKED_TOPICS))
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(TRACKED_TOPICS)
    )
    top_topics = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / HEAVY_HITTER_SHARE))
    )
    return (
        explode_topics(repos)
        .withColumn("shard", task_shard())
        .groupBy("year", "shard")
        .agg(sketch.alias("sketch"), F.count("*").alias("uses"))
        .groupBy("year")
        .agg(top_topics.alias("heaviest"), F.sum("uses").alias("year_total"))
        .select("year", F.inline("heaviest").alias("topic", "estimate"), "year_total")
        .filter(F.col("estimate") >= HEAVY_HITTER_SHARE * F.col("year_total"))
    )


def repos_seen(snapshots: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct repositories collected per language.

    The snapshot log is scanned once to build daily sketches, which are merged for longer windows.
    """
    language_window = Window.partitionBy("language").orderBy(F.unix_date("day"))

    def estimate_distinct_since(start_offset: int) -> Column:
        range_window = language_window.rangeBetween(start_offset, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(range_window))

    return (
        filter_writes_with_id(snapshots)
        .withColumn("shard", task_shard())
        .groupBy("language", utc_day("collected_at").alias("day"), "shard")
        .agg(_hll_sketch(F.col("id")).alias("sketch"))
        .groupBy("language", "day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "language",
            "day",
            F.hll_sketch_estimate("sketch").alias("seen_day"),
            estimate_distinct_since(1 - RECENT_DAYS).alias("seen_30_days"),
            estimate_distinct_since(Window.unboundedPreceding).alias("seen_so_far"),
        )
    )


def _hll_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(value, HLL_PRECISION)
