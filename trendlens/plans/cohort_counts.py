"""Incremental maintenance of stored cohort counts as batches are merged into the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import total
from trendlens.plans.upkeep import refresh_totals, upsert_columns
from trendlens.sources.keyed_table import KeyedTable
from trendlens.trends.cohorts import (
    COHORT_KEYS,
    compute_cohort_stats,
    filter_cohort_repos,
)
from trendlens.trends.lenient import cohort_counts


def count_cohorts(repos: DataFrame) -> DataFrame:
    """Return the repository count and total stars per cohort."""
    return cohort_counts(compute_cohort_stats(repos))


def merge_and_recount(
    store: KeyedTable, counts: KeyedTable, batch: DataFrame
) -> DataFrame:
    """Merge the batch into the store and adjust the stored counts for the rows that changed.

    Returns each cohort's metrics before and after, and how many repositories entered and left.
    """
    refresh_totals(counts, store, count_cohorts)
    repos_before = store.read()
    counts_before = counts.read()
    upsert_columns(store, batch)
    refresh_totals(counts, store, count_cohorts)

    removed, added = store.last_change() or (repos_before, store.read())
    metric_columns = [
        "repos_before",
        "repos_after",
        "stars_before",
        "stars_after",
        "entered",
        "departed",
    ]
    return (
        counts_before.toDF(*COHORT_KEYS, "repos_before", "stars_before")
        .unionByName(
            counts.read().toDF(*COHORT_KEYS, "repos_after", "stars_after"), True
        )
        .unionByName(_diff_cohort_membership(removed, added), True)
        .groupBy(*COHORT_KEYS)
        .agg(*[total(name).alias(name) for name in metric_columns])
    )


def _diff_cohort_membership(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Flag each (repository, cohort) as ``entered`` or ``departed``; both are 0 if unchanged."""

    def get_signed_memberships(repos: DataFrame, sign: int) -> DataFrame:
        return filter_cohort_repos(repos).select(
            "id", *COHORT_KEYS, F.lit(sign).alias("sign")
        )

    net_change = F.sum("sign")
    return (
        get_signed_memberships(added, 1)
        .union(get_signed_memberships(removed, -1))
        .groupBy("id", *COHORT_KEYS)
        .agg(
            (net_change > 0).cast("int").alias("entered"),
            (net_change < 0).cast("int").alias("departed"),
        )
    )
