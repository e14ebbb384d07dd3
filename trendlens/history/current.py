"""Current state of each repository, based on its latest write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.crawl.grid import PER_PAGE, SEARCH_CAP
from trendlens.functions.numbers import percent, total
from trendlens.functions.repos import owner_of
from trendlens.functions.times import DAY, in_utc_year, micros_between
from trendlens.operators.keyed import latest_by_key, union_by_key
from trendlens.operators.ranking import paginate
from trendlens.schemas import COMPACT_RECORD_SCHEMA
from trendlens.sources.scratch import materialize_with_metrics
from trendlens.trends.cohorts import COHORT_KEYS

LOG_ORDER = ["collected_at", "write_id"]

DORMANT_AFTER_DAYS = 365

# Maps detailed column names to their compact equivalents, where they differ.
_COMPACT_RENAMES = {"full_name": "name", "year": "created_year"}

_CANONICAL_COLUMNS = [
    "id",
    "name",
    "owner",
    "language",
    "created_year",
    "topics",
    "stars",
    "forks",
]


def filter_writes_with_id(writes: DataFrame) -> DataFrame:
    """Return the writes with a non-null repository ID."""
    return writes.filter(F.col("id").isNotNull())


def latest_writes(writes: DataFrame) -> DataFrame:
    """Return each repository's full latest write. Only columns used downstream are shuffled."""
    return latest_by_key(filter_writes_with_id(writes), ["id"], LOG_ORDER)


def latest_snapshots(writes: DataFrame) -> DataFrame:
    """Return ``latest_writes`` with each repository's distinct write count as ``writes``.

    The count reads and shuffles only two numeric columns. Counting in the same pass would shuffle
    every full row, instead of one per repository and task.
    """
    write_counts = (
        filter_writes_with_id(writes)
        .groupBy("id")
        .agg(F.count_distinct("write_id").alias("writes"))
    )
    return latest_writes(writes).join(write_counts, "id")


def as_compact(detailed: DataFrame) -> DataFrame:
    """Convert detailed records to the compact analysis schema, except ``size``, which they lack."""
    renamed = _with_compact_names(detailed)
    return renamed.select(
        *[name for name in COMPACT_RECORD_SCHEMA.names if name in renamed.columns]
    )


def canonical_repos(repos: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge both crawlers' records by ID. Detailed writes take precedence over compact records."""
    compact = repos.withColumns({"owner": owner_of("name"), "source": F.lit("compact")})
    detailed = _with_compact_names(filter_writes_with_id(writes)).withColumn(
        "source", F.lit("detailed")
    )
    return union_by_key([compact, detailed], ["id"], LOG_ORDER).select(
        *_CANONICAL_COLUMNS, "source"
    )


def search_repos(
    writes: DataFrame,
    language: str,
    year: int,
    pages: Sequence[int],
    per_page: int = PER_PAGE,
) -> DataFrame:
    """Emulate the search API: filter by language and creation year, sort by stars descending.

    ``total_count`` counts all matches, including those beyond the pagination limit.
    """
    is_match = (F.col("language") == language) & in_utc_year(F.col("created_at"), year)
    # A non-matching write still supersedes earlier ones, but its payload is not needed for that.
    payload = F.when(is_match, F.struct("full_name", "stars", "created_at")).alias(
        "shown"
    )
    latest = latest_writes(writes.select("id", *LOG_ORDER, payload))
    matches, metrics = materialize_with_metrics(
        latest.filter(F.col("shown").isNotNull()).select("id", "shown.*"),
        count=F.count("*"),
    )
    total_count = F.lit(metrics["count"]).cast("long").alias("total_count")
    return paginate(
        matches, [F.desc("stars"), "id"], pages, per_page, SEARCH_CAP
    ).select("id", "page", "position", "full_name", "stars", "created_at", total_count)


def dormancy_by_cohort(writes: DataFrame, days: int = DORMANT_AFTER_DAYS) -> DataFrame:
    """Compute the share of each cohort not updated for more than ``days`` when last collected."""
    is_dormant = micros_between("updated_at", "collected_at") > days * DAY
    return (
        latest_writes(writes)
        .groupBy(*COHORT_KEYS)
        .agg(
            F.count("*").alias("repo_count"),
            F.count("updated_at").alias("known"),
            F.count_if(is_dormant).alias("dormant"),
            total(F.when(is_dormant, F.col("stars"))).alias("dormant_stars"),
        )
        .withColumn("dormant_pct", percent("dormant", "known"))
    )


def _with_compact_names(detailed: DataFrame) -> DataFrame:
    return detailed.drop("name").withColumnsRenamed(_COMPACT_RENAMES)
