"""Streaming jobs that maintain live tables from detailed repository snapshots or export lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import or_zero, total
from trendlens.functions.times import utc_day
from trendlens.history.changes import filter_writes_with_stars
from trendlens.history.current import LOG_ORDER, filter_writes_with_id
from trendlens.operators.parsing import parse_records
from trendlens.operators.ranking import top_k
from trendlens.plans.cohort_counts import count_cohorts
from trendlens.plans.upkeep import refresh_totals, upsert_earliest, upsert_latest
from trendlens.schemas import (
    COMPACT_RECORD_SCHEMA,
    DATE,
    TIMESTAMP,
    INT,
    LONG,
    SNAPSHOT_SCHEMA,
    STRING,
    select_fields,
    make_schema,
)
from trendlens.sources.keyed_table import WITHDRAWN, KeyedTable
from trendlens.streaming.live import (
    REPORT,
    STATE,
    LiveTable,
    start_upsert_stream,
    open_job_table,
    start,
)
from trendlens.trends.cohorts import COHORT_KEYS, MIN_TOPIC_COUNT, TOP_REPOS_LIMIT
from trendlens.trends.lenient import explode_topics
from trendlens.trends.results import COHORT_COUNTS_SCHEMA, TOPIC_COUNTS_SCHEMA

STAR_MILESTONES = (100, 1_000, 10_000, 100_000)

TOP_REPOS_SCHEMA = make_schema(
    position=INT, id=LONG, full_name=STRING, language=STRING, year=INT, stars=LONG
)
NEW_REPOS_SCHEMA = make_schema(
    day=DATE, language=STRING, new_repos=LONG, stars_sum=LONG
)
ALERTS_SCHEMA = make_schema(id=LONG, milestone=LONG, reached_at=TIMESTAMP, stars=LONG)


def follow_cohort_totals(
    writes: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain repository and star totals per cohort, using each repository's latest snapshot."""
    state = _create_state_table(writes, folder, *COHORT_KEYS, "stars")
    totals = open_job_table(writes, folder, REPORT, COHORT_COUNTS_SCHEMA, COHORT_KEYS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_latest(state, batch_df, LOG_ORDER)
        refresh_totals(totals, state, count_cohorts)

    stream = filter_writes_with_id(writes).select(*state.schema.names)
    return LiveTable(
        start(stream, folder, process_batch, every, state, totals), totals.read
    )


def follow_top_repos(
    writes: DataFrame, folder: str, every: str | None = None, k: int = TOP_REPOS_LIMIT
) -> LiveTable:
    """Maintain the ``k`` most-starred repositories, based on their latest snapshots."""
    state = _create_state_table(writes, folder, "full_name", *COHORT_KEYS, "stars")
    top_repos = open_job_table(writes, folder, REPORT, TOP_REPOS_SCHEMA, ["position"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_latest(state, batch_df, LOG_ORDER)
        candidates = _get_top_repo_candidates(top_repos, state)
        top_repos.replace(
            top_k(candidates, [F.desc("stars"), "id"], k), state.version()
        )

    stream = (
        filter_writes_with_id(writes)
        .withColumn("stars", or_zero("stars"))
        .select(*state.schema.names)
    )
    return LiveTable(
        start(stream, folder, process_batch, every, state, top_repos), top_repos.read
    )


def follow_new_repos(
    writes: DataFrame, known: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Count repositories not in ``known`` by the day and language of their first snapshot.

    If an earlier snapshot arrives late, the repository is reassigned to the earlier day.
    """
    state = _create_state_table(writes, folder, "language", "stars")
    report = open_job_table(
        writes, folder, REPORT, NEW_REPOS_SCHEMA, ["day", "language"]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_earliest(state, batch_df, LOG_ORDER, excluding=known)
        refresh_totals(report, state, _count_new_repos)

    stream = filter_writes_with_id(writes).select(*state.schema.names)
    return LiveTable(
        start(stream, folder, process_batch, every, state, report), report.read
    )


def follow_star_milestones(
    writes: DataFrame,
    folder: str,
    every: str | None = None,
    milestones: Sequence[int] = STAR_MILESTONES,
) -> LiveTable:
    """Emit an alert when a repository first seen below a star milestone reaches it.

    The streaming state holds each repository's first snapshot and its first snapshot at or above
    each milestone. An alert is retracted if late data shows the milestone was met from the start.
    """
    snapshot = F.struct(*LOG_ORDER, "stars")
    crossings = [
        F.struct(
            F.lit(milestone).alias("milestone"),
            F.min(F.when(F.col("stars") >= milestone, snapshot)).alias("reached"),
        )
        for milestone in milestones
    ]
    alerts = (
        filter_writes_with_stars(writes)
        .groupBy("id")
        .agg(F.min(snapshot).alias("first"), F.array(*crossings).alias("crossings"))
        .select("id", "first", F.inline("crossings"))
        .filter(F.col("reached").isNotNull())
        .select(
            "id",
            "milestone",
            F.col("reached.collected_at").alias("reached_at"),
            "reached.stars",
            (F.col("first.stars") >= F.col("milestone")).alias(WITHDRAWN),
        )
    )
    return start_upsert_stream(
        alerts, folder, ALERTS_SCHEMA, ["id", "milestone"], every
    )


def follow_topic_counts(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    min_count: int = MIN_TOPIC_COUNT,
) -> LiveTable:
    """Count topics per creation year. Counts below ``min_count`` accumulate in state only."""
    records = parse_records(
        lines, select_fields(COMPACT_RECORD_SCHEMA, "created_year", "topics")
    )
    counts = explode_topics(records).groupBy("topic", "year").count()
    frequent_topics = counts.filter(F.col("count") >= min_count)
    return start_upsert_stream(
        frequent_topics, folder, TOPIC_COUNTS_SCHEMA, ["topic", "year"], every
    )


def _create_state_table(writes: DataFrame, folder: str, *value_cols: str) -> KeyedTable:
    """Open a state table with one snapshot per repository and only the columns the job needs."""
    return open_job_table(
        writes,
        folder,
        STATE,
        select_fields(SNAPSHOT_SCHEMA, "id", *LOG_ORDER, *value_cols),
        ["id"],
    )


def _get_top_repo_candidates(top_repos: KeyedTable, state: KeyedTable) -> DataFrame:
    """Return a candidate set guaranteed to contain the new top repositories.

    The previous top repositories plus the changed ones are enough, unless a top repository lost
    stars. Any other repository could then move up, so all of them are returned.
    """
    change = state.last_change() if top_repos.version() == state.version() - 1 else None
    if change is None:
        return state.read()
    changed_repos = change[1].drop(*LOG_ORDER)
    previous_top = top_repos.read().drop("position")
    changed_top = changed_repos.join(
        previous_top.select("id", F.col("stars").alias("had")), "id"
    )
    if not changed_top.filter(F.col("stars") < F.col("had")).isEmpty():
        return state.read()
    return previous_top.join(changed_repos, "id", "left_anti").unionByName(
        changed_repos
    )


def _count_new_repos(first_writes: DataFrame) -> DataFrame:
    return first_writes.groupBy(utc_day("collected_at").alias("day"), "language").agg(
        F.count("*").alias("new_repos"), total("stars").alias("stars_sum")
    )
