"""Streaming jobs that maintain live tables from search responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.crawl.responses import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    item_count,
    with_payload,
)
from trendlens.functions.times import SECOND, micros_between, period_number, utc_hour
from trendlens.operators.joins import broadcast_if_small
from trendlens.plans.ingest import RepoStore
from trendlens.schemas import TIMESTAMP, LONG, make_schema
from trendlens.sources.keyed_table import WITHDRAWN
from trendlens.sources.scratch import cached
from trendlens.streaming.live import (
    REPORT,
    LiveTable,
    start_upsert_stream,
    open_job_table,
    start,
)

SESSION_GAP_SECONDS = 60

SESSION_SCHEMA = make_schema(
    run_id=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    requests=LONG,
    rate_limited=LONG,
)


def follow_landed_pages(
    pages: DataFrame, store: RepoStore, folder: str, every: str | None = None
) -> LiveTable:
    """Upsert records from each successful response for the store's crawler as it arrives.

    Unlike a batch load, this applies no pagination stop rule, since a missing page may arrive late.
    """
    records = store.crawler.normalize(
        pages.filter(F.col("crawler") == store.crawler.name)
    )
    query = start(
        records, folder, lambda batch_df, _: store.upsert(batch_df), every, store.table
    )
    return LiveTable(query, store.read)


def follow_request_health(
    pages: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Count deduplicated requests and their retries, failures and items per crawler and hour."""
    status = F.col("status")
    outcome_flags = {
        "retries": F.col("attempt") > 1,
        "rate_limited": status == HTTP_RATE_LIMITED,
        "timeouts": status.isNull(),
        "broken": (status == HTTP_OK) & F.col("payload").isNull(),
    }
    hourly_metrics = (
        with_payload(pages)
        .select(
            "request_id",
            "crawler",
            utc_hour("fetched_at").alias("hour"),
            item_count().alias("item_count"),
            *[flag.alias(name) for name, flag in outcome_flags.items()],
        )
        .dropDuplicates(["request_id"])
        .groupBy("crawler", "hour")
        .agg(
            F.count("*").alias("requests"),
            *[F.count_if(name).alias(name) for name in outcome_flags],
            F.sum("item_count").alias("item_count"),
        )
    )
    return start_upsert_stream(
        hourly_metrics, folder, hourly_metrics.schema, ["crawler", "hour"], every
    )


def follow_crawl_sessions(
    pages: DataFrame,
    folder: str,
    every: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> LiveTable:
    """Sessionize each run's requests, splitting on gaps longer than ``gap_seconds``.

    A batch updates only the sessions of the runs it contains. Spark's session windows would either
    drop late requests or re-emit every session after each batch.
    """
    sessions = open_job_table(
        pages, folder, REPORT, SESSION_SCHEMA, ["run_id", "started_at"]
    )
    gap_micros = gap_seconds * SECOND

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_preaggregate_requests(batch_df, gap_micros)) as partial_sessions:
            run_ids = broadcast_if_small(partial_sessions.select("run_id").distinct())
            # Skip replayed batches to avoid double counting: batch n is stored as version n + 1.
            if sessions.version() <= batch_id:
                existing = sessions.read().join(run_ids, "run_id", "left_semi")
                sessions.upsert(
                    _merge_sessions(existing, partial_sessions, gap_micros),
                    batch_id + 1,
                )

    requests = pages.select("request_id", "run_id", "fetched_at", "status")
    query = start(
        requests.dropDuplicates(["request_id"]), folder, process_batch, every, sessions
    )
    return LiveTable(query, sessions.read)


def _preaggregate_requests(requests: DataFrame, gap_micros: int) -> DataFrame:
    """Aggregate requests into gap-length tumbling windows, which cannot span two sessions.

    This limits each run to one row per window, regardless of its request volume.
    """
    return (
        requests.groupBy("run_id", period_number("fetched_at", gap_micros))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("requests"),
            F.count_if(F.col("status") == HTTP_RATE_LIMITED).alias("rate_limited"),
        )
        .select(*SESSION_SCHEMA.names)
    )


def _merge_sessions(
    existing: DataFrame, partial_sessions: DataFrame, gap_micros: int
) -> DataFrame:
    """Return new and extended sessions, plus tombstones for the sessions they supersede."""
    new_intervals = partial_sessions.withColumn("is_new", F.lit(True))
    intervals = existing.withColumn("is_new", F.lit(False)).union(new_intervals)
    run_window = Window.partitionBy("run_id").orderBy("started_at", "is_new")
    previous_end = F.max("ended_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.coalesce(
        micros_between(previous_end, "started_at") <= gap_micros, F.lit(False)
    )
    sessionized = intervals.withColumn(
        "opening", F.when(~within_gap, F.col("started_at"))
    ).withColumn("opening", F.max("opening").over(run_window))
    merged = (
        sessionized.groupBy("run_id", F.col("opening").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("rate_limited").alias("rate_limited"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .withColumn(WITHDRAWN, F.lit(False))
    )
    superseded = sessionized.filter(
        ~F.col("is_new") & (F.col("started_at") != F.col("opening"))
    )
    return merged.unionByName(
        superseded.drop("opening").withColumn(WITHDRAWN, F.lit(True))
    )
