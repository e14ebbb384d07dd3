"""Crawl reports: ingestion metrics, retries, resume points, coverage and churn."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.crawl.responses import (
    HTTP_PAGE_OUT_OF_RANGE,
    CELL,
    HTTP_OK,
    SEARCH,
    accepted_requests,
    explode_items,
    item_count,
    deduplicate_items,
    total_count,
    count_contiguous_pages,
    with_payload,
    filter_to_grid,
)
from trendlens.functions.numbers import or_zero, percent, total
from trendlens.operators.joins import join_lookup
from trendlens.operators.keyed import earliest_by_key
from trendlens.operators.sequences import prepare_sequences
from trendlens.schemas import STRING, make_schema
from trendlens.sources.scratch import materialize

REQUEST_ORDER = ["fetched_at", "request_id"]


def accepted_pages(pages: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the requests accepted for ingestion, with their item counts."""
    return accepted_requests(pages, grid).select(
        "request_id", *SEARCH, "page", F.size("ids").alias("item_count")
    )


def ingest_progress(accepted: DataFrame) -> DataFrame:
    """Count items received and written per accepted request, with running totals by search and run.

    ``written`` counts every write, including duplicate ids.
    """
    progress = accepted.select(
        "request_id",
        *SEARCH,
        "page",
        "fetched_at",
        F.size("ids").cast("long").alias("received"),
        F.size(F.array_compact("ids")).cast("long").alias("written"),
    )
    for name, keys in {"run_total": ["run_id"], "search_total": SEARCH}.items():
        requests = prepare_sequences(progress, keys, REQUEST_ORDER)
        progress = requests.with_running_total(name, F.col("written")).result()
    return progress.select(
        "request_id",
        *SEARCH,
        "page",
        "received",
        "written",
        "search_total",
        "run_total",
    )


def ingest_totals(accepted: DataFrame) -> DataFrame:
    """Roll up each run's ingestion metrics for accepted requests at cohort, year and run level."""
    keys = ["run_id", "query_year", "query_language"]
    level = (
        F.when(F.grouping("query_year") == 1, "run")
        .when(F.grouping("query_language") == 1, "year")
        .otherwise("cohort")
    )
    metrics = {
        "responses": F.count_if(F.col("index") == 0),
        "received": F.count("*"),
        "written": F.count("id"),
        "distinct_repos": F.count_distinct("id"),
    }
    return (
        accepted.select(*keys, F.posexplode("ids").alias("index", "id"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("run_id", "level", "query_year", "query_language", *metrics)
    )


def store_growth(
    pages: DataFrame, grid: DataFrame, stored_repos: DataFrame, crawler: str
) -> DataFrame:
    """Return writes, inserts and the resulting store size for each ingested search of a crawler.

    ``stored_repos`` is the store before any of the responses were ingested. A search with few
    inserts mostly updates existing repositories, which signals diminishing returns for its cell.
    """
    requests = accepted_requests(
        pages.filter(F.col("crawler") == crawler), grid
    ).withColumn("ids", F.array_compact("ids"))
    writes = requests.select(*REQUEST_ORDER, F.explode("ids").alias("id"))
    insert_counts = (
        earliest_by_key(writes, ["id"], REQUEST_ORDER)
        .join(stored_repos, "id", "left_anti")
        .groupBy("request_id")
        .agg(F.count("*").alias("inserted"))
    )
    write_counts = requests.select(
        *SEARCH, *REQUEST_ORDER, F.size("ids").alias("written")
    )
    return (
        prepare_sequences(
            materialize(write_counts.join(insert_counts, "request_id", "left")),
            ["crawler"],
            REQUEST_ORDER,
        )
        .with_running_total("grown", F.col("inserted"))
        .result()
        .groupBy(*SEARCH)
        .agg(
            F.max("fetched_at").alias("finished_at"),
            F.sum("written").alias("written"),
            total("inserted").alias("inserted"),
            (F.max("grown") + stored_repos.agg(F.count("*")).scalar()).alias(
                "store_size"
            ),
        )
    )


def retry_outcomes(pages: DataFrame) -> DataFrame:
    """Count each run's pages resolved on the first attempt, on retry or never, with wait time.

    A success or page-out-of-range status resolves a page; anything else is retried.
    """
    is_resolved = F.coalesce(
        F.col("status").isin(HTTP_OK, HTTP_PAGE_OUT_OF_RANGE), F.lit(False)
    )
    epoch_seconds = F.unix_seconds("fetched_at")
    resolved_attempt = F.col("answering_attempt")
    return (
        pages.groupBy(*SEARCH, "page")
        .agg(
            F.min(F.when(is_resolved, F.col("attempt"))).alias("answering_attempt"),
            F.count_distinct(F.when(~is_resolved, F.col("request_id"))).alias(
                "failures"
            ),
            (F.min(F.when(is_resolved, epoch_seconds)) - F.min(epoch_seconds)).alias(
                "waited"
            ),
        )
        .groupBy("run_id", "crawler")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(resolved_attempt <= 1).alias("first_try"),
            F.count_if(resolved_attempt > 1).alias("recovered"),
            F.count_if(resolved_attempt.isNull()).alias("given_up"),
            F.sum("failures").alias("failed_requests"),
            total("waited").alias("seconds_waited"),
        )
    )


def resume_points(pages: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the completed page count and next page for each run and cell in its crawler's grid.

    A cell is ``complete`` at its page limit or once the API reports no more results, ``failed``
    if the next page was requested without success, and ``pending`` if it was never requested.
    """
    is_end_of_results = (F.col("status") == HTTP_PAGE_OUT_OF_RANGE) | (
        F.col("payload").isNotNull() & (item_count() == 0)
    )
    progress = (
        with_payload(filter_to_grid(pages, grid))
        .groupBy(*SEARCH)
        .agg(
            count_contiguous_pages(_collect_pages_where(item_count() > 0)).alias(
                "pages_done"
            ),
            _collect_pages_where(is_end_of_results).alias("final_pages"),
            F.collect_set("page").alias("tried_pages"),
        )
    )
    next_page = or_zero("pages_done") + 1
    is_complete = (next_page > F.col("max_pages")) | F.array_contains(
        "final_pages", next_page
    )
    state = (
        F.when(is_complete, "complete")
        .when(F.array_contains("tried_pages", next_page), "failed")
        .otherwise("pending")
    )
    planned_searches = (
        pages.select("run_id", "crawler").distinct().join(grid, "crawler")
    )
    return planned_searches.join(progress, SEARCH, "left").select(
        *SEARCH,
        state.alias("state"),
        or_zero("pages_done").alias("pages_done"),
        F.when(state != "complete", next_page).alias("next_page"),
    )


def search_cap_coverage(pages: DataFrame) -> DataFrame:
    """Compare the match count reported by the API with the items received for each search."""
    responses = (
        with_payload(pages)
        .filter(F.col("payload").isNotNull())
        .select("request_id", *SEARCH, total_count(), "payload.items.id")
        .dropDuplicates(["request_id"])
    )
    distinct_repos = F.count_distinct("id")
    reported_count = F.max(or_zero("total_count"))
    return (
        responses.select(
            *SEARCH, "total_count", F.posexplode_outer("id").alias("index", "id")
        )
        .groupBy(*SEARCH)
        .agg(
            reported_count.alias("total_count"),
            F.count("index").alias("received"),
            distinct_repos.alias("distinct_repos"),
            (F.count("id") - distinct_repos).alias("repeats"),
            percent(distinct_repos, reported_count).alias("coverage_pct"),
        )
    )


def search_mismatches(pages: DataFrame) -> DataFrame:
    """Count items with a different or missing language, per crawler and query language.

    Crawlers use the query language either as a fallback or unconditionally. If the API misparses
    a query (e.g. ``C++`` as ``C``), records are silently assigned to the wrong cohort.
    """
    query_keys = ["crawler", "query_language"]
    items = explode_items(pages, make_schema(language=STRING)).select(
        "request_id",
        "position",
        *query_keys,
        F.nullif("item.language", F.lit("")).alias("language"),
    )
    total_items = F.sum("item_count").over(Window.partitionBy(*query_keys))
    return (
        deduplicate_items(items)
        .groupBy(*query_keys, "language")
        .agg(F.count("*").alias("item_count"))
        .withColumn("share_pct", percent("item_count", total_items))
        .filter(~F.col("language").eqNullSafe(F.col("query_language")))
    )


def run_churn(pages: DataFrame) -> DataFrame:
    """Count repositories added, retained and dropped since each search's previous run."""
    responses = materialize(
        with_payload(pages).select(
            *SEARCH, "fetched_at", F.array_compact("payload.items.id").alias("ids")
        )
    )
    searches = (
        responses.groupBy(*SEARCH)
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max(F.array_size("ids")).alias("most_ids"),
        )
        .filter(F.col("most_ids") > 0)
    )
    run_pairs = (
        prepare_sequences(searches, CELL, ["started_at", "run_id"])
        .with_previous("run_id")
        .result()
        .filter(F.col("previous").isNotNull())
        .select(*SEARCH, F.col("previous.run_id").alias("previous_run_id"))
    )
    # Join fan-out is at most two: a search matches once as the current run, once as the previous.
    exploded_pairs = run_pairs.withColumn(
        "side", F.explode(F.array("run_id", "previous_run_id"))
    )
    pair_keys = [*SEARCH, "previous_run_id"]
    is_current_run = F.col("side") == F.col("run_id")
    in_current = F.col("now")
    in_previous = F.col("before")
    return (
        join_lookup(
            responses.withColumnRenamed("run_id", "side"),
            exploded_pairs,
            ["side", *CELL],
        )
        .withColumn("id", F.explode("ids"))
        .groupBy(*pair_keys, "id")
        .agg(
            F.bool_or(is_current_run).alias("now"),
            F.bool_or(~is_current_run).alias("before"),
        )
        .groupBy(*pair_keys)
        .agg(
            F.count_if(in_current & ~in_previous).alias("entered"),
            F.count_if(in_current & in_previous).alias("stayed"),
            F.count_if(in_previous & ~in_current).alias("dropped"),
        )
    )


def _collect_pages_where(condition: Column) -> Column:
    return F.collect_set(F.when(condition, F.col("page")))
