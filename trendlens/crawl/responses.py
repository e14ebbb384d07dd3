"""Parse raw search responses and select the ones that a crawler loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from trendlens.functions.json_values import field_or_default
from trendlens.functions.numbers import or_zero
from trendlens.operators.joins import join_lookup
from trendlens.operators.keyed import latest_by_key
from trendlens.operators.parsing import VARIANT, with_parsed_json
from trendlens.schemas import LONG, STRING, make_schema
from trendlens.sources.scratch import materialize

CELL = ["crawler", "query_language", "query_year"]
SEARCH = ["run_id", *CELL]

# HTTP status codes returned by the search API.
HTTP_OK = 200
HTTP_RATE_LIMITED = 403
HTTP_PAGE_OUT_OF_RANGE = 422

_ID_ONLY_SCHEMA = make_schema(id=LONG)


def with_payload(
    pages: DataFrame, item_schema: StructType = _ID_ONLY_SCHEMA
) -> DataFrame:
    """Replace ``body`` with a parsed ``payload`` struct of ``total_count`` and ``items``.

    The payload is null unless the request succeeded and its body is a single JSON object.
    """
    body = F.when(F.col("status") == HTTP_OK, F.col("body"))
    payload_schema = make_schema(total_count=VARIANT, items=ArrayType(item_schema))
    return with_parsed_json(pages, "payload", body, payload_schema).drop("body")


def item_count() -> Column:
    """Return the number of items in ``payload``, or 0 if it has none or is null."""
    return or_zero(F.array_size("payload.items"))


def total_count() -> Column:
    """Return the match count reported in ``payload``, or 0 if the key is missing."""
    return field_or_default(F.col("payload.total_count"), LONG, F.lit(0)).alias(
        "total_count"
    )


def filter_successful_responses(pages: DataFrame) -> DataFrame:
    """Keep only responses with HTTP status 200."""
    return pages.filter(F.col("status") == HTTP_OK)


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate items from responses that were ingested more than once.

    This runs after parsing so that only the selected fields are shuffled, not the response bodies.
    Duplicates are identical, so it does not matter which one is kept.
    """
    key_cols = ["request_id", "position"]
    return latest_by_key(items, key=key_cols, order=key_cols)


def explode_items(pages: DataFrame, item_schema: StructType) -> DataFrame:
    """Explode responses into one row per ``item``, with its ``position`` and request columns."""
    request_cols = [name for name in pages.columns if name != "body"]
    return (
        with_payload(filter_successful_responses(pages), item_schema)
        .withColumn("total_count", total_count())
        .select(
            *request_cols,
            "total_count",
            F.posexplode("payload.items").alias("position", "item")
        )
        .withColumn("position", F.col("position") + 1)
    )


def search_items(pages: DataFrame) -> DataFrame:
    """Return each repository in the search results, unnormalized, with its request columns."""
    item_schema = make_schema(
        id=LONG, full_name=STRING, language=STRING, stargazers_count=LONG
    )
    output_cols = ["request_id", "position", *SEARCH, "page", "total_count", "item.*"]
    return deduplicate_items(explode_items(pages, item_schema).select(*output_cols))


def filter_to_grid(pages: DataFrame, grid: DataFrame) -> DataFrame:
    """Keep responses to configured searches, up to each grid cell's page limit."""
    configured_pages = pages.join(grid.select(*CELL, "max_pages"), CELL)
    return configured_pages.filter(F.col("page").between(1, F.col("max_pages"))).drop(
        "max_pages"
    )


def count_contiguous_pages(page_numbers: Column) -> Column:
    """Count the consecutive pages, starting at 1, in an array of distinct page numbers."""
    return F.size(
        F.filter(F.sort_array(page_numbers), lambda page, index: page == index + 1)
    )


def filter_before_first_gap(valid_rows: DataFrame) -> DataFrame:
    """Keep each search's rows that come before its first page without a valid response.

    A response is valid if it succeeded and contains items. A failed attempt is not a gap if another
    attempt at that page was valid. The input must come from valid responses within the grid, and
    is read twice.
    """
    # collect_set is bounded by max_pages per search, regardless of the number of responses.
    last_pages = valid_rows.groupBy(*SEARCH).agg(
        count_contiguous_pages(F.collect_set("page")).alias("last_page")
    )
    joined = join_lookup(valid_rows, last_pages, SEARCH)
    return joined.filter(F.col("page") <= F.col("last_page")).select(
        *valid_rows.columns
    )


def accepted_requests(pages: DataFrame, grid: DataFrame) -> DataFrame:
    """Return one row per request that a crawler loads, with its item ``ids``, including nulls."""
    valid_responses = (
        with_payload(filter_to_grid(filter_successful_responses(pages), grid))
        .filter(item_count() > 0)
        .select(
            "request_id",
            *SEARCH,
            "page",
            "fetched_at",
            F.col("payload.items.id").alias("ids")
        )
    )
    return filter_before_first_gap(
        materialize(valid_responses.dropDuplicates(["request_id"]))
    )


def group_records_by_request(records: DataFrame) -> DataFrame:
    """Group records into one row per request, matching the schema of ``accepted_requests``."""
    ids = F.sort_array(F.collect_set(F.struct("position", "id")))["id"].alias("ids")
    return records.groupBy("request_id", *SEARCH, "page", "fetched_at").agg(ids)
