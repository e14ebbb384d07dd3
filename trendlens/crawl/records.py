"""Normalize search result items into compact or detailed records.

Defaults apply only to missing keys; explicit nulls are preserved. Each record includes the
``WRITE_ORDER`` columns, which determine the latest record for an id, and any additional request
columns listed in ``keep``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.crawl.responses import explode_items
from trendlens.functions.json_values import field_or_default
from trendlens.functions.repos import first_non_empty
from trendlens.functions.times import parse_instant, year_prefix
from trendlens.operators.parsing import VARIANT
from trendlens.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    STRING_ARRAY,
    extend,
    make_schema,
)

WRITE_ORDER_TYPES = {"fetched_at": TIMESTAMP, "request_id": LONG, "position": INT}
WRITE_ORDER = list(WRITE_ORDER_TYPES)

# Fields with defaults are parsed as VARIANT to distinguish a missing key from an explicit null.
_ITEM = make_schema(
    id=LONG,
    full_name=STRING,
    created_at=STRING,
    topics=VARIANT,
    stargazers_count=VARIANT,
    forks_count=VARIANT,
    watchers_count=VARIANT,
    open_issues_count=VARIANT,
)
_COMPACT_ITEM = extend(_ITEM, language=STRING, description=VARIANT, size=VARIANT)
_DETAILED_ITEM = extend(
    _ITEM,
    name=STRING,
    owner=make_schema(login=STRING),
    html_url=STRING,
    description=STRING,
    updated_at=STRING,
)


def compact_records(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build compact records with each item's language and year, falling back to the query's."""
    return explode_items(pages, _COMPACT_ITEM).select(
        *keep,
        *WRITE_ORDER,
        "item.id",
        F.col("item.full_name").alias("name"),
        first_non_empty(F.col("item.language"), "query_language").alias("language"),
        F.coalesce(year_prefix(F.col("item.created_at")), "query_year").alias(
            "created_year"
        ),
        _topics(),
        _count_field("stargazers_count").alias("stars"),
        _count_field("forks_count").alias("forks"),
        field_or_default(F.col("item.description"), STRING, F.lit("")).alias(
            "description"
        ),
        _count_field("watchers_count").alias("watchers"),
        _count_field("open_issues_count").alias("open_issues"),
        _count_field("size").alias("size"),
    )


def detailed_records(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build detailed records with the query's language and year and the request timestamp."""
    return explode_items(pages, _DETAILED_ITEM).select(
        *keep,
        *WRITE_ORDER,
        "item.id",
        "item.name",
        "item.full_name",
        F.col("item.owner.login").alias("owner"),
        "item.html_url",
        "item.description",
        F.col("query_language").alias("language"),
        _count_field("stargazers_count").alias("stars"),
        _count_field("forks_count").alias("forks"),
        _count_field("watchers_count").alias("watchers"),
        _count_field("open_issues_count").alias("open_issues"),
        _topics(),
        parse_instant(F.col("item.created_at")).alias("created_at"),
        parse_instant(F.col("item.updated_at")).alias("updated_at"),
        F.col("query_year").alias("year"),
        F.col("fetched_at").alias("collected_at"),
    )


def _count_field(key: str) -> Column:
    return field_or_default(F.col("item")[key], LONG, F.lit(0))


def _topics() -> Column:
    return field_or_default(F.col("item.topics"), STRING_ARRAY, F.array()).alias(
        "topics"
    )
