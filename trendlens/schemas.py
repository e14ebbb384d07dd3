"""Schemas for the landed inputs and the compact and detailed records."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
DATE = DateType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


def extend(schema: StructType, /, **columns: DataType) -> StructType:
    """Return ``schema`` with the given nullable columns appended."""
    return StructType(schema.fields + make_schema(**columns).fields)


# Records stored by the compact crawler and read by the trend analyses.
COMPACT_RECORD_SCHEMA = make_schema(
    id=LONG,
    name=STRING,
    language=STRING,
    created_year=INT,
    topics=STRING_ARRAY,
    stars=LONG,
    forks=LONG,
    description=STRING,
    watchers=LONG,
    open_issues=LONG,
    size=LONG,
)

# Records stored by the detailed crawler.
DETAILED_RECORD_SCHEMA = make_schema(
    id=LONG,
    name=STRING,
    full_name=STRING,
    owner=STRING,
    html_url=STRING,
    description=STRING,
    language=STRING,
    stars=LONG,
    forks=LONG,
    watchers=LONG,
    open_issues=LONG,
    topics=STRING_ARRAY,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    year=INT,
    collected_at=TIMESTAMP,
)

# One entry in the full write history of detailed records.
SNAPSHOT_SCHEMA = extend(DETAILED_RECORD_SCHEMA, write_id=LONG)

EXPORT_LINE_SCHEMA = make_schema(line_id=LONG, line=STRING)

SEARCH_PAGE_SCHEMA = make_schema(
    request_id=LONG,
    run_id=LONG,
    crawler=STRING,
    query_language=STRING,
    query_year=INT,
    page=INT,
    attempt=INT,
    status=INT,
    fetched_at=TIMESTAMP,
    body=STRING,
)

USER_LOOKUP_SCHEMA = make_schema(
    lookup_id=LONG,
    login=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
    repos_status=INT,
    repos_body=STRING,
)

GRID_CELL_SCHEMA = make_schema(
    cell_id=LONG, crawler=STRING, query_language=STRING, query_year=INT, max_pages=INT
)

# The tables of a data folder, each stored as ``<name>.parquet``.
TABLE_SCHEMAS = {
    "repos": COMPACT_RECORD_SCHEMA,
    "repo_lines": EXPORT_LINE_SCHEMA,
    "repo_snapshots": SNAPSHOT_SCHEMA,
    "search_pages": SEARCH_PAGE_SCHEMA,
    "user_lookups": USER_LOOKUP_SCHEMA,
    "search_grid": GRID_CELL_SCHEMA,
}
