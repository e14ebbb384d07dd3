"""Helpers for building test input rows. Unspecified columns default to null."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlens.schemas import TABLE_SCHEMAS

# A Monday.
START = datetime(2026, 3, 2, tzinfo=UTC)

# Settings that force small tables through the large-data code paths.
LARGE_DATA_CONF = {
    "spark.trendlens.broadcastBytes": "0",
    "spark.trendlens.hotKeyRows": "4",
    "spark.trendlens.bucketBytes": "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def at(**offset):
    return START + timedelta(**offset)


def repo(id, language="Go", created_year=2020, **columns):
    return {"id": id, "language": language, "created_year": created_year, **columns}


def write(write_id, id, collected_at, language="Go", year=2020, **columns):
    metadata = {"write_id": write_id, "id": id, "collected_at": collected_at}
    return {**metadata, "language": language, "year": year, **columns}


def page(request_id, number, items, **columns):
    """Build a successful search response, fetched ``request_id`` seconds after ``START``."""
    return {
        "request_id": request_id,
        "run_id": 1,
        "crawler": "compact",
        "query_language": "Go",
        "query_year": 2020,
        "page": number,
        "attempt": 1,
        "status": 200,
        "fetched_at": at(seconds=request_id),
        "body": json.dumps({"total_count": len(items), "items": items}),
        **columns,
    }


def cell(cell_id=1, crawler="compact", language="Go", year=2020, max_pages=3):
    search_params = {"crawler": crawler, "query_language": language, "query_year": year}
    return {"cell_id": cell_id, **search_params, "max_pages": max_pages}


def numbered_lines(lines):
    return [
        {"line_id": 10 * line_number, "line": line}
        for line_number, line in enumerate(lines, 1)
    ]


def table(spark, table_name, rows):
    """Create a DataFrame from dictionaries, using the schema of the named input table."""
    return spark.createDataFrame(
        _to_arrow_table(rows, TABLE_SCHEMAS[table_name]), TABLE_SCHEMAS[table_name]
    )


def create_df(spark, columns, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def append_table_file(folder, table_name, rows):
    """Append one Parquet file to the named table in a data directory and return the table path."""
    table_path = Path(folder) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    # Keep the file hidden until it is fully written, since a stream may be watching the directory.
    pq.write_table(
        _to_arrow_table(rows, TABLE_SCHEMAS[table_name]), table_path / ".landing"
    )
    (table_path / ".landing").rename(table_path / f"{uuid.uuid4().hex}.parquet")
    return str(table_path)


def write_tables(folder, **tables):
    """Write a data directory with each table split across two files. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        rows = tables.get(table_name, [])
        append_table_file(folder, table_name, rows[::2])
        append_table_file(folder, table_name, rows[1::2])
    return str(folder)


def _to_arrow_table(records, schema):
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
