"""Parse export lines into typed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from trendlens.exports.quality import field_types
from trendlens.operators.parsing import VARIANT, parse_records
from trendlens.schemas import (
    BOOLEAN,
    COMPACT_RECORD_SCHEMA,
    DOUBLE,
    STRING,
    make_schema,
)
from trendlens.trends.cohorts import filter_cohort_repos

_SCALAR_TYPES = {"string": STRING, "number": DOUBLE, "boolean": BOOLEAN}


def parse_records_lenient(lines: DataFrame) -> DataFrame:
    """Parse every record with the compact schema. Missing or unparseable stars default to 0."""
    return parse_records(lines, COMPACT_RECORD_SCHEMA).fillna(0, ["stars"])


def parse_records_strict(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the requested fields that exist, keeping records with a language and a ``year``."""
    requested_fields = ["language", "created_year", *fields]
    inferred_schema = discover_schema(lines, requested_fields)
    # Add known fields that are missing from every record as null columns, to avoid parsing them.
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in COMPACT_RECORD_SCHEMA
        if field.name in requested_fields and field.name not in inferred_schema.names
    }
    records = (
        parse_records(lines, inferred_schema)
        if inferred_schema.fields
        else lines.select()
    )
    return filter_cohort_repos(records.withColumns(missing_cols))


def discover_schema(lines: DataFrame, requested_fields: Sequence[str]) -> StructType:
    """Infer a schema for the requested fields that exist in the export, scanning all lines.

    ``field_types`` lists every field, but only the requested ones are collected to the driver.
    Fields in the compact schema keep their declared types, so one bad value cannot widen a whole
    column to string. Other fields stay VARIANT if they are nested or have mixed types. Column names
    are case-insensitive, so if requested keys differ only in case, the first is used.
    """
    json_types_by_field = dict(
        field_types(lines)
        .filter(F.col("field").isin(list(requested_fields)))
        .groupBy("field")
        .agg(F.array_remove(F.collect_set("json_type"), "null"))
        .collect()
    )
    used_names, column_types = {"year"}, {}
    for field in requested_fields:
        if field in json_types_by_field and field.lower() not in used_names:
            used_names.add(field.lower())
            column_types[field] = _infer_column_type(field, json_types_by_field[field])
    return make_schema(**column_types)


def _infer_column_type(field: str, json_types: list[str]) -> DataType:
    if field in COMPACT_RECORD_SCHEMA.names:
        return COMPACT_RECORD_SCHEMA[field].dataType
    return (
        _SCALAR_TYPES.get(json_types[0], VARIANT) if len(json_types) == 1 else VARIANT
    )
