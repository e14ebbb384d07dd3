"""Data quality checks to run on an export before analysis. Inputs have ``line_id`` and ``line``.

To run several checks on the same lines, pass the result of ``parse_and_materialize`` as ``parsed``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from trendlens.functions.json_values import json_type, stored_type
from trendlens.functions.numbers import or_zero, total
from trendlens.operators.joins import join_lookup
from trendlens.operators.parsing import (
    VARIANT,
    parse_records,
    typed_field,
    with_raw_fields,
    with_parsed_json,
)
from trendlens.schemas import COMPACT_RECORD_SCHEMA, STRING, select_fields
from trendlens.sources.scratch import materialize

SAMPLE_LANGUAGES = 10

# Required fields, keyed by the quarantine reason reported when the value is null.
REQUIRED_VALUES = {
    "no_id": "id",
    "no_language": "language",
    "no_year": "created_year",
    "no_stars": "stars",
}

RECONCILED_FIELDS = ("name", "language", "created_year", "stars", "forks")

_VALIDATION_SCHEMA = select_fields(
    COMPACT_RECORD_SCHEMA, *REQUIRED_VALUES.values(), "topics"
)
_RECONCILIATION_SCHEMA = select_fields(COMPACT_RECORD_SCHEMA, "id", *RECONCILED_FIELDS)


def parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Materialize each line's ``keys``, typed values and quarantine ``reasons`` for reuse.

    ``is_plain`` marks records that parse identically regardless of which keys are selected. Only
    the other lines keep their raw text, which ``quarantine`` and ``reconcile`` parse again.
    """
    typed_lines = _with_field_map(lines).select(
        "line_id",
        "line",
        "fields",
        *map(typed_field, _RECONCILIATION_SCHEMA),
        _is_unambiguous_record().alias("is_plain"),
    )
    return materialize(
        typed_lines.select(
            "line_id",
            "is_plain",
            F.when(~F.col("is_plain"), F.col("line")).alias("line"),
            F.map_keys("fields").alias("keys"),
            *_RECONCILIATION_SCHEMA.names,
            _quarantine_reasons(),
        )
    )


def compute_facet_counts(
    lines: DataFrame, parsed: DataFrame | None = None
) -> DataFrame:
    """Count records by ``keys``, ``year`` and ``language``, and materialize the result for reuse."""
    if parsed is None:
        facet_cols = map(
            typed_field,
            select_fields(COMPACT_RECORD_SCHEMA, "created_year", "language"),
        )
        records = _parse_json_objects(lines).select(
            "line_id", F.map_keys("fields").alias("keys"), *facet_cols
        )
    else:
        records = parsed.filter(F.col("keys").isNotNull())
    renamed = records.withColumnRenamed("created_year", "year")
    return materialize(_count_records_by(renamed, "keys", "year", "language"))


def profile(facet_counts: DataFrame) -> DataFrame:
    """Summarize ``compute_facet_counts`` in one row: record count, fields, years, first languages."""
    first_languages = (
        facet_counts.filter(F.col("language").isNotNull())
        .groupBy("language")
        .agg(F.min("first_line_id").alias("first_line_id"))
        .orderBy("first_line_id")
        .limit(SAMPLE_LANGUAGES)
        .agg(
            F.sort_array(F.collect_list(F.struct("first_line_id", "language")))[
                "language"
            ]
        )
    )
    field_names = facet_counts.select(F.explode("keys").alias("key")).agg(
        _sorted_set("key")
    )
    summary = facet_counts.agg(
        total("record_count").alias("record_count"), _sorted_set("year")
    )
    return summary.select(
        "record_count",
        field_names.scalar().alias("field_names"),
        F.col("year").alias("years"),
        first_languages.scalar().alias("languages"),
    )


def field_types(lines: DataFrame) -> DataFrame:
    """Return the record count and first line id for each top-level field and JSON type."""
    return _aggregate_field_types(_count_by_schema(lines))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Return ``field_types`` plus a row of type ``absent`` for each field some records lack.

    Finding the first record without a field needs no cross join of records and fields: it is the
    export's first record, unless that record has the field.
    """
    schema_counts = materialize(_count_by_schema(lines))
    present_fields = _aggregate_field_types(schema_counts)
    first_keys = schema_counts.agg(F.min_by("shape.field", "first_line_id")).scalar()
    missing_field = F.explode(F.array_except(F.col("first_keys"), "shape.field")).alias(
        "field"
    )
    missing_field_lines = schema_counts.withColumn("first_keys", first_keys).select(
        missing_field, F.col("first_line_id").alias("gap")
    )
    absent_fields = (
        present_fields.unionByName(missing_field_lines, allowMissingColumns=True)
        .groupBy("field")
        .agg(F.sum("record_count").alias("having"), F.min("gap").alias("gap"))
        .select(
            "field",
            F.lit("absent").alias("json_type"),
            (schema_counts.agg(F.sum("record_count")).scalar() - F.col("having")).alias(
                "record_count"
            ),
            F.coalesce("gap", schema_counts.agg(F.min("first_line_id")).scalar()).alias(
                "first_line_id"
            ),
        )
    )
    return present_fields.unionByName(absent_fields.filter(F.col("record_count") > 0))


def quarantine(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Return one row per invalid line and quarantine reason, with the original line text."""
    validation_results = materialize(
        _read_reusing_parsed(_validate_lines, lines, parsed)
    )
    duplicate_ids = (
        _count_records_by(validation_results.filter(F.col("id").isNotNull()), "id")
        .filter(F.col("record_count") > 1)
        .select("id", "first_line_id")
    )
    duplicate_lines = (
        join_lookup(validation_results.select("line_id", "id"), duplicate_ids, ["id"])
        .filter(F.col("line_id") > F.col("first_line_id"))
        .select("line_id", F.lit("repeated_id").alias("reason"))
    )
    violations = validation_results.select(
        "line_id", F.explode("reasons").alias("reason")
    ).union(duplicate_lines)
    return join_lookup(lines, violations, ["line_id"]).select(
        "line_id", "reason", "line"
    )


def reconcile(
    lines: DataFrame, repos: DataFrame, parsed: DataFrame | None = None
) -> DataFrame:
    """Return ids missing from the export or store, mismatched, or duplicated in the export.

    For a duplicated id, the last record in the export is compared, and ``first_line_id`` points to
    the first occurrence.
    """
    compared_values = F.struct(*RECONCILED_FIELDS)
    exported = (
        _read_reusing_parsed(_parse_for_reconciliation, lines, parsed)
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("export_lines"),
            F.min("line_id").alias("first_line_id"),
            F.max_by(compared_values, "line_id").alias("exported"),
        )
    )
    export_record = F.col("exported")
    store_record = F.col("stored")
    exists_in_both = export_record.isNotNull() & store_record.isNotNull()
    changed_fields = _matching_condition_names(
        {
            name: exists_in_both & ~export_record[name].eqNullSafe(store_record[name])
            for name in RECONCILED_FIELDS
        }
    )
    status = (
        F.when(export_record.isNull(), "not_exported")
        .when(store_record.isNull(), "not_stored")
        .when(export_record != store_record, "different")
        .when(F.col("export_lines") > 1, "repeated")
    )
    return (
        exported.join(repos.select("id", compared_values.alias("stored")), "id", "full")
        .select(
            "id",
            status.alias("status"),
            or_zero("export_lines").alias("export_lines"),
            changed_fields.alias("changed_fields"),
            "first_line_id",
        )
        .filter(F.col("status").isNotNull())
    )


def _read_reusing_parsed(
    reader: Callable[[DataFrame], DataFrame], lines: DataFrame, parsed: DataFrame | None
) -> DataFrame:
    """Apply ``reader`` to the lines, reusing ``parsed`` for unambiguous records if it is given."""
    if parsed is None:
        return reader(lines)
    reparsed = reader(parsed.filter(~F.col("is_plain")).select("line_id", "line"))
    return parsed.filter(F.col("is_plain")).select(*reparsed.columns).union(reparsed)


def _is_unambiguous_record() -> Column:
    """Check that ``fields`` has unique keys and its reconciled string fields are strings or null.

    For a duplicate key, a map lookup returns the first value and a typed parse returns the last.
    The two also format numbers and objects differently when converting them to strings.
    """
    fields = F.col("fields")
    is_unambiguous = fields.isNotNull() & (
        F.size(F.array_distinct(F.map_keys(fields))) == F.size(fields)
    )
    for name in (
        field.name for field in _RECONCILIATION_SCHEMA if field.dataType == STRING
    ):
        value_type = json_type(stored_type(fields[name]))
        is_unambiguous &= fields[name].isNull() | value_type.isin("string", "null")
    return is_unambiguous


def _parse_for_reconciliation(lines: DataFrame) -> DataFrame:
    return parse_records(lines, _RECONCILIATION_SCHEMA, keep=["line_id"])


def _validate_lines(lines: DataFrame) -> DataFrame:
    required_cols = [
        typed_field(_VALIDATION_SCHEMA[name]) for name in REQUIRED_VALUES.values()
    ]
    typed_lines = with_raw_fields(lines, _VALIDATION_SCHEMA).select(
        "line_id", "line", "fields", *required_cols
    )
    return typed_lines.select("line_id", "id", _quarantine_reasons())


def _quarantine_reasons() -> Column:
    """Return the row-level quarantine reasons from ``line``, ``fields`` and the typed values."""
    is_record = F.col("fields").isNotNull()
    is_blank = F.btrim("line", F.lit(" \t")) == ""
    failure_conditions = {
        "blank": is_blank,
        "broken": ~is_record & ~is_blank,
        **{
            reason: is_record & F.col(name).isNull()
            for reason, name in REQUIRED_VALUES.items()
        },
        "bad_topics": ~json_type(stored_type(F.col("fields.topics"))).isin(
            "array", "null"
        ),
    }
    return _matching_condition_names(failure_conditions).alias("reasons")


def _with_field_map(lines: DataFrame) -> DataFrame:
    return with_parsed_json(lines, "fields", "line", MapType(STRING, VARIANT))


def _parse_json_objects(lines: DataFrame) -> DataFrame:
    """Parse top-level keys and values into the ``fields`` map, dropping non-record lines."""
    return _with_field_map(lines).filter(F.col("fields").isNotNull())


def _count_by_schema(lines: DataFrame) -> DataFrame:
    """Count records by ``shape``, their list of fields and types, which has low cardinality."""
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", F.lit(None).cast("long"))
    record_schemas = _parse_json_objects(lines).select(
        "line_id",
        F.map_keys("fields").alias("keys"),
        F.transform(F.map_values("fields"), stored_type).alias("types"),
    )
    schema_fields = F.zip_with(
        "keys",
        "types",
        lambda key, value_type: F.struct(
            key.alias("field"), json_type(value_type).alias("json_type")
        ),
    )
    return (
        _count_records_by(record_schemas, "keys", "types")
        .withColumn("shape", schema_fields)
        .drop("keys", "types")
    )


def _aggregate_field_types(schema_counts: DataFrame) -> DataFrame:
    return (
        schema_counts.select(F.inline("shape"), "record_count", "first_line_id")
        .groupBy("field", "json_type")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_line_id").alias("first_line_id"),
        )
    )


def _count_records_by(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy(*keys).agg(
        F.count("*").alias("record_count"), F.min("line_id").alias("first_line_id")
    )


def _sorted_set(column: str) -> Column:
    return F.sort_array(F.collect_set(column)).alias(column)


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
