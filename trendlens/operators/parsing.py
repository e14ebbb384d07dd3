"""Strict JSON parsing that never raises on malformed input."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from trendlens.functions.json_values import parse_integer
from trendlens.schemas import STRING, make_schema

VARIANT = VariantType()

# Randomly generated key, so input data cannot forge it.
_SENTINEL = f"s{secrets.token_hex(8)}"

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column | str, data_type: DataType
) -> DataFrame:
    """Parse ``text`` into ``output_col``; null unless it is exactly one value of ``data_type``.

    Spark stops after the first JSON value and ignores trailing content. To detect this, the text is
    wrapped as the first entry of a two-entry map. Text that escapes this envelope either adds an
    entry or truncates the last one, and cannot hide that without knowing the sentinel key.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"":['), text, F.lit(f'],"{_SENTINEL}":null}}}}')
    )
    schema = make_schema(
        **{_SENTINEL: MapType(STRING, ArrayType(data_type))}, fault=STRING
    )
    entries = F.col(output_col)[_SENTINEL]
    is_intact = (F.map_keys(entries) == F.lit(["", _SENTINEL])) & F.col(output_col)[
        "fault"
    ].isNull()
    is_valid = is_intact & (F.size(entries[""]) == 1)
    # A generator blocks predicate pushdown, so each text is parsed once, not once per reference.
    parsed = F.explode(F.array(F.from_json(envelope, schema, _STRICT)))
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.when(is_valid, F.get(entries[""], 0))
    )


def with_raw_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``fields``, a struct of uncast field values; null if ``line`` is not a JSON object."""
    raw_types = {
        f.name: VARIANT if _needs_json_type(f.dataType) else STRING for f in schema
    }
    return with_parsed_json(lines, "fields", "line", make_schema(**raw_types))


def typed_field(field: StructField) -> Column:
    """Cast a value from ``fields`` to its declared type; null if missing or of the wrong type."""
    value = F.col("fields")[field.name]
    if isinstance(field.dataType, IntegralType):
        return parse_integer(value, field.dataType).alias(field.name)
    return value.try_cast(field.dataType).alias(field.name)


def parse_records(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and typed fields of each ``line`` that is a single JSON object.

    A type mismatch nulls the field without dropping the record. Keys outside the schema are not
    parsed, so narrower schemas are faster.
    """
    records = with_raw_fields(lines, schema).filter(F.col("fields").isNotNull())
    return records.select(*keep, *map(typed_field, schema))


def _needs_json_type(data_type: DataType) -> bool:
    return isinstance(data_type, (IntegralType, ArrayType, MapType, StructType))
