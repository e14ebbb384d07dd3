"""Extract typed values from JSON fields parsed as VARIANT.

A VARIANT field preserves two things that a typed parse loses: the JSON type of the value, and the
difference between a missing key (SQL null) and an explicit JSON null.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Maps Spark type names to JSON types. Numbers are omitted because they have several Spark types.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}

# Digits with an optional minus sign and fraction, quoted or not; group 1 is the integer part.
_PLAIN_DECIMAL = r'^"?(-?\d+)(?:\.\d+)?"?\z'


def stored_type(value: Column) -> Column:
    """Return the top-level Spark type name of a VARIANT value, without nested types."""
    return F.substring_index(F.schema_of_variant(value), "<", 1)


def json_type(spark_type: Column) -> Column:
    """Map a Spark type to ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    type_map = F.create_map(*map(F.lit, chain(*_JSON_TYPES.items())))
    return F.coalesce(
        F.try_element_at(type_map, spark_type), F.when(spark_type.isNotNull(), "number")
    )


def parse_integer(value: Column, data_type: DataType) -> Column:
    """Parse a JSON number or quoted plain decimal as an integer, truncating toward zero.

    Both ``"49"`` and ``49.75`` return 49. Other inputs return null, e.g. ``"1,200"``, ``"1e3"``,
    ``true``, or a number that overflows ``data_type``.
    """
    # Parsing the JSON text is faster than casting the VARIANT, and exact for long digit strings.
    json_text = F.to_json(value)
    spark_type = F.schema_of_variant(value)
    integer_part = F.nullif(F.regexp_extract(json_text, _PLAIN_DECIMAL, 1), F.lit(""))
    return (
        F.when(spark_type == "BIGINT", json_text.try_cast(data_type))
        .when(spark_type == "DOUBLE", value.try_cast(data_type))
        .otherwise(integer_part.try_cast(data_type))
    )


def field_or_default(value: Column, data_type: DataType, default: Column) -> Column:
    """Cast the field, using the default if its key is missing. An explicit null stays null."""
    return F.when(value.isNull(), default.cast(data_type)).otherwise(
        value.try_cast(data_type)
    )
