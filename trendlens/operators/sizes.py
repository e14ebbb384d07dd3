"""Row size estimation, used to choose a plan based on actual data size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8
_ROW_OVERHEAD_BYTES = 32


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the rows' memory usage in a hash table."""
    row_bytes = sum(_value_bytes(F.col(f.name), f.dataType) for f in df.schema)
    return F.coalesce(F.sum(row_bytes + _ROW_OVERHEAD_BYTES), F.lit(0))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value) * _SLOT_BYTES
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _value_bytes(item, data_type.elementType),
        )
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + _SLOT_BYTES
