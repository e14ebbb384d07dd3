"""Joins between a large, possibly skewed table and a lookup table of unknown size.

The lookup table is measured first. If it is small, it is broadcast to avoid shuffling the large
side; otherwise the large side's hot keys are salted to spread each across multiple tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, VariantType

from trendlens.operators.sizes import size_in_bytes
from trendlens.operators.skew import find_hot_keys
from trendlens.session import BROADCAST_BYTES
from trendlens.sources.scratch import materialize_with_metrics


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left, semi or anti join to a lookup table that has one or a few rows per key."""
    lookup, lookup_bytes = materialize_with_size(lookup)
    return make_lookup_joiner(df, keys, lookup_bytes, how)(lookup)


def materialize_with_size(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the lookup table and return it with its size in bytes."""
    lookup, metrics = materialize_with_metrics(lookup, size=size_in_bytes(lookup))
    return lookup, metrics["size"]


def make_lookup_joiner(
    df: DataFrame, keys: Sequence[str], lookup_bytes: int, how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that joins ``df`` to lookup tables of up to ``lookup_bytes``."""
    if lookup_bytes <= BROADCAST_BYTES.of(df.sparkSession):
        return lambda lookup: df.join(F.broadcast(lookup), list(keys), how)
    return make_salted_joiner(df, keys, how)


def make_salted_joiner(
    df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Like ``make_lookup_joiner``, for lookups that grow with ``df`` and are never broadcast."""
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return lambda lookup: df.join(lookup, keys, how)
    num_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_ways")

    # The salt is deterministic across task retries. The partition ID distinguishes duplicate rows.
    hashable_cols = [field.name for field in df.schema if _is_hashable(field.dataType)]
    hashed = df.withColumn("_salt", F.xxhash64(F.spark_partition_id(), *hashable_cols))
    # Rows with a null join key never match, so they use the full hash to distribute evenly.
    has_null_key = F.array_contains(F.array(*[F.isnull(key) for key in keys]), True)
    salted = add_salt(
        hashed,
        F.when(has_null_key, F.col("_salt")).otherwise(F.pmod("_salt", num_salts)),
    )

    def join(lookup: DataFrame) -> DataFrame:
        replicated_lookup = add_salt(
            lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")

    return join


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized or cached DataFrame and add a broadcast hint if it is small enough."""
    num_bytes = df.agg(size_in_bytes(df)).first()[0]
    return F.broadcast(df) if num_bytes <= BROADCAST_BYTES.of(df.sparkSession) else df


def _is_hashable(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)
