"""Data skew helpers: detect and split hot keys that have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.sizes import size_in_bytes
from trendlens.session import BROADCAST_BYTES, HOT_KEY_ROWS
from trendlens.sources.scratch import materialize_with_metrics

# Hot key lists up to this size are broadcast even if the broadcast threshold is lower.
SHORT_LIST_BYTES = 1024 * 1024

SHARDS = 256


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return all hot keys with their split count in ``_ways``, or None if there are none.

    Reads only the key columns and pre-aggregates the counts before the shuffle. The result gets a
    broadcast hint if its measured size is small; otherwise joins rely on Spark's skew join handling.
    """
    spark = df.sparkSession
    num_splits = F.ceil(F.count("*") / HOT_KEY_ROWS.of(spark)).alias("_ways")
    skewed_keys = df.groupBy(*keys).agg(num_splits).filter(F.col("_ways") > 1)
    hot_keys, metrics = materialize_with_metrics(
        skewed_keys, size=size_in_bytes(skewed_keys)
    )
    if not metrics["size"]:
        return None
    can_broadcast = metrics["size"] <= max(BROADCAST_BYTES.of(spark), SHORT_LIST_BYTES)
    return F.broadcast(hot_keys) if can_broadcast else hot_keys


def task_shard() -> Column:
    """Return an extra grouping key for two-stage aggregation of per-task partial results."""
    return F.spark_partition_id() % SHARDS
