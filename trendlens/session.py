"""SparkSession setup with the configuration that the jobs are tuned for.

These settings do not affect results: every function also works with a caller-provided session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE coalesce the partitions of small cached batches to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Iterative jobs checkpoint on every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams accept arbitrarily late data, so state is unbounded. Keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Multi-step jobs exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression dominates planning time of short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class Threshold(NamedTuple):
    """A configurable threshold at which an operator switches plans. Never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast table, in uncompressed bytes.
BROADCAST_BYTES = Threshold("spark.trendlens.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of rows per key that a single task should process.
HOT_KEY_ROWS = Threshold("spark.trendlens.hotKeyRows", 100_000)

# Target on-disk bucket size for keyed tables. Tables that fit in two buckets stay unbucketed.
BUCKET_BYTES = Threshold("spark.trendlens.bucketBytes", 1024 * 1024 * 1024)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("trendlens").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def shuffle_partitions_at_most(spark: SparkSession, limit: int) -> Iterator[None]:
    """Temporarily cap shuffle partitions. Streams started in the block keep the capped value."""
    original_partitions = get_shuffle_partitions(spark)
    if original_partitions <= limit:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, limit)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
