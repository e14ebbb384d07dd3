"""Store intermediate data on shared storage so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trendlens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder configured by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = _new_folder(spark, tempfile.gettempdir(), "trendlens")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the checkpoint folder, deleted when the application exits."""
    return _new_folder(spark, get_checkpoint_folder(spark), label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and truncate their lineage with a reliable checkpoint."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Materialize the rows and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize_fn(rows.observe(observation, *metric_cols)), observation.get


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write the rows to a temporary Parquet table and read them back.

    A checkpoint inherits its source plan's size estimate, and repeated self-joins multiply these
    estimates until query planning stalls. Reading a table resets the estimate to the actual size.
    """
    location = files.join_path(scratch_folder(rows.sparkSession, "table"), "rows")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _new_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = files.join_path(parent, f"{label}-{uuid.uuid4().hex}")
    files.make_session_folder(spark, folder)
    return folder
