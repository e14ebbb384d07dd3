"""Helpers for writing streaming queries to keyed tables."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendlens.sources import files
from trendlens.sources.keyed_table import KeyedTable

# A job's subfolders: the streaming checkpoint, the output table and the internal state table.
PROGRESS = "progress"
REPORT = "report"
STATE = "state"


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its output table, which can be read at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the final table."""
        self.query.awaitTermination()
        return self.read()


def open_job_table(
    stream: DataFrame,
    folder: str,
    subfolder: str,
    schema: StructType,
    key: Sequence[str],
) -> KeyedTable:
    """Open the keyed table in one of a job's subfolders."""
    return KeyedTable(
        stream.sparkSession, files.join_path(folder, subfolder), schema, key
    )


def start(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    *tables: KeyedTable,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or updated rows and its id.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes all available input and terminates, which suits scheduled jobs. Pass the ``tables``
    that ``process_batch`` writes so that their folders are listed only once per batch.
    """

    def process_with_cached_listings(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            for table in tables:
                stack.enter_context(table.listed_once())
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", files.join_path(folder, PROGRESS))
        .foreachBatch(process_with_cached_listings)
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    updates: DataFrame,
    folder: str,
    schema: StructType,
    key: Sequence[str],
    trigger_interval: str | None,
) -> LiveTable:
    """Upsert a streaming aggregate's changed rows. They hold totals, so replays are idempotent."""
    report = open_job_table(updates, folder, REPORT, schema, key)
    query = start(
        updates,
        folder,
        lambda batch_df, _: report.upsert(batch_df),
        trigger_interval,
        report,
    )
    return LiveTable(query, report.read)
