"""Idempotent batch upserts and incremental aggregate maintenance for keyed tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.keyed import (
    UNCHANGED,
    earliest_by_key,
    latest_by_key,
    merge_by_key,
)
from trendlens.sources.keyed_table import KeyedTable, filter_by_keys
from trendlens.sources.scratch import materialize


def upsert_latest(table: KeyedTable, batch: DataFrame, order_by: Sequence[str]) -> None:
    """Upsert the latest row per key by ``order_by``, unless the stored row is later or tied."""
    _upsert_by_order(
        table, latest_by_key(batch, table.key, order_by), order_by, latest=True
    )


def upsert_earliest(
    table: KeyedTable, batch: DataFrame, order_by: Sequence[str], excluding: DataFrame
) -> None:
    """Upsert the earliest row per key by ``order_by``, unless the stored row is earlier or tied.

    Keys present in ``excluding`` are skipped.
    """
    earliest = materialize(earliest_by_key(batch, table.key, order_by))
    excluded_keys = filter_by_keys(
        excluding.select(*table.key), earliest.select(*table.key)
    )
    _upsert_by_order(
        table,
        earliest.join(excluded_keys, table.key, "left_anti"),
        order_by,
        latest=False,
    )


def upsert_columns(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Upsert the batch's columns, preserving all others, and return each key's ``action``.

    The batch must have one row per key. Unchanged rows are not rewritten.
    """
    common_columns = [name for name in batch.columns if name in table.schema.names]
    batch = materialize(batch.select(*common_columns))
    merged = materialize(merge_by_key(table.rows_for(batch), batch, table.key))
    table.upsert(merged.filter(F.col("action") != UNCHANGED))
    return merged.select(*table.key, "action")


def refresh_totals(
    totals: KeyedTable, source: KeyedTable, aggregate: Callable[[DataFrame], DataFrame]
) -> None:
    """Refresh ``totals``, the counts and sums that ``aggregate`` computes from ``source``.

    The totals share the version number of the source they reflect. If they are one version behind,
    they are updated incrementally by subtracting that change's old rows and adding its new rows.
    If they are further behind, e.g. after a failure between the two writes, they are recomputed.
    """
    source_version = source.version()
    totals_version = totals.version()
    if totals_version == source_version:
        return
    change = source.last_change() if totals_version == source_version - 1 else None
    if change is None:
        totals.replace(aggregate(source.read()), source_version)
        return
    removed, added = map(aggregate, change)
    measures = [name for name in totals.schema.names if name not in totals.key]
    adjusted = (
        totals.read()
        .unionByName(added)
        .unionByName(removed.withColumns({name: -F.col(name) for name in measures}))
        .groupBy(*totals.key)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    has_nonzero_measure = F.exists(F.array(*measures), lambda measure: measure != 0)
    totals.replace(adjusted.filter(has_nonzero_measure), source_version)


def _upsert_by_order(
    table: KeyedTable, batch: DataFrame, order_by: Sequence[str], latest: bool
) -> None:
    if table.version() == 0:
        table.upsert(batch)
        return
    sort_key = F.struct(*order_by)
    stored_sort_key = F.col("_stored")
    should_update = sort_key > stored_sort_key if latest else sort_key < stored_sort_key
    batch = materialize(batch)
    existing = table.rows_for(batch).select(*table.key, sort_key.alias("_stored"))
    table.upsert(
        batch.join(existing, table.key, "left").filter(
            stored_sort_key.isNull() | should_update
        )
    )
