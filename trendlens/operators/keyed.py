"""Key-based deduplication and upserts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.ranking import top_n_per_group

# Possible merge actions for a key.
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``. Nulls are not filled from older rows.

    Each task keeps one row per key before the shuffle, so frequently updated keys cause no skew.
    """
    return top_n_per_group(df, key, [F.desc(name) for name in order], 1, "_nth").drop(
        "_nth"
    )


def earliest_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order``."""
    return top_n_per_group(df, key, order, 1, "_nth").drop("_nth")


def union_by_key(
    batches: Sequence[DataFrame], key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Union overlapping batches and keep the latest row per key. Missing columns are null."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )
    return latest_by_key(unioned, key, order)


def merge_by_key(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the upserted row and its merge ``action`` for each key in ``batch``.

    Batch columns overwrite target values, even with null; columns missing from the batch keep
    their target value. Both inputs must have at most one row per key.
    """
    value_cols = [name for name in target.columns if name not in key]
    update_cols = [name for name in value_cols if name in batch.columns]
    existing = F.col("_stored")
    is_unchanged = reduce(
        lambda acc, name: acc & F.col(name).eqNullSafe(existing[name]),
        update_cols,
        F.lit(True),
    )
    action = (
        F.when(existing.isNull(), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    merged_cols = [
        name if name in batch.columns else existing[name].alias(name)
        for name in target.columns
    ]
    packed_target = target.select(*key, F.struct(*value_cols).alias("_stored"))
    return batch.join(packed_target, list(key), "left").select(
        *merged_cols, action.alias("action")
    )
