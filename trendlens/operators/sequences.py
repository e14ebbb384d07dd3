"""Ordered window functions over groups that may be too large for one task.

A standard window sorts each group in a single task. This module first detects hot keys and range
partitions their rows into *blocks*, contiguous ranges of the sort order that are processed in
parallel. One summary row per block then carries results across block boundaries. All other groups
use a standard window, so a table without hot keys is shuffled only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendlens.functions.numbers import or_zero
from trendlens.operators.joins import broadcast_if_small
from trendlens.operators.skew import find_hot_keys
from trendlens.session import get_shuffle_partitions
from trendlens.sources.scratch import materialize

# Holds each row's block ID, or null if its group was not split.
_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Sequences:
    """Rows prepared for windowing by ``keys`` and ``order``. Created by ``prepare_sequences``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    has_blocks: bool

    def with_previous(self, *value_cols: str) -> Self:
        """Add ``previous``, a struct of the preceding row's values; null in a group's first row.

        ``order`` must contain only column names.
        """
        value = F.struct(*value_cols)
        return self._with_window(
            "previous",
            in_block=F.lag(value).over(self._along_block()),
            per_block=F.max_by(value, F.struct(*self.order)),
            over_blocks=F.last,
            combine=F.coalesce,
        )

    def with_running_total(self, output_col: str, amount: Column) -> Self:
        """Add the cumulative sum of ``amount`` within each group, including the current row."""
        window = self._along_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_window(
            output_col,
            in_block=or_zero(F.sum(amount).over(window)),
            per_block=F.sum(amount),
            over_blocks=F.sum,
            combine=lambda local_sum, carry: local_sum + or_zero(carry),
        )

    def result(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal block ID."""
        return self.rows.drop(_BLOCK_COLUMN)

    def _along_block(self) -> WindowSpec:
        block_cols = [_BLOCK_COLUMN] if self.has_blocks else []
        return Window.partitionBy(*self.keys, *block_cols).orderBy(*self.order)

    def _with_window(
        self,
        output_col: str,
        in_block: Column,
        per_block: Column,
        over_blocks: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Add a block-local window result, combined with the carry-over from preceding blocks."""
        df = self.rows.withColumn(output_col, in_block)
        if not self.has_blocks:
            return replace(self, rows=df)
        window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        carry = over_blocks(per_block).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        block_carries = materialize(
            self.rows.filter(F.col(_BLOCK_COLUMN).isNotNull())
            .groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(carry.alias("_carried"))
        )
        joined = df.join(
            broadcast_if_small(block_carries), [*self.keys, _BLOCK_COLUMN], "left"
        )
        joined = joined.withColumn(
            output_col, combine(F.col(output_col), F.col("_carried"))
        )
        return replace(self, rows=joined.select(*df.columns))


def prepare_sequences(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    distinct: bool = False,
) -> Sequences:
    """Prepare ``df`` for ordered window functions, deduplicating rows if ``distinct`` is set.

    Keys must not be null, and only exact duplicates may tie in ``order``. The input is read more
    than once, so materialize it first if it is expensive to compute.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        # Deduplication reuses the shuffle that the window functions already need.
        df = df.repartition(*keys).distinct() if distinct else df
        return Sequences(df, keys, order, has_blocks=False)

    hot_rows = df.join(hot_keys, keys, "left_semi") if keys else df
    other_rows = df.join(hot_keys, keys, "left_anti") if keys else df.limit(0)
    # Set the partition count explicitly, or Spark would coalesce blocks that compress well.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = (hot_rows.distinct() if distinct else hot_rows).repartitionByRange(
        num_partitions, *keys, *order
    )
    blocks = materialize(partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id()))
    df = other_rows.unionByName(blocks, allowMissingColumns=True)
    df = (
        df.repartition(num_partitions, *keys, _BLOCK_COLUMN).distinct()
        if distinct
        else df
    )
    return Sequences(df, keys, order, has_blocks=True)
