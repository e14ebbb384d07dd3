"""Top-N, row numbering, ranking and pagination without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.numbers import or_zero
from trendlens.operators.joins import join_lookup
from trendlens.operators.sequences import prepare_sequences
from trendlens.operators.skew import task_shard
from trendlens.sources.scratch import materialize

# When N is at least this large, top-N runs in two stages: per shard, then per group.
LONG_LIST = 100


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``output_col``.

    Spark limits each group to ``n`` rows per task before the shuffle. With a large ``n`` and many
    tasks, a hot group could still overload its reducer, so results are merged per shard first.
    """

    def take_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(output_col, position).filter(
            F.col(output_col) <= n
        )

    if n >= LONG_LIST:
        sharded = df.withColumn("_shard", task_shard())
        df = take_top_n(sharded, [*keys, "_shard"]).drop("_shard")
    return take_top_n(df, keys)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the global top ``k`` rows with their ``position``, assigned after the limit."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).withColumn("position", position)


def page_number(position_col: str, page_size: int) -> Column:
    """Return the 1-based page number for a 1-based position."""
    return F.ceil(F.col(position_col) / page_size).cast("int")


def paginate(
    df: DataFrame,
    order: Sequence[Column | str],
    pages: Sequence[int],
    page_size: int,
    max_rows: int,
) -> DataFrame:
    """Return the given pages of the top ``max_rows`` rows, with ``page`` and in-page ``position``."""
    ranked = top_k(df, order, min(max_rows, max(0, *pages) * page_size) if pages else 0)
    return (
        ranked.withColumn("page", page_number("position", page_size))
        .filter(F.col("page").isin(list(pages)))
        .withColumn("position", (F.col("position") - 1) % page_size + 1)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a 1-based row number within groups of any size. Keys must not be null.

    Rows are distributed evenly by range partitioning and numbered locally. Only per-partition row
    counts are combined to compute the offsets.
    """
    numbered = materialize(
        df.orderBy(*keys, *order).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = or_zero(F.sum(F.count("*")).over(preceding)) - F.min("_serial") + 1
    offsets = numbered.groupBy(*keys, "_part").agg(offset.alias("_shift"))
    return join_lookup(numbered, offsets, [*keys, "_part"]).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("position")
    )


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each value per group and materialize the result for reuse."""
    return materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    )


def with_count_above(
    frequencies: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``above`` to a histogram: the number of rows in the group with a greater value."""
    frequency = F.col("frequency")
    cumulative = prepare_sequences(
        frequencies, keys, [F.desc(value_col)]
    ).with_running_total("above", frequency)
    return cumulative.result().withColumn("above", F.col("above") - frequency)


def with_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a greater value. Values must not be null.

    Only distinct values are ranked, so large inputs and frequent ties do not overload one task.
    """
    ranks = with_count_above(histogram(df, [], value_col), [], value_col)
    return join_lookup(
        df, ranks.select(value_col, (F.col("above") + 1).alias("rank")), [value_col]
    )
