"""A two-pass external shuffle of a corpus into shards.

The first pass uses a seeded hash to assign records to buckets that fit in a task's memory. The
second applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform
permutation of the corpus (Rao, 1961; Sandelius, 1962), which is split into shards of equal length.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlens.llm.arrow_text import with_small_arrow_batches
from trendlens.llm.corpus import wrap_with_unique_key
from trendlens.operators.joins import join_lookup
from trendlens.operators.sequences import prepare_sequences
from trendlens.operators.sizes import size_in_bytes
from trendlens.schemas import LONG, extend, select_fields
from trendlens.session import Threshold

BUCKET_BYTES = 32 * 1024 * 1024

# Cap on the number of tasks that process buckets. 100 TB produces millions of buckets, and one
# partition per bucket would leave only a row or two in each shuffle block.
MAX_BUCKET_TASKS = Threshold("spark.trendlens.llm.bucketTasks", 50_000)

_ROWS_PER_BATCH = 1024

Batches = Iterator[pa.RecordBatch]


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the rows, add zero-based ``shard`` and ``slot`` columns, and return rows in that order.

    Shard sizes differ by at most one row. The result is deterministic for the same rows and seed,
    regardless of partitioning. Every row gets its own slot, including duplicates and rows with null
    or empty values. A very long text only makes its bucket larger. With fewer rows than shards, some
    shards are empty. Existing ``shard`` and ``slot`` columns are replaced; all others are kept.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    bucketed, num_buckets, num_rows = assign_random_buckets(
        wrap_with_unique_key(docs), seed, bucket_bytes, at_least=num_shards
    )
    bucket_sizes = prepare_sequences(bucketed.groupBy("bucket").count(), [], ["bucket"])
    end_offsets = bucket_sizes.with_running_total("end", F.col("count")).result()
    start_offsets = end_offsets.select(
        "bucket", (F.col("end") - F.col("count")).alias("start")
    )
    shuffled = map_buckets(
        join_lookup(bucketed, start_offsets, ["bucket"]),
        num_buckets,
        lambda batches: _shuffle_bucket(batches, seed),
        extend(select_fields(bucketed.schema, "doc"), position=LONG),
    )
    # Shard s starts at position ceil(s * num_rows / num_shards).
    shard = F.expr(f"position * {num_shards} div {max(num_rows, 1)}")
    slot = F.expr(
        f"position - (shard * {num_rows} + {num_shards - 1}) div {num_shards}"
    )
    sharded_doc = (
        F.col("doc")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return (
        shuffled.withColumn("shard", shard)
        .select(sharded_doc.alias("doc"))
        .select("doc.*")
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the shuffled rows to a new directory, partitioned as ``shard=N``, and read them back.

    Each task writes one Parquet file per shard that its buckets overlap. Reading a shard's files
    in part-number order yields its rows in slot order.
    """
    shuffled = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(output_dir)


def assign_random_buckets(
    records: DataFrame, seed: int, bucket_bytes: int, at_least: int = 1
) -> tuple[DataFrame, int, int]:
    """Return the keyed records with a random ``bucket``, the bucket count and the row count."""
    num_rows, total_bytes = records.agg(F.count("*"), size_in_bytes(records)).first()
    num_buckets = max(at_least, math.ceil(total_bytes / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "key"), num_buckets).cast("int")
    return (
        with_small_arrow_batches(records).withColumn("bucket", bucket),
        num_buckets,
        num_rows,
    )


def map_buckets(
    bucketed: DataFrame,
    num_buckets: int,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the rows of each non-empty bucket, in bucket order.

    When a task has several buckets, Spark sorts its rows, spilling to disk if needed, so the task
    holds only one bucket in memory at a time.
    """
    num_tasks = min(num_buckets, MAX_BUCKET_TASKS.of(bucketed.sparkSession))
    partitioned = bucketed.repartitionById(
        num_tasks, F.expr(f"int(bigint(bucket) * {num_tasks} div {num_buckets})")
    )
    if num_tasks < num_buckets:
        partitioned = partitioned.sortWithinPartitions("bucket")

    def apply_per_bucket(batches: Batches) -> Batches:
        for _, bucket_batches in groupby(
            _split_batches_by_bucket(batches), lambda batch: batch["bucket"][0].as_py()
        ):
            yield from func(bucket_batches)

    return partitioned.mapInArrow(apply_per_bucket, schema)


def argsort_by_key(bucket: pa.Table) -> np.ndarray:
    """Return the indices that sort a bucket by key, giving an order independent of the input order."""
    keys = pa.Table.from_struct_array(bucket["key"])
    return pc.sort_indices(
        keys, [("id", "ascending"), ("copy", "ascending")]
    ).to_numpy()


def fisher_yates_shuffle(items: list, rng: np.random.Generator) -> list:
    """Shuffle in place by swapping each index ``i`` with one drawn uniformly from ``[0, i]``."""
    for i, j in enumerate(rng.integers(np.arange(len(items)) + 1).tolist()):
        items[i], items[j] = items[j], items[i]
    return items


def _split_batches_by_bucket(batches: Batches) -> Batches:
    for batch in batches:
        starts = np.flatnonzero(
            np.diff(batch["bucket"].to_numpy(), prepend=-1)
        ).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _shuffle_bucket(batches: Batches, seed: int) -> Batches:
    bucket = pa.Table.from_batches(batches)
    rng = np.random.default_rng([seed % 2**64, bucket["bucket"][0].as_py()])
    permutation = fisher_yates_shuffle(argsort_by_key(bucket).tolist(), rng)
    positions = bucket["start"][0].as_py() + np.arange(len(permutation))
    docs = bucket["doc"].combine_chunks()
    for offset in range(0, len(permutation), _ROWS_PER_BATCH):
        rows = slice(offset, offset + _ROWS_PER_BATCH)
        yield pa.record_batch(
            {"doc": docs.take(permutation[rows]), "position": positions[rows]}
        )
