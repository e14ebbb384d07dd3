"""Tests for external shuffling and sharding."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparing import bag, rows
from tests.llm.samples import doc, documents, has_clashing_columns, make_documents
from trendlens.llm.corpus import wrap_with_unique_key
from trendlens.llm.queries import shuffled_shards
from trendlens.llm.sharding import (
    MAX_BUCKET_TASKS,
    fisher_yates_shuffle,
    assign_random_buckets,
    shuffle_into_shards,
    write_shards,
)


@pytest.fixture(scope="module")
def many(spark):
    return documents(spark, make_documents(f"text {i}" for i in range(2003)))


def assert_balanced_and_contiguous(positions, n_shards):
    sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (i, slot) for i in range(n_shards) for slot in range(sizes[i])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates_shuffle([0, 1, 2], rng)) for _ in range(12_000))
    assert list(counts.values()) == pytest.approx([2000] * 6, rel=0.07)


def test_shards_are_balanced_and_shuffled(many):
    sharded = bag(
        shuffle_into_shards(many, 8, bucket_bytes=15_000), "shard", "slot", "doc_id"
    )
    assert_balanced_and_contiguous([row[:2] for row in sharded], 8)
    doc_ids = np.array([row[2] for row in sharded])
    assert sorted(doc_ids) == list(range(2003))
    assert abs(np.corrcoef(doc_ids, np.arange(2003))[0, 1]) < 0.08
    assert np.mean(np.diff(doc_ids) > 0) == pytest.approx(0.5, abs=0.03)


def test_shuffle_order_depends_on_seed_not_partitioning(many, at_either_size):
    sharded = bag(shuffle_into_shards(many, 3))
    assert bag(shuffle_into_shards(many.repartition(5), 3)) == sharded
    assert bag(shuffle_into_shards(many, 3, seed=-1)) != sharded


def test_task_can_process_multiple_buckets(many, configure):
    expected = rows(shuffle_into_shards(many, 3, bucket_bytes=5_000))
    configure(
        {
            MAX_BUCKET_TASKS.setting: "2",
            "spark.sql.execution.arrow.maxBytesPerBatch": "3000",
        }
    )
    result = shuffle_into_shards(many, 3, bucket_bytes=5_000)
    assert rows(result) == expected
    assert set(rows(result.select(F.spark_partition_id()))) == {(0,), (1,)}


def test_duplicate_rows_do_not_skew_buckets(spark):
    bucketed_df, n_buckets, _ = assign_random_buckets(
        wrap_with_unique_key(documents(spark, [doc(1, "same")] * 1500)), 0, 20_000
    )
    sizes = [size for _, size in rows(bucketed_df.groupBy("bucket").count())]
    assert len(sizes) == n_buckets > 5 and max(sizes) < 1.3 * 1500 / n_buckets


@pytest.mark.parametrize("tasks", [4, MAX_BUCKET_TASKS.default])
def test_shard_files_are_written_in_slot_order(many, tmp_path, configure, tasks):
    configure({MAX_BUCKET_TASKS.setting: str(tasks)})
    output_dir = tmp_path / "shards"
    assert write_shards(many, str(output_dir), 3, bucket_bytes=30_000).count() == 2003
    for shard in range(3):
        parts = sorted((output_dir / f"shard={shard}").glob("part-*"))
        slots = [
            slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
        ]
        assert len(parts) > 1 and slots == list(range(len(slots)))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(many, str(output_dir), 3)


def test_assigns_slot_to_every_edge_case_row(odd_docs):
    result = shuffle_into_shards(odd_docs.withColumn("shard", F.lit("stale")), 20)
    assert_balanced_and_contiguous(rows(result, "shard", "slot"), 20)
    assert bag(result, "doc_id", "text", "source") == bag(
        odd_docs, "doc_id", "text", "source"
    )
    assert has_clashing_columns(result)


def test_shard_report_is_computed_from_written_text(spark, odd_dir):
    by_id = {
        row[0]: row[1:]
        for row in rows(shuffled_shards(spark, odd_dir).drop("shard", "slot"))
    }
    assert by_id[1] == by_id[2] == (1, 0, "rows", None)
    assert by_id[4] == (4, 0x7A6C86F1, "rows", None)


def test_empty_input(no_docs, tmp_path):
    assert rows(write_shards(no_docs, str(tmp_path / "shards"), 4)) == []
