"""Test keyed tables against a dict reference model, and incremental refresh of derived tables."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.building import at, create_df, append_table_file, write
from tests.comparing import bag
from trendlens.plans.upkeep import (
    refresh_totals,
    upsert_columns,
    upsert_earliest,
    upsert_latest,
)
from trendlens.schemas import SNAPSHOT_SCHEMA
from trendlens.sources import files, keyed_table
from trendlens.sources.keyed_table import KeyedTable
from trendlens.sources.tables import stream_landed
from trendlens.streaming.repos import follow_cohort_totals

COLUMNS = "id BIGINT, language STRING, stars BIGINT"


@pytest.fixture
def store(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "store", StructType.fromDDL(COLUMNS), ["id"])


@pytest.fixture
def batch(spark):
    return lambda *rows: create_df(spark, COLUMNS, rows)


def test_new_table_is_empty(store):
    assert (store.version(), bag(store.read()), store.last_change()) == (0, [], None)


@pytest.mark.parametrize("size", [5, 20_000], ids=["base rewritten", "patches merged"])
def test_upserts_and_deletes_match_dict_model(spark, store, batch, monkeypatch, size):
    monkeypatch.setattr(keyed_table, "MAX_PATCHES", 2)
    rng = random.Random(size)
    model = {id: (id, "Go", id) for id in range(size)}
    store.replace(batch(*model.values()))
    history = [sorted(model.values())]
    for _ in range(6):
        ids = rng.sample(range(8), 4)
        changes = [(id, None, rng.randrange(9), rng.random() < 0.3) for id in ids]
        store.upsert(
            create_df(spark, f"{COLUMNS}, withdrawn BOOLEAN", changes).coalesce(1)
        )
        for *row, is_deleted in changes:
            model[row[0]] = None if is_deleted else tuple(row)
        history.append(sorted(filter(None, model.values())))
    assert [bag(store.read(version)) for version in range(1, 8)] == history


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(store, batch):
    store.replace(batch((1, "Go", 1)))
    updates_df = batch((1, "Go", 2), (2, "Go", 3)).repartition(2)
    failing_expr = F.when(F.col("id") == 2, F.raise_error("lost")).otherwise(
        F.col("stars")
    )
    with pytest.raises(SparkRuntimeException):
        store.upsert(updates_df.withColumn("stars", failing_expr))
    snapshot_df = store.read()
    store.upsert(updates_df)
    assert bag(snapshot_df) == [(1, "Go", 1)]
    assert (store.version(), bag(store.read())) == (2, [(1, "Go", 2), (2, "Go", 3)])


def test_upsert_writes_only_batch_rows(spark, store, batch, tmp_path):
    store.replace(batch(*[(id, "Go", 0) for id in range(100)]))
    store.upsert(batch((1, "C", 5), (200, "C", 6)))
    assert spark.read.parquet(f"{tmp_path}/store/*-patch-*").count() == 2
    assert list(map(bag, store.last_change())) == [
        [(1, "Go", 0)],
        [(1, "C", 5), (200, "C", 6)],
    ]


def test_compaction_preserves_rows_and_leaves_old_directories_unused(
    store, batch, tmp_path
):
    store.replace(batch((1, "Go", 1)))
    store.upsert(batch((2, "Go", 2)))
    old_dirs = set(map(str, (tmp_path / "store").iterdir()))
    store.compact()
    store.upsert(batch((1, "C", 3)))
    assert bag(store.read()) == [(1, "C", 3), (2, "Go", 2)]
    assert set(store.unused_folders()) == old_dirs


@pytest.mark.usefixtures("as_if_huge")
def test_large_base_is_bucketed_once_and_joined_without_shuffle(
    spark, batch, tmp_path, capsys
):
    root = tmp_path / "it's large"
    store = KeyedTable(spark, root, StructType.fromDDL(COLUMNS), ["id"])
    store.replace(batch(*[(id, "Go", id) for id in range(3000)]))
    for id in (0, 3000):
        upsert_latest(store, batch((id, "C", 5), (9, "late", 1)), ["stars"])
    assert bag(store.read().filter("language != 'Go'")) == [(0, "C", 5), (3000, "C", 5)]
    assert store.read().count() == 3001
    assert len(list(root.glob("*-base-*"))) == 2
    assert spark.catalog.listTables() == []

    store.rows_for(batch((1, None, None))).explain()
    plan_above_scan, _ = capsys.readouterr().out.split("Bucketed: true")
    assert "SortMergeJoin" in plan_above_scan
    assert "Exchange" not in plan_above_scan


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("first_write", [KeyedTable.seed, KeyedTable.upsert])
def test_large_table_is_written_once_and_small_batch_prunes_buckets(
    store, batch, tmp_path, capsys, configure, first_write
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    first_write(store, batch(*[(id, "Go", id) for id in range(3000)]))
    store.rows_for(batch((7, None, None))).explain()
    assert re.search(
        r"EqualTo\(id,7\).*SelectedBucketsCount: 1 out of", capsys.readouterr().out
    )
    upsert_latest(store, batch((7, "C", 8)), ["stars"])
    assert bag(store.read().filter("language = 'C'")) == [(7, "C", 8)]
    assert len(list(tmp_path.glob("store/*-base-*"))) == 1


def test_lookup_with_many_keys_pushes_down_range_filter(
    store, batch, monkeypatch, capsys
):
    monkeypatch.setattr(keyed_table, "LISTED_KEYS", 1)
    store.seed(batch(*[(id, "Go", 0) for id in range(100)]))
    matched_df = store.rows_for(batch((40, None, None), (42, None, None)))
    matched_df.explain()
    assert (
        "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in capsys.readouterr().out
    )
    assert bag(matched_df, "id") == [(40,), (42,)]


def test_small_batch_filters_excluded_keys_before_shuffle(
    spark, store, batch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    row_count = spark.sparkContext.accumulator(0)
    count_udf = F.udf(lambda id: row_count.add(1) or True, "boolean")
    # Spark evaluates this filter after pushed-down predicates and before any shuffle.
    excluded_df = spark.range(5000).filter(count_udf("id"))
    upsert_earliest(
        store,
        batch((3, "known", 0), (9000, "new", 0)),
        ["stars"],
        excluding=excluded_df,
    )
    assert bag(store.read()) == [(9000, "new", 0)] and row_count.value < 5


def test_stream_lists_each_table_directory_once_per_batch(spark, tmp_path, monkeypatch):
    for id in range(3):
        landing = append_table_file(
            tmp_path, "repo_snapshots", [write(id, id, at(days=id))]
        )
    paths, list_names = [], files.list_names
    monkeypatch.setattr(
        files, "list_names", lambda *args: paths.append(args[1]) or list_names(*args)
    )
    snapshots = stream_landed(spark, landing, SNAPSHOT_SCHEMA, files_per_batch=1)
    follow_cohort_totals(snapshots, str(tmp_path / "job")).query.awaitTermination()
    assert list(Counter(paths).values()) == [3, 3]


def test_upsert_rejects_non_increasing_version(store, batch):
    store.replace(batch(), version=5)
    with pytest.raises(ValueError, match="at version 5"):
        store.upsert(batch(), version=5)


@pytest.mark.usefixtures("at_either_size")
def test_partial_upsert_writes_nulls_and_preserves_other_columns(spark, store, batch):
    store.replace(batch((1, "Go", 1), (2, "Go", None), (3, "C", 3)))
    partial_df = create_df(
        spark, "id BIGINT, stars BIGINT", [(1, None), (2, None), (4, 4)]
    )
    actions = bag(upsert_columns(store, partial_df))
    assert actions == [(1, "updated"), (2, "unchanged"), (4, "inserted")]
    assert bag(upsert_columns(store, partial_df), "action") == [("unchanged",)] * 3
    assert bag(store.read()) == [
        (1, "Go", None),
        (2, "Go", None),
        (3, "C", 3),
        (4, None, 4),
    ]


def test_upsert_latest_ignores_stale_rows(store, batch):
    upsert_latest(store, batch((1, "new", 5), (1, "old", 4), (2, "old", 1)), ["stars"])
    upsert_latest(store, batch((1, "late", 3), (2, None, 2)), ["stars"])
    assert bag(store.read()) == [(1, "new", 5), (2, None, 2)]


def test_refresh_totals_matches_source_even_after_missed_version(
    spark, store, batch, tmp_path
):
    schema = StructType.fromDDL("language STRING, count BIGINT")
    totals = KeyedTable(spark, tmp_path / "totals", schema, ["language"])

    def refresh_and_verify():
        refresh_totals(totals, store, lambda repos: repos.groupBy("language").count())
        assert dict(bag(totals.read())) == Counter(
            language for _, language, _ in bag(store.read())
        )

    store.replace(batch((1, "Go", 0), (2, "C", 0)))
    refresh_and_verify()
    store.upsert(batch((2, "Go", 0), (3, "Zig", 0)))
    refresh_and_verify()
    refresh_and_verify()
    store.upsert(batch((1, "C", 0)))
    store.upsert(batch((3, "C", 0)))
    refresh_and_verify()
