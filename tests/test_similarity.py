"""Tests for set similarity and co-occurrence against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.building import create_df
from tests.comparing import query_duckdb, bag, rows
from trendlens.operators import similarity, similarity_task
from trendlens.operators.itemsets import find_frequent_itemsets, count_frequent_pairs
from trendlens.operators.similarity import find_top_k_similar
from trendlens.topics import queries


def sets_to_df(spark, sets):
    records = [(id, sorted(items)) for id, items in sets.items()]
    return create_df(spark, "id BIGINT, items ARRAY<STRING>", records)


def generate_skewed_sets(num_sets, vocabulary_size, sizes):
    """Generate random sets in which the first few items are far more frequent than the rest."""
    rng = random.Random(num_sets)
    items = [f"t{i}" for i in range(vocabulary_size)]
    weights = [1 / (1 + i) for i in range(vocabulary_size)]
    return [
        set(rng.choices(items, weights, k=rng.choice(sizes))) for _ in range(num_sets)
    ]


def jaccard(a, b):
    return len(a & b) / len(a | b)


def assert_top_k_neighbours(result_df, sets, k=5, min_similarity=0.5):
    neighbours = defaultdict(dict)
    for id, other_id, score in rows(result_df):
        assert other_id != id and other_id not in neighbours[id]
        assert score == jaccard(sets[id], sets[other_id])
        neighbours[id][other_id] = score
    for id, items in sets.items():
        scores = (jaccard(items, sets[other_id]) for other_id in sets if other_id != id)
        expected = sorted(
            (score for score in scores if score >= min_similarity), reverse=True
        )[:k]
        assert sorted(neighbours[id].values(), reverse=True) == expected


def subset_counts(sets, sizes, min_count):
    counts = Counter(
        c for items in sets for n in sizes for c in combinations(sorted(items), n)
    )
    return sorted(
        (subset, count) for subset, count in counts.items() if count >= min_count
    )


@pytest.mark.usefixtures("at_either_size")
def test_top_k_is_exact_with_skewed_items_and_duplicate_sets(spark):
    sets = dict(
        enumerate(
            generate_skewed_sets(400, 30, [1, 2, 3, 4, 6, 9])
            + [{"t0", "t1", "t2"}] * 200
        )
    )
    assert_top_k_neighbours(find_top_k_similar(sets_to_df(spark, sets), 5, 0.5), sets)


@pytest.mark.parametrize(("k", "least"), [(1, 0.3), (3, 0.75)])
def test_top_k_is_exact_when_groups_are_split(spark, configure, monkeypatch, k, least):
    configure({"spark.trendlens.hotKeyRows": "60"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(similarity_task, "FEW_HOPEFUL", 1)
    monkeypatch.setattr(similarity_task, "PORTION", 50)
    sets = dict(enumerate(generate_skewed_sets(150, 12, [2, 5, 8])))
    assert_top_k_neighbours(
        find_top_k_similar(sets_to_df(spark, sets), k, least), sets, k, least
    )


@pytest.mark.usefixtures("at_either_size")
def test_large_near_duplicate_sets_do_not_trigger_deep_search(spark):
    common_items = {f"core{i}" for i in range(90)}
    sets = {id: common_items | {f"own{id}", f"pair{id // 2}"} for id in range(80)}
    assert_top_k_neighbours(find_top_k_similar(sets_to_df(spark, sets), 5, 0.5), sets)


@pytest.mark.parametrize("hot_key_rows", ["100000", "500"])
def test_top_k_is_exact_for_dense_near_duplicate_sets(spark, configure, hot_key_rows):
    configure({"spark.trendlens.hotKeyRows": hot_key_rows})
    rng = random.Random(0)
    sets = {
        id: {f"t{i}" for i in range(20) if rng.random() < 0.85} for id in range(1200)
    }
    assert_top_k_neighbours(find_top_k_similar(sets_to_df(spark, sets), 5, 0.5), sets)


def test_skewed_groups_are_split_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MIN_SHARED_WORK", 1)
    probe_counts = Counter()
    original_split = similarity._share_out

    def spy_on_split(members_df):
        split_df = original_split(members_df)
        probe_counts.update(rows(split_df.filter("used = 1 AND bar < 1"), "group"))
        return split_df

    monkeypatch.setattr(similarity, "_share_out", spy_on_split)
    rng = random.Random(1)
    sets = {id: {f"t{i}" for i in range(14) if rng.random() < 0.8} for id in range(600)}
    assert_top_k_neighbours(find_top_k_similar(sets_to_df(spark, sets), 5, 0.5), sets)
    assert max(probe_counts.values()) < probe_counts.total() / 3


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_similar_repos_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    repo_topics = query_duckdb(
        data_dir, "SELECT id, topics FROM repos WHERE topics IS NOT NULL"
    )
    sets = {id: set(filter(None, topics)) for id, topics in repo_topics if any(topics)}
    assert_top_k_neighbours(queries.similar_repos(spark, data_dir), sets)


def test_pair_counts_include_large_sets(spark):
    large_sets = [
        {f"t{i}" for i in range(start, start + 90)} for start in (0, 3, 5, 80)
    ]
    sets = generate_skewed_sets(100, 20, [1, 3, 5]) + large_sets
    pairs_df = count_frequent_pairs(
        sets_to_df(spark, dict(enumerate(sets))), 3, longest=90
    )
    assert [((a, b), count) for a, b, count in bag(pairs_df)] == subset_counts(
        sets, [2], 3
    )


def test_frequent_itemsets_respect_max_size(spark):
    sets = generate_skewed_sets(200, 15, [2, 4, 7]) + [set("abcdefghijkl")] * 4
    itemsets_df = find_frequent_itemsets(sets_to_df(spark, dict(enumerate(sets))), 4, 3)
    assert [
        (tuple(items), count) for items, count in bag(itemsets_df)
    ] == subset_counts(sets, [2, 3], 4)
