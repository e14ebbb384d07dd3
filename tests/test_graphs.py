"""Compare graph algorithms with single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.building import create_df
from tests.comparing import query_duckdb, bag, rows
from trendlens.operators import components_task
from trendlens.operators.communities import communities
from trendlens.operators.components import connected_components
from trendlens.operators.pagerank import pagerank
from trendlens.topics import queries, sql

EDGE_SCHEMA = "src STRING, dst STRING, weight BIGINT"


def chain(prefix, length):
    return [(f"{prefix}{i}", f"{prefix}{i + 1}", 5) for i in range(length)]


def star(prefix, num_leaves):
    return [(f"{prefix}-hub", f"{prefix}{i}", 5 + i) for i in range(num_leaves)]


def clique(prefix, size):
    return [
        (f"{prefix}{i}", f"{prefix}{j}", 7) for i, j in combinations(range(size), 2)
    ]


def random_graph(prefix, num_nodes, num_edges):
    rng = random.Random(num_nodes)
    pairs = rng.sample(list(combinations(range(num_nodes), 2)), num_edges)
    return [
        (f"{prefix}{i}", f"{prefix}{j}", rng.choice([5, 5, 6, 40])) for i, j in pairs
    ]


GRAPH_CASES = {
    "chain": chain("c", 60),
    "ring of cliques": [edge for k in "abcdef" for edge in clique(k, 5)]
    + [(f"{a}0", f"{b}1", 5) for a, b in zip("abcdef", "bcdefa")],
    "mixed": star("s", 40)
    + random_graph("r", 60, 110)
    + chain("é", 1)
    + clique("𝔸", 3),
}


def topic_edges(data_dir):
    return query_duckdb(
        data_dir, f"SELECT topic_a, topic_b, together FROM ({sql.TOPIC_PAIRS})"
    )


def build_adjacency(edges):
    adj = defaultdict(Counter)
    for a, b, weight in edges:
        adj[a][b] += weight
        adj[b][a] += weight
    return adj


def reference_connected_components(edges):
    adj, component = build_adjacency(edges), {}
    for start in sorted(adj):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component:
                component[node] = start
                frontier.extend(adj[node])
    return component


def solve_pagerank(edges):
    adj = build_adjacency(edges)
    weights = np.array([[adj[a][b] for b in adj] for a in adj], dtype=float)
    system = np.eye(len(adj)) - 0.85 * weights / weights.sum(axis=0)
    return dict(zip(adj, np.linalg.solve(system, np.full(len(adj), 0.15 / len(adj)))))


def modularity(edges, community):
    total = sum(weight for _, _, weight in edges)
    volume = Counter()
    for a, b, weight in edges:
        volume[community[a]] += weight
        volume[community[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / total - sum(
        (vol / (2 * total)) ** 2 for vol in volume.values()
    )


def sequential_louvain(edges):
    adj = build_adjacency(edges)
    strength = {node: weights.total() for node, weights in adj.items()}
    community = {node: node for node in adj}
    volume = dict(strength)
    total = sum(strength.values())
    moved = True
    while moved:
        moved = False
        for node in sorted(adj):
            current = community[node]
            volume[current] -= strength[node]
            weights = Counter({current: 0})
            for neighbor, weight in adj[node].items():
                weights[community[neighbor]] += weight * (neighbor != node)
            best = max(
                weights, key=lambda c: weights[c] * total - strength[node] * volume[c]
            )
            volume[best] += strength[node]
            community[node], moved = best, moved or best != current
    if len(set(community.values())) == len(adj):
        return community
    merged = sequential_louvain(
        [(community[a], community[b], weight) for a, b, weight in edges]
    )
    return {node: merged[label] for node, label in community.items()}


def assert_pagerank_matches(result_df, edges):
    actual = rows(result_df)
    adj = build_adjacency(edges)
    scores = {node: score for node, _, score in actual}
    assert scores == pytest.approx(solve_pagerank(edges), rel=1e-3)
    assert sorted(row[:2] for row in actual) == sorted((n, adj[n].total()) for n in adj)


def assert_good_modularity(actual, edges):
    community = {node: label for node, label, _ in actual}
    component = reference_connected_components(edges)
    assert sorted(node for node, _, _ in actual) == sorted(component)
    for node, label, size in actual:
        members = [other for other in community if community[other] == label]
        assert (label, size, component[node]) == (
            min(members),
            len(members),
            component[label],
        )
    reference_modularity = modularity(edges, sequential_louvain(edges))
    assert modularity(edges, community) >= 0.9 * reference_modularity - 1e-12


@pytest.mark.usefixtures("at_either_size")
def test_connected_components_merges_long_chains_across_batches(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(components_task, "BATCHES_AT_ONCE", 2)
    edges = (
        chain("c", 300) + GRAPH_CASES["mixed"] + [("loop", "loop", 1), ("c1", "c0", 1)]
    )
    random.Random(0).shuffle(edges)
    component = reference_connected_components(edges)
    sizes = Counter(component.values())
    expected = sorted((node, label, sizes[label]) for node, label in component.items())
    assert bag(connected_components(create_df(spark, EDGE_SCHEMA, edges))) == expected


@pytest.mark.usefixtures("at_either_size")
def test_pagerank_matches_reference_on_hubs_chains_and_disconnected_components(spark):
    edges = GRAPH_CASES["mixed"] + GRAPH_CASES["chain"] + [("heavy", "heavier", 10**9)]
    assert_pagerank_matches(pagerank(create_df(spark, EDGE_SCHEMA, edges)), edges)


def test_topic_rank_matches_reference_on_sample_graph(spark, sample_dir):
    assert_pagerank_matches(
        queries.topic_rank(spark, sample_dir), topic_edges(sample_dir)
    )


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_community_modularity_is_close_to_sequential_louvain(spark, shape):
    assert_good_modularity(
        rows(communities(create_df(spark, EDGE_SCHEMA, GRAPH_CASES[shape]))),
        GRAPH_CASES[shape],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_communities_without_broadcasts(spark):
    edges = clique("a", 6) + clique("b", 4) + [("a0", "b0", 5)]
    result_df = communities(create_df(spark, EDGE_SCHEMA, edges))
    assert set(rows(result_df, "community", "community_size")) == {("a0", 6), ("b0", 4)}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_topic_community_modularity_is_close_to_sequential_louvain(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = rows(
        queries.topic_communities(spark, data_dir),
        "topic",
        "community",
        "community_size",
    )
    assert_good_modularity(actual, topic_edges(data_dir))


@pytest.mark.parametrize("query", [queries.topic_rank, queries.topic_communities])
def test_empty_graph_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
