"""Tests for SimHash fingerprints, Golay keys and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.building import create_df
from tests.comparing import bag, rows
from tests.llm.samples import (
    documents,
    has_clashing_columns,
    ascii_lower,
    make_documents,
    generate_text,
    read_rows,
    words,
)
from trendlens.llm.golay import error_patterns, find_nearby_codewords
from trendlens.llm.queries import near_duplicates
from trendlens.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)


def plain_simhash(text, size=3):
    tokens = words(ascii_lower(text))
    shingles = (
        [tokens[i : i + size] for i in range(max(len(tokens) - size + 1, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def test_golay_code_is_perfect_and_single_bit_flips_share_a_key():
    patterns = error_patterns()
    assert np.bincount(np.bitwise_count(patterns[:, 0])).tolist() == [1, 23, 253, 1771]
    assert set((patterns >= 0).sum(axis=1)) == {1, 6}
    # The Golay code is linear, so testing one word per syndrome covers all words.
    representatives = np.arange(2048) | 0b101101 << 14
    keys = find_nearby_codewords(representatives, patterns)
    for bit in range(23):
        assert (
            (find_nearby_codewords(representatives ^ 1 << bit, patterns)[:, :1] == keys)
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("size", [1, 3])
def test_simhash_matches_reference_on_edge_case_rows(odd_docs, size):
    for text, actual in rows(odd_docs, "text", simhash("text", size)):
        assert actual % 2**64 == plain_simhash(text, size)


def test_detects_all_one_and_two_bit_flips(spark):
    rng = random.Random(3)
    masks = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    pairs = [
        sorted(map(signed, (base := rng.getrandbits(64), base ^ mask)))
        for mask in masks
    ]
    df = create_df(
        spark, "fingerprint long", [(value,) for pair in pairs for value in pair]
    )
    assert set(rows(find_near_duplicate_edges(df))) == set(map(tuple, pairs))


@pytest.mark.parametrize("distance, crowd", [(2, 1000), (2, 3), (2, 0), (1, 3), (0, 3)])
def test_edges_yield_same_components_as_brute_force(spark, distance, crowd):
    rng, values = random.Random(distance), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(250):
            bits = rng.sample(range(0, 64, 3), rng.randint(2, 5))
            values.add(signed(centre ^ sum(1 << bit for bit in bits)))
    df = create_df(spark, "fingerprint long", [(value,) for value in values])
    expected = reference_connected_components(
        values, find_pairs_within_distance({value: value for value in values}, distance)
    )
    assert (
        reference_connected_components(
            values, rows(find_near_duplicate_edges(df, distance, crowd))
        )
        == expected
    )


def test_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: plain_simhash(row["text"]) for row in read_rows(sample_dir)
    }
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fp:016x}", component_ids[doc_id])
        for doc_id, fp in sorted(fingerprints.items())
    ]
    assert bag(near_duplicates(spark, sample_dir)) == expected


def test_keeps_one_document_per_group_with_many_near_duplicates(spark, as_if_huge):
    base = generate_text("base", 1500)
    texts = [f"{base} note {n} of {n % 7}" for n in range(120)] + [
        generate_text(n) for n in range(20)
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    expected_ids = sorted(
        set(
            reference_connected_components(
                fingerprints, find_pairs_within_distance(fingerprints, 2)
            ).values()
        )
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, make_documents(texts)), crowd=4
    )
    assert [doc_id for (doc_id,) in bag(deduplicated_df, "doc_id")] == expected_ids
    assert len(expected_ids) < 25 < len(set(fingerprints.values()))


def test_edge_case_rows(odd_docs, odd_rows):
    groups = bag(near_duplicate_groups(odd_docs), "doc_id", "component_id")
    assert len(groups) == len(odd_rows)
    assert [pair for pair in groups if pair[0] != pair[1]] == [(2, 1), (3, 1), (10, -9)]
    deduplicated_df = drop_near_duplicates(odd_docs)
    ids = [doc_id for (doc_id,) in bag(deduplicated_df, "doc_id")]
    assert ids == [None, None, -9, 1, 4, 5, 6, 7, 8, 11, 12, 12, 2**63 - 2]
    assert (
        has_clashing_columns(deduplicated_df)
        and deduplicated_df.columns == odd_docs.columns
    )


def test_empty_input_and_unsupported_max_distance(no_docs):
    assert (
        rows(near_duplicate_groups(no_docs))
        == rows(drop_near_duplicates(no_docs))
        == []
    )
    with pytest.raises(ValueError, match="2 bits"):
        near_duplicate_groups(no_docs, max_distance=3)
