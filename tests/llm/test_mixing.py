"""Tests for temperature-based source mixing."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import bag, rows
from tests.llm.samples import doc, documents, has_clashing_columns, words
from trendlens.llm.mixing import mix_sources, solve_exponent

SIZES = np.array([9000.0, 900.0, 50.0])
COUNTS = np.array([1.0, 1.0, 2.0])


def weights(exponent):
    powers = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return powers / powers.sum()


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["hot"] * 1500 + ["warm"] * 400 + [None] * 100
    return documents(
        spark, [doc(n, "w " * (n % 19), source=src) for n, src in enumerate(sources)]
    )


def test_exponent_meets_target_entropy():
    probs = weights(solve_exponent(SIZES, COUNTS, 1.5, 1000, 10_000))
    assert -(probs * np.log2(probs)).sum() == pytest.approx(1.5)


def test_max_epochs_takes_precedence_over_target_entropy():
    probs = weights(solve_exponent(SIZES, COUNTS, 1.5, 3, 10_000))
    assert 2.999 < probs[-1] * 10_000 / 50 <= 3


def test_infeasible_targets_clamp_exponent_or_raise():
    assert solve_exponent(SIZES, COUNTS, 0.1, 4, 10_000) == 1
    assert solve_exponent(SIZES, COUNTS, 9, 1000, 10_000) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent(SIZES, COUNTS, None, 2, 30_000)


def test_samples_each_source_by_epoch_to_meet_token_budget(skewed, at_either_size):
    mixture = mix_sources(skewed, blocks=8)
    sampled = rows(mixture.docs, "source", "doc_id", "text", "epoch", "progress")
    assert 0 < mixture.exponent < 1
    for source, tokens, weight, budget in rows(mixture.sources):
        source_rows = [row for row in sampled if row[0] == source]
        assert (
            abs(sum(len(words(row[2])) + 1 for row in source_rows) - budget) <= 19 / 2
        )
        assert budget == round(weight * 19_965) and budget <= 4 * tokens
        doc_counts = Counter(row[1] for row in source_rows)
        assert set(doc_counts.values()) <= {budget // tokens, budget // tokens + 1}
        assert len({(row[1], row[3]) for row in source_rows}) == len(source_rows)
        assert np.mean([row[4] for row in source_rows]) == pytest.approx(0.45, abs=0.1)


def test_sampling_depends_on_seed_not_partitioning(skewed):
    sampled = bag(mix_sources(skewed).docs)
    assert bag(mix_sources(skewed.repartition(7)).docs) == sampled
    assert bag(mix_sources(skewed, seed=1).docs) != sampled


def test_downsamples_without_replacement_using_custom_token_counts(skewed):
    kwargs = {"total_tokens": 450, "max_epochs": 1, "tokens": lambda row: F.lit(1)}
    sampled = rows(
        mix_sources(skewed, target_entropy=2, **kwargs).docs, "doc_id", "source"
    )
    assert len(set(sampled)) == len(sampled) == pytest.approx(450, abs=1)
    assert sum(source is None for _, source in sampled) == 100


def test_edge_case_rows_appear_once_per_epoch(odd_docs, odd_rows):
    total_tokens = sum(len(words(row["text"])) + 1 for row in odd_rows)
    docs = odd_docs.withColumn("epoch", F.lit("stale"))
    sampled_df = mix_sources(docs, target_entropy=0, total_tokens=2 * total_tokens).docs
    expected = Counter(
        (row["doc_id"], row["text"], epoch) for row in odd_rows for epoch in (0, 1)
    )
    assert Counter(rows(sampled_df, "doc_id", "text", "epoch")) == expected
    assert has_clashing_columns(sampled_df)


def test_equal_sized_sources_are_unchanged(spark):
    docs = documents(spark, [doc(n, "a b", source=str(n % 3)) for n in range(30)])
    assert bag(mix_sources(docs).docs, *docs.columns) == bag(docs)


def test_empty_input(no_docs):
    assert rows(mix_sources(no_docs).docs) == []
