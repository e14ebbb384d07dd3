"""Physical plan tests for column pruning, predicate pushdown, shuffles and JVM-only execution."""

import re

import pytest

from trendlens.catalog import all_queries
from trendlens.trends.results import LENIENT_PROFILE


@pytest.fixture
def plan(spark, sample_dir, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(name):
        all_queries()[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [name + suffix for name in LENIENT_PROFILE for suffix in ("", "_strict")]
)
def test_trend_query_uses_one_pruned_scan_without_joins_or_python_udfs(plan, name):
    plan_text = plan(name)
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan_text)
    assert "description" not in read_schema
    assert ("topics" in read_schema) == name.startswith("topic")
    assert not re.search(
        "Join|CartesianProduct|Python|Arrow|SinglePartition", plan_text
    )


def test_cohort_counts_use_predicate_pushdown_and_partial_aggregation(plan):
    plan_text = plan("lang_year_counts")
    assert "PushedFilters: [IsNotNull(language), IsNotNull(created_year)]" in plan_text
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_count", plan_text)


def test_top_repos_avoids_global_sort(plan):
    plan_text = plan("top_repos")
    assert "TakeOrderedAndProject" in plan_text
    assert "Exchange" not in plan_text


@pytest.mark.parametrize(
    "name", ["top_repos_per_cohort", "user_portfolios", "canonical_repos"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan(name)
    )


@pytest.mark.parametrize(
    "name", ["search_items", "normalize_detailed", "export_reconciliation"]
)
def test_json_is_parsed_once_and_before_any_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json") == 1
    assert "Exchange" not in plan_text.split("from_json")[1].split("FileScan")[0]


def test_window_over_writes_shuffles_once_without_hot_keys(plan):
    window_input_plan = plan("language_switches").split("Window [lag")[1]
    assert window_input_plan.count("Exchange") == 1


@pytest.mark.parametrize("name", ["cohort_owners", "heavy_topics", "repos_seen"])
def test_sketches_are_merged_by_shard_first(plan, name):
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan(f"approx_{name}"))
    assert "shard" in shuffles[-1] and "shard" not in shuffles[-2]
