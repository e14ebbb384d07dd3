"""Tests for the analysis job, the feeds that read its output, and the end-to-end refresh."""

import json

import pytest
from pyspark import TaskContext

from tests.building import cell, append_table_file, page, repo, table
from tests.comparing import query_duckdb, bag, rows
from trendlens.dashboard import feeds
from trendlens.exports.queries import unpack_export
from trendlens.exports.sql import RECORDS
from trendlens.plans import queries, refresh
from trendlens.plans.analyze import analyze_export, publish_results
from trendlens.plans.ingest import COMPACT, DETAILED, RepoStore
from trendlens.plans.sql import replace_repos_source
from trendlens.sources.tables import read_table
from trendlens.trends import sql
from trendlens.trends.results import LENIENT_PROFILE, STRICT_PROFILE


def read_stored_rows(result_dir):
    content = b"".join(
        part.read_bytes() for part in sorted(result_dir.glob("part-*.json"))
    )
    return [tuple(json.loads(line).values()) for line in content.splitlines()], len(
        content
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("profile", "suffix"), [(LENIENT_PROFILE, ""), (STRICT_PROFILE, "_STRICT")]
)
def test_output_matches_reference_sql_in_order(
    spark, awkward_dir, tmp_path, profile, suffix
):
    analysis = analyze_export(
        spark, unpack_export(spark, awkward_dir), str(tmp_path), profile
    )
    count_sql = f"SELECT count(*), count(language || created_year) FROM {RECORDS}"
    [counts] = query_duckdb(awkward_dir, count_sql)
    assert (analysis.records_loaded, analysis.records_in_cohorts) == counts
    assert [row[0] for row in rows(analysis.manifest)] == list(profile)
    for name, row_count, control_total, size_bytes in rows(analysis.manifest):
        statement = getattr(sql, name.upper() + suffix)
        expected = query_duckdb(awkward_dir, replace_repos_source(RECORDS, statement))
        col_idx = profile[name].schema.names.index(profile[name].control)
        assert read_stored_rows(tmp_path / name) == (expected, size_bytes)
        assert row_count == len(expected) > 5
        assert control_total == pytest.approx(
            sum(row[col_idx] or 0 for row in expected), rel=1e-12
        )
        assert rows(analysis.preview(name, 5)) == expected[:5]


@pytest.mark.parametrize(
    "query", [queries.analyze_export, queries.analyze_export_strict]
)
def test_empty_export_produces_complete_manifest(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == [
        (name, 0, 0, 0) for name in LENIENT_PROFILE
    ]


def test_rerun_overwrites_all_results(spark, tmp_path):
    export_path = tmp_path / "repos.json"
    results_dir = tmp_path / "results"
    export_path.write_text(
        '{"id":1,"language":"Go","created_year":2020,"topics":["a"]}\n' * 1200
    )
    analyze_export(spark, export_path, results_dir)
    assert rows(feeds.summary(spark, results_dir)) == [
        ("1,200", 1, "2020 – 2020", "Go")
    ]
    export_path.write_text("nothing to export\n")
    analyze_export(spark, export_path, results_dir)
    assert [read_stored_rows(results_dir / name) for name in LENIENT_PROFILE] == [
        ([], 0)
    ] * 7


def test_task_retries_do_not_double_count(spark, awkward_dir, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    repos = read_table(spark, awkward_dir, "repos")
    baseline = publish_results(repos, tmp_path / "steady")
    retried = publish_results(
        repos.mapInArrow(fail_first_attempt, repos.schema), tmp_path / "retried"
    )
    assert rows(retried) == rows(baseline)


def test_dashboard_is_empty_before_first_analysis(spark, tmp_path):
    assert rows(feeds.summary(spark, tmp_path / "missing")) == [("0", 0, "N/A", "N/A")]
    assert rows(feeds.all_feeds(spark, tmp_path / "missing")) == []


def test_feed_uses_fallback_keys_and_skips_malformed_lines(spark, tmp_path):
    (tmp_path / "market_share").mkdir()
    # Synthetic data simulating truncated output from an older, interrupted analysis run.
    (tmp_path / "market_share" / "shares.json").write_text(
        '{"language":"Go","year":2020,"share_pct":30}\n\n'
        '{"language":"C","year":2020,"share_pct":10,"share_pct_stars":50}\n'
        '{"language":"Ada","year":2020}\n{"language":"Zig"}\n{"language":"Ru'
    )
    actual = rows(feeds.read_feed(spark, tmp_path, "market_share"), "language")
    assert actual == [("Zig",), ("C",), ("Go",), ("Ada",)]


@pytest.mark.parametrize("stage", ["export_for_analysis", "analyze_export", "summary"])
def test_refresh_can_be_rerun_after_failure_at_any_stage(
    spark, tmp_path, monkeypatch, stage
):
    landing = append_table_file(
        tmp_path, "search_pages", [page(1, 1, [{"id": 1}, {"id": 2}])]
    )
    grid = append_table_file(tmp_path, "search_grid", [cell()])
    paths = landing, grid, tmp_path / "store", tmp_path / "output"

    def fail_stage(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, stage, fail_stage)
        refresh.refresh(spark, *paths)
    updated_repo = {"id": 2, "language": "C", "stargazers_count": 4}
    append_table_file(tmp_path, "search_pages", [page(2, 2, [updated_repo])])
    result = refresh.refresh(spark, *paths)
    assert rows(result.summary) == [("2", 2, "2020 – 2020", "C")]
    assert bag(result.cohort_overview()) == [
        ("C", 2020, 1, 4, None, 100.0),
        ("Go", 2020, 1, 0, None, 0.0),
    ]


def test_refresh_counts_store_without_extra_scan(spark, tmp_path, task_totals):
    landing = append_table_file(
        tmp_path, "search_pages", [page(1, 1, [{"id": 1}, {"id": 5000}])]
    )
    grid = append_table_file(tmp_path, "search_grid", [cell()])
    store_dir = tmp_path / "store"
    RepoStore(spark, store_dir).seed(
        table(spark, "repos", [*map(repo, range(1000))]).coalesce(1)
    )
    with task_totals() as metrics:
        result = refresh.refresh(spark, landing, grid, store_dir, tmp_path / "output")
    assert result.load.store_size == result.analysis.records_loaded == 1001
    # Three scans: stored keys for the upsert, the store for the export, the export for analysis.
    assert metrics["rows_read"] // 1000 == 3


def test_refresh_counts_store_with_null_and_duplicate_ids(
    spark, tmp_path, at_either_size
):
    undated_page = page(
        1, 1, [{"id": 1, "stargazers_count": 7}, {}, {"id": 3}], fetched_at=None
    )
    landing = append_table_file(tmp_path, "search_pages", [undated_page, undated_page])
    grid = append_table_file(tmp_path, "search_grid", [cell()])
    store_dir = tmp_path / "store"
    seed_rows = [repo(repo_id, stars=100) for repo_id in (None, None, 1, 1, 2, 2)]
    RepoStore(spark, store_dir).seed(table(spark, "repos", seed_rows))
    result = refresh.refresh(spark, landing, grid, store_dir, tmp_path / "output")
    assert (result.load.written, result.load.without_id, result.load.store_size) == (
        2,
        1,
        7,
    )
    assert bag(result.cohort_overview()) == [("Go", 2020, 7, 414, None, 100.0)]


@pytest.mark.parametrize(
    "crawler", [COMPACT, DETAILED], ids=lambda crawler: crawler.name
)
def test_refresh_without_responses_leaves_store_empty(spark, tmp_path, crawler):
    inputs = append_table_file(tmp_path, "search_pages", []), append_table_file(
        tmp_path, "search_grid", []
    )
    result = refresh.refresh(
        spark, *inputs, tmp_path / "store", tmp_path / "output", crawler
    )
    assert (result.load.store_size, bag(result.cohort_overview())) == (0, [])
