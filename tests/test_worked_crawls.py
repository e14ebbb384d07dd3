"""Hand-computed test cases for crawl, export and account reports. Malformed input is synthetic."""

import json

import pytest
from pytest import approx

from tests.building import at, cell, numbered_lines, page, repo
from trendlens.accounts.queries import user_language_mix
from trendlens.crawl import queries as crawl
from trendlens.exports import queries as exports
from trendlens.plans import queries as plans


def items(*ids, **fields):
    return [{"id": id, **fields} for id in ids]


# Run 1 retries page 2 of Go, never gets page 3, and fetches C in between. Run 2 recrawls Go.
PAGES = [
    *[page(1, 1, items(1, 2, None, language="Go"))] * 2,
    page(2, 2, [], status=403),
    page(
        7,
        2,
        [],
        attempt=2,
        body=json.dumps({"total_count": 8, "items": items(2, language="C")}),
    ),
    page(8, 3, [], status=None, body=None),
    page(9, 4, [], body=json.dumps({"items": items(4, language="")})),
    page(
        10, 1, items(1, 5, language="C"), query_language="C", fetched_at=at(seconds=3)
    ),
    page(20, 1, items(2, 6, language="Go"), run_id=2),
    page(30, 1, [], run_id=3, body='{"items":[{"id":7}'),
]

LINES = [
    '{"id":1,"language":"Go","created_year":"2020.5","stars":3}',
    " \t",
    '{"id":"1","language":"","created_year":0,"stars":"1,200","topics":"a"}',
    '["id"]',
    '{"id":null,"language":"C"}',
    *['{"id":2,"language":"C","created_year":2019,"stars":0}'] * 2,
]


@pytest.fixture
def crawled(answer):
    grid = [cell(max_pages=5), cell(2, language="C")]
    return answer(
        search_pages=PAGES, search_grid=grid, repos=[repo(2), repo(9, stars=1)]
    )


@pytest.fixture
def exported(answer):
    stored_repos = [repo(1, stars=3), repo(2, "C", 2019, stars=0), repo(3)]
    return answer(repo_lines=numbered_lines(LINES), repos=stored_repos)


def test_search_items_deduplicates_requests_and_includes_any_page_number(crawled):
    assert crawled(
        crawl.search_items, "request_id", "position", "page", "total_count", "id"
    ) == [
        (1, 1, 1, 3, 1),
        (1, 2, 1, 3, 2),
        (1, 3, 1, 3, None),
        (7, 1, 2, 8, 2),
        (9, 1, 4, 0, 4),
        (10, 1, 1, 2, 1),
        (10, 2, 1, 2, 5),
        (20, 1, 1, 2, 2),
        (20, 2, 1, 2, 6),
    ]


def test_running_totals_are_ordered_by_request_time(crawled):
    assert crawled(crawl.ingest_progress) == [
        (1, 1, "compact", "Go", 2020, 1, 3, 2, 2, 2),
        (7, 1, "compact", "Go", 2020, 2, 1, 1, 3, 5),
        (10, 1, "compact", "C", 2020, 1, 2, 2, 2, 4),
        (20, 2, "compact", "Go", 2020, 1, 2, 2, 2, 2),
    ]


def test_distinct_repo_counts_are_not_additive_across_subtotals(crawled):
    assert crawled(crawl.ingest_totals) == [
        (1, "cohort", 2020, "C", 1, 2, 2, 2),
        (1, "cohort", 2020, "Go", 2, 4, 3, 2),
        (1, "run", None, None, 3, 6, 5, 3),
        (1, "year", 2020, None, 3, 6, 5, 3),
        (2, "cohort", 2020, "Go", 1, 2, 2, 2),
        (2, "run", None, None, 1, 2, 2, 2),
        (2, "year", 2020, None, 1, 2, 2, 2),
    ]


def test_store_growth_counts_only_new_ids(crawled):
    assert crawled(
        crawl.store_growth, "finished_at", "written", "inserted", "store_size"
    ) == [
        (at(seconds=3), 2, 1, 4),
        (at(seconds=7), 3, 1, 4),
        (at(seconds=20), 2, 1, 5),
    ]


def test_retry_outcomes_count_first_attempt_successes_recoveries_and_failures(crawled):
    assert crawled(crawl.retry_outcomes) == [
        (1, "compact", 5, 3, 1, 1, 2, 5),
        (2, "compact", 1, 1, 0, 0, 0, 0),
        (3, "compact", 1, 1, 0, 0, 0, 0),
    ]


def test_coverage_is_relative_to_max_reported_total(crawled):
    assert crawled(crawl.search_cap_coverage) == [
        (1, "compact", "C", 2020, 2, 2, 2, 0, 100),
        (1, "compact", "Go", 2020, 8, 5, 3, 1, 37.5),
        (2, "compact", "Go", 2020, 2, 2, 2, 0, 100),
    ]


def test_search_mismatches_report_different_or_missing_language(crawled):
    assert crawled(crawl.search_mismatches) == [
        ("compact", "Go", None, 1, approx(100 / 7)),
        ("compact", "Go", "C", 1, approx(100 / 7)),
    ]


def test_churn_skips_runs_with_no_items(crawled):
    assert crawled(crawl.run_churn) == [(2, "compact", "Go", 2020, 1, 1, 1, 2)]


def test_search_returns_loaded_records(answer):
    detailed_items = [
        {"id": 1, "created_at": "2020-12-31T23:59:59Z", "stargazers_count": None},
        {"id": 2, "created_at": "2020-01-01T00:00:00Z", "full_name": "bo/kit"},
        {"id": 3, "created_at": "2021-01-01T00:00:00Z"},
    ]
    run_query = answer(
        search_pages=[*PAGES, page(40, 1, detailed_items, crawler="detailed")],
        search_grid=[cell(), cell(2, "detailed")],
        repos=[repo(2, stars=50), repo(9, stars=1, name="ann/kit"), repo(10, "go")],
    )
    assert run_query(plans.load_and_search) == [
        (1, 1, "compact", 1, 2, None, 0, 4),
        (1, 2, "compact", 1, 3, None, 0, 4),
        (1, 6, "compact", 1, 4, None, 0, 4),
        (1, 9, "compact", 1, 1, "ann/kit", 1, 4),
        (2, 1, "detailed", 1, 2, None, None, 2),
        (2, 2, "detailed", 1, 1, "bo/kit", 0, 2),
    ]


def test_export_profile_lists_languages_in_first_seen_order(exported):
    fields = ["created_year", "id", "language", "stars", "topics"]
    assert exported(exports.profile_export) == [
        (5, fields, [0, 2019, 2020], ["Go", "", "C"])
    ]


def test_schema_drift_type_counts_sum_to_record_count_per_field(exported):
    assert exported(exports.export_schema_drift) == [
        ("created_year", "absent", 1, 50),
        ("created_year", "number", 3, 30),
        ("created_year", "string", 1, 10),
        ("id", "null", 1, 50),
        ("id", "number", 3, 10),
        ("id", "string", 1, 30),
        ("language", "string", 5, 10),
        ("stars", "absent", 1, 50),
        ("stars", "number", 3, 10),
        ("stars", "string", 1, 30),
        ("topics", "absent", 4, 10),
        ("topics", "string", 1, 30),
    ]


def test_line_can_be_quarantined_for_multiple_reasons(exported):
    reasons = {
        20: ["blank"],
        30: ["bad_topics", "no_stars", "repeated_id"],
        40: ["broken"],
        50: ["no_id", "no_stars", "no_year"],
        70: ["repeated_id"],
    }
    expected = [
        (n, reason, LINES[n // 10 - 1]) for n in reasons for reason in reasons[n]
    ]
    assert exported(exports.export_quarantine) == expected


def test_reconciliation_compares_last_record_per_id_with_store(exported):
    assert exported(exports.export_reconciliation) == [
        (1, "different", 2, ["language", "created_year", "stars"]),
        (2, "repeated", 2, []),
        (3, "not_exported", 0, []),
    ]


def test_control_total_is_exact_beyond_double_precision(answer):
    record = json.dumps(repo(1, stars=2**53 + 1))
    totals = answer(repo_lines=numbered_lines([record]))(
        plans.analyze_export, "control_total"
    )
    assert (2**53 + 1,) in totals


def test_user_language_mix_groups_account_repos_by_language(answer):
    user_repos = [
        *items(1, 2, language="Go", stargazers_count=3),
        *items(3, language="Go"),
        {},
    ]
    lookup = {"lookup_id": 1, "login": "Ann", "fetched_at": at(), "status": 200}
    lookup |= {"repos_status": 200, "repos_body": json.dumps(user_repos)}
    older_lookup = lookup | {
        "lookup_id": 2,
        "fetched_at": at(days=-1),
        "repos_body": "[{}]",
    }
    failed_lookup = lookup | {"lookup_id": 3, "login": "bo", "repos_status": 403}
    assert answer(user_lookups=[lookup, lookup, older_lookup, failed_lookup])(
        user_language_mix
    ) == [
        ("ann", None, 1, 0, 25),
        ("ann", "Go", 3, 6, 75),
    ]
