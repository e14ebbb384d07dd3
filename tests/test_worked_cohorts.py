"""Tests for cohort, owner and topic queries on hand-computed cases, including ties and nulls."""

from pytest import approx

from tests.building import at, cell, repo, write
from trendlens.accounts import queries as accounts
from trendlens.crawl import queries as crawl
from trendlens.plans import queries as plans
from trendlens.topics import queries as topics
from trendlens.trends import queries as trends

REPOS = [
    repo(1, "Go", 2020, name="ann/a", stars=5),
    repo(2, "Go", 2020, name="ann/b", stars=None),
    repo(3, "Go", 2022, name="bo", stars=5),
    repo(4, "C", 2022, name="ann/c", stars=10),
    repo(5, "Zig", 2020, name=None, stars=10),
    repo(6, "", 2020, name="bo/x/y", stars=5),
    repo(7, None, 2020, name="Ann/d", stars=15),
    repo(8, "C", None, name="bo/z", stars=1),
]


def tagged(*groups):
    """Build repositories with one star each from ``(count, language, year, topics)`` tuples."""
    specs = [group[1:] for group in groups for _ in range(group[0])]
    return [
        repo(id, *spec[:2], topics=spec[2], stars=1) for id, spec in enumerate(specs)
    ]


def test_language_totals_break_star_ties_by_repo_count_then_first_year(answer):
    assert answer(repos=REPOS)(trends.language_totals) == [
        ("C", 1, 10, 2022, 2022, 3),
        ("Go", 3, 10, 2020, 2022, 1),
        ("Zig", 1, 10, 2020, 2020, 2),
    ]


def test_subtotals_count_distinct_owners(answer):
    assert answer(repos=REPOS)(trends.cohort_subtotals) == [
        ("all", None, None, 6, 35, 2),
        ("cohort", "", 2020, 1, 5, 1),
        ("cohort", "C", 2022, 1, 10, 1),
        ("cohort", "Go", 2020, 2, 5, 1),
        ("cohort", "Go", 2022, 1, 5, 1),
        ("cohort", "Zig", 2020, 1, 10, 0),
        ("language", "", None, 1, 5, 1),
        ("language", "C", None, 1, 10, 1),
        ("language", "Go", None, 3, 10, 2),
        ("language", "Zig", None, 1, 10, 0),
        ("year", None, 2020, 4, 20, 2),
        ("year", None, 2022, 2, 15, 2),
    ]


def test_tied_repos_share_a_rank_and_leave_a_gap(answer):
    assert answer(repos=REPOS)(trends.repo_cohort_standing) == [
        (1, "Go", 2020, 5, 3, 1, 100),
        (2, "Go", 2020, 0, 6, 2, 50),
        (3, "Go", 2022, 5, 3, 1, 100),
        (4, "C", 2022, 10, 1, 1, 100),
        (5, "Zig", 2020, 10, 1, 1, 100),
        (6, "", 2020, 5, 3, 1, 100),
    ]


def test_cap_is_enforced_with_ties_at_cutoff(answer):
    stars = [9] * 10 + [2] * 140 + [None] * 150
    repos = [repo(id, stars=star_count) for id, star_count in enumerate(stars)]
    repos += [repo(-id, "C") for id in range(1, 101)]
    run_query = answer(
        repos=repos, search_grid=[cell(max_pages=1), cell(2, language="C", max_pages=2)]
    )
    assert run_query(trends.sampling_cap_bias) == [
        ("C", 2020, 100, 100, 0, 100, 0, 25, 50),
        ("C", 2020, 500, 100, 0, 100, 0, 25, 25),
        ("C", 2020, 1000, 100, 0, 100, 0, 25, 25),
        ("Go", 2020, 100, 300, 370, 100, 270, 75, 50),
        ("Go", 2020, 500, 300, 370, 300, 370, 75, 75),
        ("Go", 2020, 1000, 300, 370, 300, 370, 75, 75),
    ]
    assert run_query(
        crawl.top_repos_per_cohort, "cell_id", "position", "page", "id"
    ) == [
        *[(1, n + 1, 1, n) for n in range(100)],
        *[(2, n + 1, 1, n - 100) for n in range(100)],
    ]
    assert run_query(crawl.grid_coverage, "repo_count", "at_cap") == [
        (100, False),
        (300, True),
    ]


def test_grid_cells_match_languages_exactly_and_may_be_empty_or_overlap(answer):
    grid = [cell(), cell(2, "detailed"), cell(3, language="c", year=2022)]
    run_query = answer(repos=REPOS, search_grid=grid)
    assert run_query(crawl.select_cohorts, "id") == [(1,), (2,)]
    assert run_query(crawl.grid_coverage) == [
        (1, "compact", "Go", 2020, 2, 5, False),
        (2, "detailed", "Go", 2020, 2, 5, False),
        (3, "compact", "c", 2022, 0, 0, False),
    ]
    top_repos = run_query(crawl.top_repos_per_cohort, "cell_id", "position", "stars")
    assert top_repos == [(1, 1, 5), (1, 2, None), (2, 1, 5), (2, 2, None)]


def test_spelling_variants_map_to_most_frequent_spelling(answer):
    repos = tagged(
        (2, "Go", 2020, ["ml", "ml", None]), (1, "go ", None, ["ML", "", "Web", "web"])
    )
    assert answer(repos=repos)(trends.spelling_variants) == [
        ("language", "go ", 1, "Go", 2),
        ("topic", "ML", 1, "ml", 2),
        ("topic", "web", 1, "Web", 1),
    ]


def test_merge_moves_repos_between_cohorts(answer):
    cohort_change = write(1, 4, at(days=2), stars=None)
    late_write = write(2, 4, at(days=1), "Zig", stars=99)
    writes = [
        cohort_change,
        cohort_change,
        late_write,
        write(3, 1, at(), stars=6),
        write(4, 9, at(), "Nim", stars=2),
    ]
    run_query = answer(repos=REPOS[:4], repo_snapshots=[*writes, write(5, None, at())])
    assert run_query(plans.refresh_cohorts_after_merge) == [
        ("C", 2022, 1, 0, 10, 0, 0, 1),
        ("Go", 2020, 2, 3, 5, 6, 1, 0),
        ("Go", 2022, 1, 1, 5, 5, 0, 0),
        ("Nim", 2020, 0, 1, 0, 2, 1, 0),
    ]


def test_owner_leaderboard_is_case_sensitive_and_breaks_ties_by_min_value(answer):
    assert answer(repos=REPOS)(accounts.owner_leaderboard) == [
        ("Ann", 1, 15, 0, None, 7, 1),
        ("ann", 3, 15, 2, "Go", 4, 1),
        ("bo", 3, 11, 2, "C", 3, 3),
    ]


def test_owner_language_moves_span_years_without_repos(answer):
    extra_repos = [repo(9, "Zig", 2017, name="bo/p"), repo(10, "Go", 2017, name="bo/q")]
    assert answer(repos=REPOS + extra_repos)(accounts.owner_language_moves) == [
        (2022, "Go", "C", 1, 50),
        (2022, "Go", "Go", 1, 50),
    ]


def test_portfolios_ignore_login_case_and_use_latest_successful_lookup(answer):
    attempts = [
        ("ANN", 2, 200),
        ("ann", 1, 200),
        ("Ann", 3, 403),
        ("cy", 1, 200),
        ("bo", 1, 404),
    ]
    lookups = [
        {
            "lookup_id": n,
            "login": login,
            "fetched_at": at(days=day),
            "status": status,
            "body": login,
        }
        for n, (login, day, status) in enumerate(attempts)
    ]
    owned_repos = [(7, "Ann/d", None, 15), (4, "ann/c", "C", 10), (1, "ann/a", "Go", 5)]
    assert answer(repos=REPOS, user_lookups=lookups * 2)(accounts.user_portfolios) == [
        ("ann", "ANN", 4, [*owned_repos, (2, "ann/b", "Go", None)]),
        ("cy", "cy", 0, []),
    ]


def test_rising_topics_compare_only_with_previous_calendar_year(answer):
    repos = tagged(
        (5, "Go", 2020, ["old", "steady"]),
        (5, None, 2020, None),
        (5, "Go", 2021, ["old", "steady", "b", "b", "a", ""]),
        (4, "Go", 2021, ["steady", "few"]),
        (1, "Go", 2021, ["steady"]),
        (10, "Go", 2021, []),
        (5, "Go", 2023, ["after-a-gap"]),
    )
    assert answer(repos=repos)(topics.rising_topics) == [
        (2021, 1, "a", 5, 0, 25),
        (2021, 2, "b", 5, 0, 25),
    ]


def test_language_top_topics_and_topic_pairs(answer):
    run_query = answer(
        repos=tagged(
            (5, "Go", 2020, ["web", "api", "web", None]),
            (5, "Go", None, None),
            (4, "C", 2020, ["web", "io"]),
            (6, "C", 2020, ["io", ""]),
            (5, "", 2020, ["api"]),
        )
    )
    assert run_query(topics.language_top_topics) == [
        ("C", 1, "io", 10, 10, 2),
        ("Go", 1, "api", 5, 5, 2),
        ("Go", 2, "web", 5, 5, approx(10 / 9)),
    ]
    assert run_query(topics.topic_pairs) == [
        ("api", "web", 5, 10, 9, approx(5 / 14), approx(10 / 9))
    ]
