"""Tests for write log queries on hand-computed cases, including late, tied and duplicate writes."""

from datetime import UTC, date, datetime

import pytest

from tests.building import at, cell, repo, write
from trendlens.accounts.queries import owner_transfer_groups
from trendlens.crawl.queries import plan_search_ranges
from trendlens.history import queries

MARCH, APRIL, MAY = (date(2026, month, 1) for month in (3, 4, 5))

# Repo 1 switches from Go to C and back; its write 9 arrives late. Repo 2 has tied timestamps.
WRITES = [
    write(1, 1, at(), "Go", stars=10, full_name="ann/kit", owner="ann"),
    write(2, 1, at(days=70), "Go", stars=12, full_name="bo/kit", owner="bo"),
    write(3, 1, at(days=71), "Go", stars=None, full_name="bo/kit"),
    *[
        write(
            9, 1, at(days=6, hours=23), "C", stars=15, full_name="ann/kit", owner="ann"
        )
    ]
    * 2,
    write(4, 2, at(days=1), "Go", stars=1, owner="bo"),
    write(5, 2, at(days=1), "C", stars=6, owner="cy"),
    write(6, 3, at(days=70), "Zig", stars=4, owner="Ann"),
    write(7, None, at(days=200), "Go", stars=99, owner="nobody"),
]


@pytest.fixture
def found(answer):
    return answer(
        repo_snapshots=WRITES, repos=[repo(1, stars=7), repo(4, name="di/x/y"), repo(5)]
    )


def test_latest_snapshots_take_all_columns_from_latest_write(found):
    assert found(
        queries.latest_snapshots, "id", "write_id", "language", "stars", "writes"
    ) == [
        (1, 3, "Go", None, 4),
        (2, 5, "C", 6, 2),
        (3, 6, "Zig", 4, 1),
    ]


def test_detailed_write_takes_precedence_over_compact_record(found):
    assert found(queries.canonical_repos, "id", "name", "owner", "stars", "source") == [
        (1, "bo/kit", None, None, "detailed"),
        (2, None, "cy", 6, "detailed"),
        (3, None, "Ann", 4, "detailed"),
        (4, "di/x/y", "di", None, "compact"),
        (5, None, None, None, "compact"),
    ]


def test_history_versions_are_ordered_by_collection_time(found):
    assert found(queries.repo_history) == [
        (1, 1, "ann/kit", "Go", at(), at(days=6, hours=23), 1),
        (1, 2, "ann/kit", "C", at(days=6, hours=23), at(days=70), 1),
        (1, 3, "bo/kit", "Go", at(days=70), None, 2),
        (2, 1, None, "Go", at(days=1), at(days=1), 1),
        (2, 2, None, "C", at(days=1), None, 1),
        (3, 1, None, "Zig", at(days=70), None, 1),
    ]


def test_counts_are_forward_filled_for_months_without_writes(found):
    assert found(queries.cohorts_as_of_month) == [
        (MARCH, "C", 2020, 2, 21),
        (APRIL, "C", 2020, 2, 21),
        (MAY, "C", 2020, 1, 6),
        (MAY, "Go", 2020, 1, 0),
        (MAY, "Zig", 2020, 1, 4),
    ]


def test_trending_repos_break_ties_by_id_and_exclude_star_losses(found):
    monday = date(2026, 3, 2)
    expected = [(monday, 1, 1, "ann/kit", 15, 5), (monday, 2, 2, None, 6, 5)]
    assert found(queries.trending_repos) == expected


def test_star_delta_is_attributed_to_later_write(found):
    expected = [(MARCH, "C", 2, 10, 0, 100), (MAY, "Go", 1, 0, 3, None)]
    assert found(queries.stars_earned_monthly) == expected


def test_reverting_language_counts_as_separate_switch(found):
    assert found(queries.language_switches) == [
        ("C", "Go", 1, 1, 12, -1),
        ("Go", "C", 2, 2, 21, 1),
    ]


def test_transfer_groups_link_owners_transitively(found):
    linked_owners = [(owner, "ann", 3, 2) for owner in ("ann", "bo", "cy")]
    assert found(owner_transfer_groups) == [("Ann", "Ann", 1, 1), *linked_owners]


def test_dormancy_starts_after_a_full_year(answer):
    writes = [
        write(1, 1, at(), updated_at=at(days=-365), stars=1),
        write(2, 2, at(), updated_at=at(days=-365, microseconds=-1), stars=2),
        write(3, 3, at(), stars=4),
        write(4, 3, at(days=-1), updated_at=at(days=-900), stars=4),
        write(5, 4, at(), "C"),
    ]
    assert answer(repo_snapshots=writes * 2)(queries.dormancy_by_cohort) == [
        ("C", 2020, 1, 0, 0, 0, None),
        ("Go", 2020, 3, 2, 1, 2, 50),
    ]


def test_search_ranges_are_as_long_as_the_cap_allows(answer):
    creation_days = (
        [(1, 1)] * 60 + [(2, 1)] * 40 + [(3, 1)] + [(6, 5)] * 101 + [(12, 31)] * 2
    )
    writes = [
        write(
            id,
            id,
            at(),
            year=1999,
            created_at=datetime(2020, *month_day, 23, 59, tzinfo=UTC),
        )
        for id, month_day in enumerate(creation_days)
    ]
    writes += [write(900, 203, at(days=1)), write(901, 0, at(days=-1), "C"), writes[0]]
    grid = [cell(max_pages=1), cell(2, language="C")]
    run_query = answer(repo_snapshots=writes, search_grid=grid)
    columns = ["cell_id", "first_day", "last_day", "repo_count", "over_cap"]
    assert run_query(plan_search_ranges, *columns) == [
        (1, date(2020, 1, 1), date(2020, 2, 29), 100, False),
        (1, date(2020, 3, 1), date(2020, 6, 4), 1, False),
        (1, date(2020, 6, 5), date(2020, 6, 5), 101, True),
        (1, date(2020, 6, 6), date(2020, 12, 31), 1, False),
        (2, date(2020, 1, 1), date(2020, 12, 31), 0, False),
    ]
