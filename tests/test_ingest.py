"""Test ingestion of landed responses into the store, using cases small enough to verify by hand."""

import pytest

from tests.building import at, cell, append_table_file, page, repo, table
from tests.comparing import bag
from trendlens.crawl import records, reports
from trendlens.plans.ingest import DETAILED, RepoStore, load_landed_pages

ONE_ITEM = [{"id": 1}]

# Synthetic example of a truncated response body.
TRUNCATED_BODY = '{"items":[{"id":1}'


@pytest.fixture
def crawl(spark):
    """Return a factory that pairs responses with a single-cell grid limited to three pages."""
    grid = table(spark, "search_grid", [cell()])
    return lambda *pages: (table(spark, "search_pages", pages), grid)


def test_defaults_apply_to_missing_keys_but_not_to_nulls(crawl):
    null_item = dict.fromkeys(["topics", "stargazers_count", "description", "owner"])
    pages, _ = crawl(page(1, 1, [{}, null_item]))
    columns = ["position", "id", "topics", "stars", "description"]
    null_row = (2, None, None, None, None)
    assert bag(records.compact_records(pages), *columns) == [
        (1, None, [], 0, ""),
        null_row,
    ]
    assert bag(records.detailed_records(pages), *columns) == [
        (1, None, [], 0, None),
        null_row,
    ]


def test_only_compact_records_prefer_item_language_and_year(crawl):
    items = [
        {"language": "C", "created_at": "2019-12-31T23:59:59Z"},
        {"language": "", "created_at": "n/a"},
    ]
    pages, _ = crawl(page(1, 1, items))
    compact_rows = bag(records.compact_records(pages), "language", "created_year")
    assert compact_rows == [("C", 2019), ("Go", 2020)]
    assert (
        bag(records.detailed_records(pages), "language", "year") == [("Go", 2020)] * 2
    )


@pytest.mark.parametrize(
    ("second_page", "accepted", "resume"),
    [
        ([page(2, 2, ONE_ITEM)], [1, 2, 8], ("complete", 3, None)),
        (
            [page(2, 2, [], status=403), page(3, 2, ONE_ITEM)],
            [1, 3, 8],
            ("complete", 3, None),
        ),
        ([page(2, 2, [])], [1], ("complete", 1, None)),
        ([page(2, 2, [], status=422)], [1], ("complete", 1, None)),
        (
            [page(2, 2, [], body=TRUNCATED_BODY), page(3, 2, ONE_ITEM, status=206)],
            [1],
            ("failed", 1, 2),
        ),
        ([page(2, 2, ONE_ITEM, query_language="go")], [1], ("pending", 1, 2)),
    ],
    ids=["good", "retried", "empty", "beyond the end", "failed", "missing"],
)
def test_pagination_stops_before_first_page_without_items(
    crawl, second_page, accepted, resume
):
    inputs = crawl(
        page(1, 1, ONE_ITEM), *second_page, page(8, 3, ONE_ITEM), page(9, 4, ONE_ITEM)
    )
    assert [
        id for (id,) in bag(reports.accepted_pages(*inputs), "request_id")
    ] == accepted
    assert bag(reports.resume_points(*inputs), "state", "pages_done", "next_page") == [
        resume
    ]


def test_load_counts_writes_keeps_latest_records_and_is_idempotent(spark, tmp_path):
    first = page(
        1, 1, [{"id": 1, "stargazers_count": 5}, {"full_name": "no/id"}, {"id": 2}]
    )
    second = page(
        2, 2, [{"id": 1, "stargazers_count": 6}, {"id": 1, "stargazers_count": None}]
    )
    detailed_page = page(3, 1, [{"id": 9}], crawler="detailed")
    landing = append_table_file(
        tmp_path, "search_pages", [second, first, first, detailed_page]
    )
    grid = append_table_file(tmp_path, "search_grid", [cell(), cell(2, "detailed")])
    store = RepoStore(spark, tmp_path / "store")
    for _ in range(2):
        store.seed(table(spark, "repos", [repo(1, stars=4), repo(3, stars=3)]))
        result = load_landed_pages(spark, landing, grid, tmp_path / "store")
        assert (result.written, result.without_id, result.store_size) == (4, 1, 3)
        assert bag(store.read(), "id", "stars") == [(1, None), (2, 0), (3, 3)]


def test_late_arriving_run_does_not_overwrite_newer_records(spark, tmp_path):
    grid = append_table_file(tmp_path, "search_grid", [cell(crawler="detailed")])
    for day, ids in [(9, [1]), (2, [1, 2])]:
        items = [{"id": id} for id in ids]
        response = page(
            day, 1, items, run_id=day, crawler="detailed", fetched_at=at(days=day)
        )
        landing = append_table_file(tmp_path / str(day), "search_pages", [response])
        result = load_landed_pages(spark, landing, grid, tmp_path / "store", DETAILED)
    assert bag(result.store.read(), "id", "collected_at") == [
        (1, at(days=9)),
        (2, at(days=2)),
    ]
