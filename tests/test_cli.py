"""End-to-end CLI tests, from a legacy dump and landed JSON to the output feed."""

import json

import pytest

from tests.building import at, cell, append_table_file, page, write
from trendlens.catalog import all_queries
from trendlens.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main(list(map(str, args)))


def write_json(path, records):
    path.write_text(
        "".join(json.dumps(record, default=str) + "\n" for record in records)
    )
    return path


def read_json(directory):
    parts = sorted(directory.glob("part-*.json"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def test_pipeline_from_seed_to_feed(tmp_path, capsys):
    seed_rows = [
        {"id": 1, "language": "C", "created_year": 2019, "stars": stars}
        for stars in (1, 90)
    ]
    dump = write_json(tmp_path / "dump.json", seed_rows)
    landing = write_json(
        tmp_path / "pages.json", [page(1, 1, [{"id": 2, "stargazers_count": 7}])]
    )
    grid = write_json(tmp_path / "grid.json", [cell()])
    store, export, results, feed = (tmp_path / name for name in "abcd")

    run("seed", dump, store)
    run("load", landing, grid, store, "--format", "json")
    run("compact", store)
    run("export", store, export)
    run("analyze", export, results, "--rows", 1, "--reports", tmp_path / "audit")
    run("feed", "summary", results, "--output", feed)
    stdout = capsys.readouterr().out
    assert "market_share" in stdout and "[2019, 2020]" in stdout
    assert read_json(feed) == [
        {
            "total_repos": "2",
            "languages": 2,
            "years_covered": "2019 – 2020",
            "top_language": "C",
        }
    ]


def test_load_reports_search_progress_and_builds_searchable_store(tmp_path, capsys):
    items = [
        {"id": id, "full_name": f"acme/{id}", "stargazers_count": id}
        for id in range(102)
    ]
    pages = [page(1, 1, items[:100]), page(2, 2, [*items[99:], {}])]
    landing = write_json(tmp_path / "pages.json", pages * 2)
    grid = write_json(tmp_path / "grid.json", [cell()])
    store = tmp_path / "store"
    run(
        "load",
        landing,
        grid,
        store,
        "--format",
        "json",
        "--reports",
        tmp_path / "reports",
    )
    assert "|1|cohort|2020|Go|2|104|103|102|" in capsys.readouterr().out.replace(
        " ", ""
    )
    progress = read_json(tmp_path / "reports" / "progress")
    assert sorted((row["page"], row["search_total"]) for row in progress) == [
        (1, 100),
        (2, 103),
    ]

    run("search", store, "Go", 2020, "--pages", 2, "--output", tmp_path / "found")
    assert [tuple(row.values()) for row in read_json(tmp_path / "found")] == [
        (1, 2, 1, "acme/1", 1, 102),
        (0, 2, 2, "acme/0", 0, 102),
    ]


def test_audit_profiles_export_and_quarantines_invalid_lines(tmp_path, capsys):
    export = tmp_path / "repos.json"
    reports = tmp_path / "reports"
    # The truncated line is synthetic test data.
    export.write_text(
        '{"id":1,"language":"Go","created_year":2020,"stars":1}\n\n{"id":\n'
    )
    for _ in range(2):
        run("audit", export, reports)
    assert "[created_year, id, language, stars]" in capsys.readouterr().out
    quarantined = sorted(
        tuple(row.values()) for row in read_json(reports / "quarantine")
    )
    assert quarantined == [(2, "blank", ""), (3, "broken", '{"id":')]
    run("compact", reports)
    assert set(capsys.readouterr().out.split()) == set(
        map(str, reports.glob("_replaced/*"))
    )


def test_compact_lists_unused_stream_directories(tmp_path, capsys):
    for id in range(3):
        landing = append_table_file(
            tmp_path, "repo_snapshots", [write(id, id, at(days=id))]
        )
    run("follow", "top_repos", landing, tmp_path / "job", "--files-per-batch=1")
    capsys.readouterr()
    run("compact", tmp_path / "job")
    assert capsys.readouterr().out.split() == [
        str(min((tmp_path / "job" / "report").iterdir()))
    ]


def test_streamed_detailed_store_exports_with_analysis_schema(tmp_path):
    for id in (1, 2):
        item = {"id": 1, "name": "kit", "full_name": f"owner{id}/kit"}
        landing = append_table_file(
            tmp_path, "search_pages", [page(id, id, [item], crawler="detailed")]
        )
    store, export, job = (tmp_path / name for name in "abc")
    crawler_flag = "--crawler=detailed"
    run(
        "follow",
        "store",
        landing,
        job,
        "--store",
        store,
        crawler_flag,
        "--files-per-batch=1",
    )
    run("export", store, export, crawler_flag)
    [record] = read_json(export)
    assert (record["name"], record["created_year"]) == ("owner2/kit", 2020)


def test_topic_counts_stream_reads_text_files(tmp_path, capsys):
    landing = write_json(
        tmp_path / "repos.json", [{"created_year": 2020, "topics": ["ml"]}] * 5
    )
    run("follow", "topic_counts", landing, tmp_path / "job", "--format", "text")
    assert "|ml   |2020|5    |" in capsys.readouterr().out


def test_export_raises_for_missing_store(tmp_path):
    with pytest.raises(FileNotFoundError):
        run("export", tmp_path / "missing", tmp_path / "export")


def test_user_lookup_is_case_insensitive(tmp_path):
    lookups = [
        {
            "lookup_id": id,
            "login": login,
            "fetched_at": at(),
            "status": 200,
            "body": "{}",
        }
        for id, login in enumerate(["Acme", "other"])
    ]
    landing = append_table_file(tmp_path, "user_lookups", lookups)
    run("user", landing, "ACME", "nobody", "--output", tmp_path / "o")
    assert [(row["login"], row["repos"]) for row in read_json(tmp_path / "o")] == [
        ("acme", "[]")
    ]


def test_search_log_accepts_language_year_and_pages(sample_dir, tmp_path):
    run("search-log", sample_dir, "Java", 2024, "--pages", 1, "--output", tmp_path)
    records = read_json(tmp_path)
    assert {(row["page"], row["total_count"]) for row in records} == {(1, len(records))}


def test_query_runs_by_name(sample_dir, tmp_path):
    run("query", "top_repos", sample_dir, "--output", tmp_path)
    assert len(read_json(tmp_path)) == 20


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout
        for name, query in all_queries().items()
    )
