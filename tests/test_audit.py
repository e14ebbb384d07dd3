"""Tests for auditing a plain NDJSON export. The malformed lines are synthetic test data."""

import pytest

from tests.building import numbered_lines, repo, table
from tests.comparing import bag, rows
from trendlens.exports import quality
from trendlens.plans.audit import audit_export
from trendlens.plans.ingest import RepoStore
from trendlens.sources.ndjson import read_numbered_lines

EDGE_CASE_LINES = [
    *[None, "", " \t", "null", "[1]", "{}", '{"id":1', '{"id":1} x'],
    '{"id":1,"name":"a/b","language":"Go","created_year":2020,"stars":5,"topics":["x"]}',
    '{"id":"1","name":"a/b","language":"Go","created_year":"2020","stars":5.9,"topics":"x"}',
    '{"id":null,"name":null,"language":null,"created_year":null,"stars":null,"topics":null}',
    '{"id":null,"language":"","created_year":0,"stars":"many","Stars":1}',
    '{"id":1,"id":2,"language":"C","language":"Go","created_year":2020,"stars":1,"stars":null}',
    '{"id":3,"name":1.0,"language":"Go","created_year":2020}',
    '{"id":4,"language":{"b":1,"a":2},"created_year":2020}',
    '{"id":5,"language":"Go","created_year":2020,"owner":{"a":1,"a":2}}',
    '{"id":6,"language":"Go","created_year":2020,"topics":[{"a":1,"a":2}]}',
    '{"id":7,"language":"Go","created_year":2020,"forks":{"a":1,"a":2}}',
]


def test_numbers_lines_across_files_in_filename_order(
    spark, tmp_path, configure, at_either_size
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [str(i) * (i % 4) for i in range(1, 101)]
    for name, chunk in {
        "a b": lines[:3],
        "a!": lines[3:70],
        "a+": [],
        "a,": lines[70:],
    }.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in chunk))
    assert bag(read_numbered_lines(spark, tmp_path)) == list(enumerate(lines, 1))


def test_summary_reports_count_and_first_line_per_finding(spark, tmp_path):
    valid_line = '{"id":1,"language":"Go","created_year":"2020","stars":5}'
    lines = [
        "",
        valid_line,
        "[1]",
        '{"id":2,"language":null,"stars":7.9}',
        valid_line,
        '{"id":9}',
    ]
    export_path = tmp_path / "repos.json"
    store_dir = tmp_path / "store"
    export_path.write_text("\n".join(lines))
    seed_rows = [repo(1, stars=5), repo(2, stars=7), repo(3)]
    RepoStore(spark, store_dir).seed(table(spark, "repos", seed_rows))
    audit = audit_export(spark, export_path, store_dir, tmp_path / "reports")
    assert rows(audit.profile) == [
        (4, ["created_year", "id", "language", "stars"], [2020], ["Go"])
    ]
    assert bag(audit.summary) == [
        ("export", "records", 4, 2),
        ("field", "created_year", 2, 2),
        ("field", "id", 4, 2),
        ("field", "language", 3, 2),
        ("field", "stars", 3, 2),
        ("language", "Go", 2, 2),
        ("quarantine", "blank", 1, 1),
        ("quarantine", "broken", 1, 3),
        ("quarantine", "no_language", 2, 4),
        ("quarantine", "no_stars", 1, 6),
        ("quarantine", "no_year", 2, 4),
        ("quarantine", "repeated_id", 1, 5),
        ("store", "different", 1, 4),
        ("store", "not_exported", 1, None),
        ("store", "not_stored", 1, 6),
        ("store", "repeated", 1, 2),
        ("year", "2020", 2, 2),
    ]
    assert spark.read.json(str(tmp_path / "reports" / "reconciliation")).count() == 4


@pytest.mark.parametrize("texts", [EDGE_CASE_LINES, []], ids=["odd", "none"])
def test_checks_return_same_results_with_preparsed_input(spark, texts, at_either_size):
    lines = table(spark, "repo_lines", numbered_lines(texts))
    repo_rows = [
        repo(1, name="a/b", stars=5),
        repo(3, name="1.0"),
        repo(4, '{"b":1,"a":2}'),
    ]
    stored = table(spark, "repos", [*repo_rows, *map(repo, [None, 2, 5, 6, 7])])
    parsed = quality.parse_and_materialize(lines)
    assert bag(quality.compute_facet_counts(lines, parsed)) == bag(
        quality.compute_facet_counts(lines)
    )
    assert bag(quality.quarantine(lines, parsed)) == bag(quality.quarantine(lines))
    assert bag(quality.reconcile(lines, stored, parsed)) == bag(
        quality.reconcile(lines, stored)
    )


def test_audit_scans_export_only_to_number_parse_and_quote_lines(
    spark, tmp_path, task_totals
):
    export_path = tmp_path / "repos.json"
    store_dir = tmp_path / "store"
    export_path.write_text("".join(f'{{"id":{repo_id}}}\n' for repo_id in range(100)))
    RepoStore(spark, store_dir).seed(table(spark, "repos", [repo(1)]))
    with task_totals() as metrics:
        audit_export(spark, export_path, store_dir, tmp_path / "reports")
    assert metrics["rows_read"] == 3 * 100 + 1
