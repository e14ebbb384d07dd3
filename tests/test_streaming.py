"""Tests that streaming output matches batch results after each micro-batch, restart and replay."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import generate_edge_case_tables
from tests.building import at, append_table_file, page, write, write_tables
from tests.comparing import assert_same_as_sql, bag
from trendlens.plans.ingest import RepoStore
from trendlens.sources.keyed_table import KeyedTable
from trendlens.sources.tables import read_table, stream_table
from trendlens.streaming import crawls, queries, repos, sql


def follow_store(pages, known, folder):
    store = RepoStore(pages.sparkSession, f"{folder}/store")
    store.seed(known)
    return crawls.follow_landed_pages(pages, store, folder)


JOBS = {
    follow_store: ("search_pages", sql.INGEST_INCREMENTAL),
    crawls.follow_request_health: ("search_pages", sql.STREAM_REQUEST_HEALTH),
    crawls.follow_crawl_sessions: ("search_pages", sql.STREAM_CRAWL_SESSIONS),
    repos.follow_cohort_totals: ("repo_snapshots", sql.STREAM_COHORT_TOTALS),
    repos.follow_top_repos: ("repo_snapshots", sql.STREAM_TOP_REPOS),
    repos.follow_new_repos: ("repo_snapshots", sql.STREAM_NEW_REPOS),
    repos.follow_star_milestones: ("repo_snapshots", sql.STREAM_STAR_MILESTONES),
    repos.follow_topic_counts: ("repo_lines", sql.STREAM_TOPIC_COUNTS),
}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", repos=generate_edge_case_tables()["repos"])


@pytest.fixture
def deliver(spark, data_dir, tmp_path, configure):
    """Append source rows, restart the job from its checkpoint and return its final output."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def run(start_job, rows, **options):
        source, _ = JOBS[start_job]
        append_table_file(data_dir, source, rows)
        inputs = [stream_table(spark, data_dir, source)]
        if start_job in (follow_store, repos.follow_new_repos):
            inputs.append(read_table(spark, data_dir, "repos"))
        return start_job(*inputs, str(tmp_path / "job"), **options).finish()

    return run


def crash_after(patch, method_name):
    """Patch a ``KeyedTable`` method to fail after writing, before the micro-batch is committed."""
    original_method = getattr(KeyedTable, method_name)

    def write_and_crash(*args):
        original_method(*args)
        raise ConnectionError("lost")

    patch.setattr(KeyedTable, method_name, write_and_crash)


@pytest.mark.parametrize("follow", JOBS)
def test_job_recovers_from_crash_with_late_and_duplicate_input(
    data_dir, deliver, monkeypatch, follow
):
    source, reference_sql = JOBS[follow]
    unordered_rows = generate_edge_case_tables()[source]
    deliver(follow, unordered_rows[0::4])
    assert_same_as_sql(deliver(follow, unordered_rows[1::4]), data_dir, reference_sql)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        crash_after(patch, "_write")
        deliver(follow, unordered_rows[2::4])
    assert_same_as_sql(deliver(follow, unordered_rows[3::4]), data_dir, reference_sql)


def test_crash_between_bucketing_and_upsert_loses_no_data(
    data_dir, deliver, configure, monkeypatch, tmp_path
):
    pages = generate_edge_case_tables()["search_pages"]
    # Create the store while it is too small for bucketing, then lower the bucket size.
    deliver(follow_store, pages[:1])
    configure(
        {
            "spark.trendlens.bucketBytes": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        crash_after(patch, "_rewrite_base")
        deliver(follow_store, pages[0::2])
    assert_same_as_sql(
        deliver(follow_store, pages[1::2]), data_dir, sql.INGEST_INCREMENTAL
    )
    assert len(list(tmp_path.glob("job/store/compact/*-base-*"))) == 2


def test_late_request_merges_two_sessions(deliver):
    def run_sessions(*seconds):
        result_df = deliver(
            crawls.follow_crawl_sessions, [page(second, 1, []) for second in seconds]
        )
        return bag(result_df, "started_at", "ended_at", "requests")

    assert run_sessions(0, 61, 121) == [
        (at(), at(), 1),
        (at(seconds=61), at(seconds=121), 2),
    ]
    assert run_sessions(1, 61, -60) == [(at(seconds=-60), at(seconds=121), 5)]


def test_next_repo_enters_top_k_when_top_repo_loses_stars(deliver):
    def run_top_repos(day, stars_by_id):
        writes = [
            write(10 * day + id, id, at(days=day), stars=stars_by_id[id])
            for id in stars_by_id
        ]
        return bag(deliver(repos.follow_top_repos, writes, k=2), "position", "id")

    assert run_top_repos(1, {1: 30, 2: 20, 3: 10, 4: 5}) == [(1, 1), (2, 2)]
    assert run_top_repos(2, {2: 40, 4: 35}) == [(1, 2), (2, 4)]
    assert run_top_repos(3, {2: None}) == [(1, 4), (2, 1)]


def test_late_first_write_retracts_or_emits_milestone_alerts(deliver):
    def run_milestones(stars_by_day):
        writes = [
            write(day, 1, at(days=day), stars=stars_by_day[day]) for day in stars_by_day
        ]
        return bag(
            deliver(repos.follow_star_milestones, writes), "milestone", "reached_at"
        )

    assert run_milestones({5: 99, 6: 1000}) == [(100, at(days=6)), (1000, at(days=6))]
    assert run_milestones({4: 100}) == [(1000, at(days=6))]
    assert run_milestones({3: 0}) == [(100, at(days=4)), (1000, at(days=6))]


def test_running_stream_is_readable_between_micro_batches(spark, data_dir, tmp_path):
    writes_df = stream_table(spark, data_dir, "repo_snapshots")
    live_table = repos.follow_cohort_totals(
        writes_df, str(tmp_path / "job"), every="100 milliseconds"
    )
    try:
        for day, language in enumerate(["Go", "C"]):
            append_table_file(
                data_dir,
                "repo_snapshots",
                [write(day, 1, at(days=day), language, stars=day)],
            )
            live_table.query.processAllAvailable()
            assert bag(live_table.read()) == [(language, 2020, 1, day)]
    finally:
        live_table.query.stop()


def test_small_input_uses_default_parallelism_for_state_partitions(
    spark, data_dir, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "job"))
    queries.stream_topic_counts(spark, data_dir)
    partitions = list(tmp_path.glob("job/progress/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
