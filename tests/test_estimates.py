"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import query_duckdb, rows
from trendlens.estimates import queries, sketches

FROM_COHORT_REPOS = "FROM repos WHERE language IS NOT NULL AND created_year IS NOT NULL"


@pytest.fixture(params=["largest", "awkward_dir", "empty_dir"])
def data_dir(request, data_root):
    is_largest = request.param == "largest"
    return (
        str(data_root / "sf0.1")
        if is_largest
        else request.getfixturevalue(request.param)
    )


def index_by_key(records):
    by_key = {row[:2]: row[2:] for row in records}
    assert len(by_key) == len(records)
    return by_key


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_distinct_owner_and_topic_counts_within_tolerance(spark, data_dir):
    cohorts_sql = f"SELECT language, created_year, list(name), flatten(list(topics)) {FROM_COHORT_REPOS}"
    assert index_by_key(rows(queries.approx_cohort_owners(spark, data_dir))) == {
        (language, year): (
            len(names),
            approx_count(
                len({name.split("/")[0] for name in names if name is not None})
            ),
            approx_count(len(set(filter(None, topics)))),
        )
        for language, year, names, topics in query_duckdb(
            data_dir, f"{cohorts_sql} GROUP BY ALL"
        )
    }


def test_star_quantiles_within_rank_error_bound(spark, data_dir):
    cohorts_sql = (
        f"SELECT language, created_year, list(stars ORDER BY stars) {FROM_COHORT_REPOS}"
    )
    exact = index_by_key(
        query_duckdb(data_dir, f"{cohorts_sql} AND stars IS NOT NULL GROUP BY ALL")
    )
    actual = index_by_key(rows(queries.approx_star_quantiles(spark, data_dir)))
    assert actual.keys() == exact.keys()
    for cohort, (count, *estimates, max_stars) in actual.items():
        [stars] = exact[cohort]
        assert (count, max_stars, estimates) == (
            len(stars),
            stars[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            assert estimate in stars
            assert bisect_left(stars, estimate) <= (quantile + 0.002) * count
            assert bisect_right(stars, estimate) >= (quantile - 0.002) * count


def test_heavy_hitter_topics_have_full_recall_and_bounded_error(spark, data_dir):
    topics_sql = (
        "SELECT created_year, unnest(topics) FROM repos WHERE created_year <> 0"
    )
    counts = Counter(key for key in query_duckdb(data_dir, topics_sql) if key[1])
    totals = Counter(year for year, _ in counts.elements())
    actual = index_by_key(rows(queries.approx_heavy_topics(spark, data_dir)))
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    }
    for key, (estimate, year_total) in actual.items():
        assert year_total == totals[key[0]]
        assert counts[key] >= 0.003 * year_total
        assert abs(estimate - counts[key]) <= 0.001 * year_total


def test_distinct_repo_counts_per_window_within_tolerance(spark, data_dir):
    ids = defaultdict(dict)
    daily_sql = "SELECT language, collected_at::DATE, list(id) FROM repo_snapshots WHERE id NOT NULL"
    for language, day, day_ids in query_duckdb(data_dir, f"{daily_sql} GROUP BY ALL"):
        ids[language][day] = day_ids

    def count_in_window(language, day, days):
        id_lists = [
            day_ids
            for date, day_ids in ids[language].items()
            if 0 <= (day - date).days < days
        ]
        return approx_count(len(set().union(*id_lists)))

    assert index_by_key(rows(queries.approx_repos_seen(spark, data_dir))) == {
        (language, day): tuple(
            count_in_window(language, day, days) for days in (1, 30, 10_000)
        )
        for language in ids
        for day in ids[language]
    }


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    id = F.col("id")
    frequent_topic = F.when(id % 3 == 0, "third").when(id % 300 < 3, "just-heavy")
    repos = spark.range(300_000).select(
        F.concat(id.cast("string"), F.lit("/kit")).alias("name"),
        F.lit("Go").alias("language"),
        F.lit(2020).alias("created_year"),
        F.array(F.coalesce(frequent_topic, id.cast("string"))).alias("topics"),
    )
    assert rows(sketches.cohort_owners(repos)) == [
        ("Go", 2020, 300_000, approx_count(300_000), approx_count(198_002))
    ]
    assert dict(
        rows(sketches.heavy_topics(repos), "topic", "estimate")
    ) == pytest.approx({"third": 100_000, "just-heavy": 2_000}, abs=300)
