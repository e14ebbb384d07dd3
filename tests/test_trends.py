"""Tests for the seven results of both profiles, using a small export and hand-computed values."""

import pytest

from tests.building import numbered_lines, repo, table
from tests.comparing import bag, rows
from trendlens.operators.parsing import parse_records
from trendlens.plans.analyze import ANALYSIS_INPUT_SCHEMA
from trendlens.trends import cohorts, distribution, forecast, lenient, strict
from trendlens.trends.results import PROFILES

# Synthetic test data, including the truncated last line.
EXPORT = """\
{"id":1,"name":"a/1","language":"Python","created_year":2020,"topics":["ml","web"],"stars":100}
{"id":2,"name":"a/2","language":"Python","created_year":2020,"topics":["ml","ml"],"stars":"49"}
{"id":3,"name":"b/3","language":"Go","created_year":2020,"topics":["ml",""],"stars":51}
{"id":4,"name":"b/4","language":"Go","created_year":2020,"topics":[],"stars":null}
{"id":5,"name":"c/5","language":null,"created_year":2020,"topics":["ml",null],"stars":900}
{"id":6,"name":"c/6","language":"Rust","created_year":2020,"topics":null,"stars":0}
{"id":7,"name":"a/7","language":"Python","created_year":2021,"stars":298,"forks":7}
{"id":8,"name":"c/8","language":"Rust","created_year":2021,"stars":102}
{"id":9,"name":"b/9","language":"Go","created_year":2022,"stars":17}
{"id":null,"name":"b/10","language":"Go","created_year":2022,"stars":3}
{"id":11,"name":"d/11","language":"Python","created_year":null,"topics":["ml"],"stars":500}

{"id":12,"name":"""


@pytest.fixture(scope="module")
def repos(spark):
    lines_df = table(spark, "repo_lines", numbered_lines(EXPORT.splitlines()))
    return spark.createDataFrame(
        parse_records(lines_df, ANALYSIS_INPUT_SCHEMA).toArrow()
    )


@pytest.fixture(scope="module")
def stats(repos):
    return cohorts.compute_cohort_stats(repos)


def test_lenient_counts_rows_and_strict_counts_non_null_ids(stats):
    common_rows = [
        ("Go", 2020, 2, 51),
        ("Python", 2020, 2, 149),
        ("Rust", 2020, 1, 0),
        ("Python", 2021, 1, 298),
        ("Rust", 2021, 1, 102),
    ]
    assert rows(lenient.lang_year_counts(stats)) == [*common_rows, ("Go", 2022, 2, 20)]
    assert rows(strict.lang_year_counts(stats)) == [*common_rows, ("Go", 2022, 1, 20)]


def test_only_lenient_topic_counts_include_repos_with_null_language(repos):
    assert rows(lenient.topic_counts(repos)) == [("ml", 2020, 5)]
    assert rows(strict.topic_counts(repos, 1)) == [
        ("ml", 2020, 4),
        ("", 2020, 1),
        ("web", 2020, 1),
    ]


def test_only_lenient_average_treats_null_stars_as_zero(stats):
    go_2020_df = stats.filter("language = 'Go' AND year = 2020")
    assert rows(lenient.star_averages(go_2020_df)) == [("Go", 2020, 51, 2, 25.5)]
    assert rows(strict.star_averages(go_2020_df)) == [("Go", 2020, 51.0)]


def test_leaderboard_averages_round_half_to_even(stats):
    means = [mean for (mean,) in rows(lenient.top_languages(stats), "avg_stars")]
    assert means == [26.0, 74.0, 0.0, 298.0, 102.0, 20.0]


def test_tied_languages_share_a_rank_and_leave_a_gap(stats):
    assert [rank for (rank,) in rows(strict.top_languages(stats), "rank")] == [
        1,
        1,
        3,
        1,
        1,
        1,
    ]


def test_growth_spans_missing_years_and_is_null_for_zero_baseline(stats):
    assert rows(lenient.growth_rates(stats))[:4] == [
        ("Go", 2022, 2, 20, 2.0, 51.0, 0.0, -60.78),
        ("Rust", 2021, 1, 102, 1.0, 0.0, 0.0, None),
        ("Python", 2021, 1, 298, 2.0, 149.0, -50.0, 100.0),
        ("Go", 2020, 2, 51, None, None, None, None),
    ]


def test_strict_growth_is_based_on_star_share(stats):
    growth = rows(strict.growth_rates(stats), "year", "language", "growth_stars_pct")
    assert growth == [(2022, "Go", 292.16), (2021, "Python", 0.0)]


def test_only_lenient_top_repos_allow_null_language_or_year(repos):
    assert rows(lenient.top_repos(repos, 2)) == [
        ("c/5", None, 2020, 900, 0),
        ("d/11", "Python", 0, 500, 0),
    ]
    assert rows(strict.top_repos(repos, 2)) == [
        ("a/7", "Python", 2021, 298, 7),
        ("c/8", "Rust", 2021, 102, None),
    ]


def test_market_share_excludes_repos_with_null_language(stats):
    assert rows(lenient.market_share(stats))[:3] == [
        ("Go", 2020, 2, 51, 5, 200, 40.0, 25.5),
        ("Python", 2020, 2, 149, 5, 200, 40.0, 74.5),
        ("Rust", 2020, 1, 0, 5, 200, 20.0, 0.0),
    ]
    assert rows(strict.market_share(stats))[:2] == [
        ("Python", 2020, 74.5),
        ("Go", 2020, 25.5),
    ]


@pytest.mark.parametrize("profile", PROFILES)
def test_results_match_declared_schemas(repos, stats, profile):
    for spec in PROFILES[profile].values():
        result_df = spec.compute(stats if spec.from_cohorts else repos)
        assert result_df.schema.simpleString() == spec.schema.simpleString()


def test_calendar_growth_fills_gaps_and_accounts_for_years_before_range(stats):
    growth_df = cohorts.calendar_growth(lenient.cohort_counts(stats), range(2021, 2023))
    assert bag(growth_df)[:2] == [
        ("Go", 2021, 0, 0, 2, -100.0),
        ("Go", 2022, 2, 20, 4, None),
    ]


def test_forecast_treats_missing_years_as_zero_and_clamps_percentage(stats):
    counts_df = lenient.cohort_counts(stats)
    assert bag(forecast.forecast_language_share(counts_df, range(2015, 2030))) == [
        ("Go", 30.0, 2023, 100.0),
        ("Python", -20.0, 2023, 0.0),
        ("Rust", -10.0, 2023, 3.333333333),
    ]
    single_year_df = forecast.forecast_language_share(counts_df, range(2022, 2023))
    assert rows(single_year_df) == [("Go", None, 2023, None)]


def test_gini_matches_definition_without_int64_overflow(spark):
    stars = [0] * 150 + [3, 3, 10, 4 * 10**18]
    repos_df = table(
        spark, "repos", [repo(id, stars=count) for id, count in enumerate(stars)]
    )
    expected = (
        sum(abs(a - b) for a in stars for b in stars) / 2 / (len(stars) * sum(stars))
    )
    assert rows(distribution.star_concentration(repos_df), "gini") == [
        (pytest.approx(expected),)
    ]
