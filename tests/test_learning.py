"""Test models for held-out accuracy, data leakage and handling of degenerate input."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import at, repo, table, write
from tests.comparing import query_duckdb, bag, rows
from trendlens.learning import features, popularity, queries, segments, tagging, themes
from trendlens.sources.tables import read_table


@pytest.fixture(scope="module")
def largest_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["sample_dir", "largest_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def awkward_repos(spark, awkward_dir):
    return read_table(spark, awkward_dir, "repos")


def is_held_out():
    return F.col("id") % 5 == 0


def expected_split(id, is_labelled):
    return "unlabelled" if not is_labelled else "test" if id % 5 == 0 else "train"


def test_language_model_beats_majority_class_baseline(spark, data_dir):
    results = rows(queries.predict_language(spark, data_dir))
    [(majority_class, _)] = Counter(
        row[2] for row in results if row[1] == "train"
    ).most_common(1)
    actual, predicted = np.array([row[2:] for row in results if row[1] == "test"]).T
    assert np.mean(actual == predicted) >= np.mean(actual == majority_class) + 0.10


def test_language_model_predicts_every_row_without_label_leakage(awkward_repos):
    results = bag(tagging.predict_language(awkward_repos))
    assert [row[:3] for row in results] == [
        (id, expected_split(id, language), language)
        for id, language in bag(awkward_repos, "id", "language")
    ]
    assert {row[3] for row in results} <= {
        row[2] for row in results if row[1] == "train"
    }
    new_label = F.when(is_held_out(), "Zig").otherwise(F.col("language"))
    relabelled_df = awkward_repos.withColumn("language", new_label).repartition(5)
    assert [row[3] for row in bag(tagging.predict_language(relabelled_df))] == [
        row[3] for row in results
    ]


def test_topic_suggestions_beat_most_frequent_topics_baseline(spark, data_dir):
    topic_rows = query_duckdb(data_dir, "SELECT id, coalesce(topics, []) FROM repos")
    topics = {id: set(filter(None, names)) for id, names in topic_rows}
    train_counts = Counter(topic for id in topics if id % 5 for topic in topics[id])
    top_topics = {topic for topic, _ in train_counts.most_common(5)}
    results = rows(queries.suggest_topics(spark, data_dir))
    assert sorted(row[:2] for row in results) == sorted(
        (id, expected_split(id, topics[id]))
        for id in topics
        if id % 5 == 0 or not topics[id]
    )
    assert all(
        len(suggested) == len(train_counts.keys() & suggested) == 5
        for _, _, suggested in results
    )
    hits = sum(len(topics[id] & set(suggested)) for id, _, suggested in results)
    assert hits >= 1.25 * sum(len(topics[id] & top_topics) for id, _, _ in results)


@pytest.mark.usefixtures("as_if_huge")
def test_topic_suggestions_do_not_leak_held_out_topics(spark):
    repos = [
        repo(id, description="tiny web server", topics=["web", "http"])
        for id in (1, 2, 3)
    ]
    repos += [repo(id, description="neural net", topics=["ml"]) for id in (4, 6, 7, 8)]
    repos += [
        repo(10, description="A Web server!", topics=["secret"]),
        repo(11, description="A Web server!", topics=[None, ""]),
        repo(12, language=None),
    ]
    assert bag(tagging.suggest_topics(table(spark, "repos", repos))) == [
        (10, "test", ["http", "web", "ml"]),
        (11, "unlabelled", ["http", "web", "ml"]),
        (12, "unlabelled", ["ml", "http", "web"]),
    ]


def test_language_model_uses_trailing_tokens_of_long_description(spark):
    repos = [repo(5 * id + 1, "Rust", description="borrow checker") for id in range(20)]
    repos += [repo(5 * id + 2, "Go", description="goroutine") for id in range(30)]
    repos += [
        repo(
            3,
            None,
            description=" ".join(f"w{i}" for i in range(5000)) + " borrow checker",
        )
    ]
    result_df = tagging.predict_language(table(spark, "repos", repos)).filter("id = 3")
    assert rows(result_df, "predicted_language") == [("Rust",)]


def test_star_model_beats_mean_baseline(spark, data_dir):
    results = rows(queries.predict_stars(spark, data_dir))
    train_mean = np.mean([row[2] for row in results if row[1] == "train"])
    actual, predicted = np.array([row[2:] for row in results if row[1] == "test"]).T
    assert np.linalg.norm(actual - predicted) <= 0.6 * np.linalg.norm(
        actual - train_mean
    )


def test_star_model_uses_neither_watchers_nor_held_out_stars(awkward_repos):
    results = bag(popularity.predict_stars(awkward_repos))
    for row, (id, stars) in zip(
        results, bag(awkward_repos, "id", "stars"), strict=True
    ):
        log_stars = None if stars is None else pytest.approx(math.log1p(max(stars, 0)))
        assert row[:3] == (id, expected_split(id, stars is not None), log_stars)
    assert all(math.isfinite(row[3]) for row in results)
    overrides = {"watchers": F.lit(9), "stars": F.when(~is_held_out(), F.col("stars"))}
    rerun_results = bag(popularity.predict_stars(awkward_repos.withColumns(overrides)))
    assert [row[3] for row in rerun_results] == pytest.approx(
        [row[3] for row in results]
    )


@pytest.mark.parametrize("stars", [0, 6])
def test_star_model_handles_single_training_row(spark, stars):
    repos = table(spark, "repos", [repo(1, stars=stars), repo(2, forks=3)])
    results = rows(popularity.predict_stars(repos), "predicted_log_stars")
    assert results == [(pytest.approx(math.log1p(stars)),)] * 2


def test_empty_training_set_produces_no_predictions(spark):
    repos = table(spark, "repos", [repo(5, stars=1, topics=["a"])])
    assert rows(tagging.predict_language(repos)) == [(5, "test", "Go", None)]
    assert rows(tagging.suggest_topics(repos)) == [(5, "test", [])]
    assert rows(popularity.predict_stars(repos), "predicted_log_stars") == [(None,)]


def test_breakout_model_meets_auc_threshold(spark, data_dir):
    result_df = queries.predict_breakouts(spark, data_dir)
    labels, scores = np.array(
        rows(result_df.filter("split = 'test'"), "grew", "score")
    ).T
    positive_scores = scores[labels == 1]
    negative_scores = scores[labels == 0]
    auc = (1 + np.sign(np.subtract.outer(positive_scores, negative_scores)).mean()) / 2
    assert auc >= 0.7


@pytest.mark.usefixtures("as_if_huge")
def test_breakout_labels_use_first_snapshot_at_least_30_days_later(spark, awkward_dir):
    histories, expected = defaultdict(list), []
    source_sql = (
        "FROM repo_snapshots WHERE id NOT NULL AND stars NOT NULL ORDER BY 2, write_id"
    )
    for id, *snapshot in query_duckdb(
        awkward_dir, f"SELECT id, collected_at, stars {source_sql}"
    ):
        histories[id].append(snapshot)
    for id, ((start, start_stars), *later) in sorted(histories.items()):
        for end_stars in [stars for time, stars in later if (time - start).days >= 30][
            :1
        ]:
            grew = end_stars > start_stars and 10 * end_stars >= 11 * start_stars
            expected.append((id, expected_split(id, True), grew))
    results = bag(queries.predict_breakouts(spark, awkward_dir))
    assert [row[:3] for row in results] == expected
    assert all(0 <= row[3] <= 1 for row in results)


def test_breakout_model_handles_single_class(spark):
    snapshots = [write(1, 1, at(), stars=10), write(2, 1, at(days=30), stars=11)]
    result_df = popularity.predict_breakouts(table(spark, "repo_snapshots", snapshots))
    assert rows(result_df) == [(1, "train", True, 1.0)]


def unexplained_variance_ratio(spark, data_dir):
    features_sql = ", ".join(
        f"ln(1 + greatest({name}, 0))" for name in segments.MEASURES
    )
    points = np.array(
        query_duckdb(data_dir, f"SELECT {features_sql} FROM repos ORDER BY id")
    )
    _, segment, size = np.array(bag(queries.repo_segments(spark, data_dir))).T
    assert set(segment) == {1, 2, 3, 4, 5}
    assert (size == np.bincount(segment)[segment]).all()
    centroids = np.array(
        [points[segment == label].mean(axis=0) for label in range(1, 6)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segment - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    return assigned_sq_distances.sum() / ((points - points.mean(axis=0)) ** 2).sum()


def test_segments_converge_with_low_within_cluster_variance(spark, data_dir):
    assert unexplained_variance_ratio(spark, data_dir) <= 0.33


def test_segments_converge_on_edge_case_counts(spark, awkward_dir):
    assert unexplained_variance_ratio(spark, awkward_dir) < 1


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_segment_count_is_capped_by_distinct_points(spark, distinct):
    repos = [repo(id, stars=id) for id in range(distinct)] + [
        repo(8),
        repo(9, stars=-4),
    ]
    results = bag(segments.repo_segments(table(spark, "repos", repos)))
    assert {segment for _, segment, _ in results} == set(range(1, distinct + 1))
    assert [size for _, _, size in results] == [3, *[1] * (distinct - 1), 3, 3]


def test_counts_equal_after_log_transform_share_one_segment(spark):
    repos = table(spark, "repos", [repo(id, stars=2**60 + id) for id in range(2)])
    assert bag(segments.repo_segments(repos)) == [(0, 1, 2), (1, 1, 2)]


def test_themes_recover_synthetic_vocabularies(spark):
    rng = random.Random(0)
    vocabularies = [
        [f"{subject}{i}" for i in range(8)] for subject in ("web", "data", "game")
    ]
    repos = [
        repo(
            id,
            created_year=2020 + (id % 3 == 0),
            description="The kit for " + " ".join(rng.sample(vocabularies[id % 3], 3)),
            topics=["tagged"] if id % 2 else [""],
        )
        for id in range(300)
    ]
    repos += [
        repo(300, created_year=2021, description="🚀"),
        repo(301, description=" "),
        repo(302),
    ]
    results = rows(themes.description_themes(table(spark, "repos", repos)))
    assert sorted(
        (sorted(keywords or []), *stats) for _, keywords, *stats in results
    ) == [
        ([], 2021, 1, 1, pytest.approx(100 / 101)),
        (vocabularies[1], 2020, 100, 50, 50.0),
        (vocabularies[2], 2020, 100, 50, 50.0),
        (vocabularies[0], 2021, 100, 50, pytest.approx(10_000 / 101)),
    ]


def test_detects_dominant_and_rare_themes_despite_boilerplate(spark):
    rng = random.Random(1)

    def make_repo(id, subject):
        boilerplate = rng.choice(["Fast", "Tiny"]), rng.choice(["kit", "tool"])
        word_a, word_b = (f"{subject}{i}" for i in rng.sample(range(3), 2))
        return repo(
            id, description="{} {} for {} and {}".format(*boilerplate, word_a, word_b)
        )

    subjects = ["web"] * 120 + ["data"] * 90 + ["game"] * 80 + ["maps"] * 69 + ["rare"]
    repos = table(spark, "repos", [make_repo(*entry) for entry in enumerate(subjects)])
    results = rows(themes.description_themes(repos), "theme", "repo_count")
    assert {theme[:-1]: count for theme, count in results} == Counter(subjects)


def test_predicts_label_not_top_ranked_for_any_single_token(spark):
    # Each word is more likely in four word-specific languages than in Zig, but only Zig has all three.
    words = ["alpha", "beta", "gamma"]
    samples = [(f"{word}{i}", word) for word in words for i in range(4)] * 21
    samples += [("Zig", word) for word in words] * 20 + [("C", "other")] * 70
    samples += [(f"rest{i}", "other") for i in range(300)]
    repos = [
        repo(5 * n + 1, label, description=word)
        for n, (label, word) in enumerate(samples)
    ]
    repos.append(repo(2, None, description=" ".join(words)))
    result_df = tagging.predict_language(table(spark, "repos", repos)).filter("id = 2")
    assert rows(result_df, "predicted_language") == [("Zig",)]


@pytest.mark.parametrize(
    ("module", "query"),
    [(popularity, queries.predict_breakouts), (segments, queries.repo_segments)],
)
def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch, module, query):
    for target_module in (features, module):
        monkeypatch.setattr(target_module, "ITERATION_LIMIT", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        query(spark, sample_dir)


def test_kmeans_raises_when_initializations_are_exhausted(awkward_repos, monkeypatch):
    monkeypatch.setattr(segments, "STARTS", ())
    with pytest.raises(RuntimeError, match="empty"):
        segments.repo_segments(awkward_repos)


def test_theme_shares_sum_to_100_per_year(spark, sample_dir):
    result_df = queries.description_themes(spark, sample_dir)
    counts_sql = "SELECT created_year, count(*) FROM repos WHERE trim(description) <> '' GROUP BY 1"
    yearly_totals = result_df.groupBy("year").agg(
        F.sum("repo_count"), F.sum("share_pct")
    )
    counts = query_duckdb(
        sample_dir, f"{counts_sql} HAVING created_year NOT NULL ORDER BY 1"
    )
    assert bag(yearly_totals) == [
        (year, count, pytest.approx(100)) for year, count in counts
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_language,
        queries.suggest_topics,
        queries.predict_stars,
        queries.predict_breakouts,
        queries.repo_segments,
        queries.description_themes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
