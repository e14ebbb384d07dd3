"""Tests for the gradient-boosted quality model and its text features."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import bag, rows
from tests.llm.samples import (
    write_data_folder,
    documents,
    has_clashing_columns,
    make_documents,
    generate_text,
    read_rows,
)
from trendlens.llm.boosting import BoostingParams, fit_forest
from trendlens.llm.quality_model import (
    FEATURE_NAMES,
    fit_quality_model,
    extract_text_features,
    with_quality_score,
)
from trendlens.llm.queries import quality_scores


def ring(seed, n_samples):
    points = np.random.default_rng(seed).normal(size=(n_samples, 3))
    return points, (np.hypot(points[:, 0], points[:, 1]) > 1.2).astype(float)


def test_forest_learns_nonlinear_decision_boundary():
    points, labels = ring(2, 2000)
    assert (
        np.mean((fit_forest(*ring(1, 4000)).probability(points) > 0.5) == labels) > 0.97
    )


def test_predictions_match_reference_tree_traversal():
    forest = fit_forest(*ring(1, 300), BoostingParams(trees=7, depth=3))

    def predict_proba(point):
        margin = forest.bias
        for features, thresholds, leaves in zip(*forest[:3]):
            node = 1
            while node < 8:
                node = 2 * node + (point[features[node]] > thresholds[node])
            margin += leaves[node - 8]
        return 1 / (1 + np.exp(-margin))

    points = np.vstack([ring(3, 50)[0], np.full(3, forest.thresholds[0, 1])])
    assert forest.probability(points) == pytest.approx(
        [predict_proba(point) for point in points]
    )


def test_decision_stump_selects_best_split():
    points = np.array(
        [[5, 0], [1, 1], [4, 2], [2, 3], [3, 10], [0, 11], [6, 12], [7, 13]], float
    )
    params = BoostingParams(trees=1, depth=1, learning_rate=1, min_leaf_rows=1)
    stump = fit_forest(points, np.repeat([0.0, 1.0], 4), params)
    assert (stump.features[0, 1], stump.thresholds[0, 1]) == (1, 6.5)
    assert stump.leaves[0].tolist() == [-1, 1]


def test_text_features_match_known_values():
    texts = pa.array(["THE cat 42!\nthe cat.\nthe cat.", "", "the cat. the"])
    actual, empty, other = (
        dict(zip(FEATURE_NAMES, row)) for row in extract_text_features(texts)
    )
    expected = {"words": 7, "capitals": 3 / 29, "digits": 2 / 29, "stop_words": 3 / 7}
    expected |= {"repeated_pairs": 1 / 7, "repeated_lines": 1 / 3, "top_word": 2 / 7}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert set(empty.values()) == {0} and other["repeated_pairs"] == 0


def test_predicts_holdout_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = bag(quality_scores(spark, sample_dir))
    predictions = {
        doc_id: predicted for doc_id, is_holdout, _, predicted in scores if is_holdout
    }
    labels = read_rows(sample_dir, "labels")
    holdout = [label for label in labels if label["doc_id"] in predictions]
    assert (
        np.mean([predictions[label["doc_id"]] == label["quality"] for label in holdout])
        > 0.95
    )

    for label in holdout:
        label["quality"] = 1 - label["quality"]
    masked_docs = [
        row | {"lang": "xx", "source": None} for row in read_rows(sample_dir)
    ]
    assert (
        bag(
            quality_scores(
                spark, write_data_folder(tmp_path, masked_docs[::-1], labels)
            )
        )
        == scores
    )


def test_edge_case_rows_and_labels(spark, odd_docs, odd_rows):
    # Documents with even IDs contain synthetic low-quality text.
    texts = [
        generate_text(n) if n % 2 else generate_text(n).replace(" ", "### ")
        for n in range(40)
    ]
    label_rows = [(n, n % 2) for n in range(40)] + [
        (0, 1),
        (1, None),
        (3, 7),
        (None, 1),
        (99, 0),
    ]
    labels = create_df(spark, "doc_id long, quality int", label_rows)
    model = fit_quality_model(documents(spark, make_documents(texts) * 2), labels)
    assert model.bias == 0
    result = with_quality_score(odd_docs.withColumn("Score", F.lit("stale")), model)
    scores = bag(result, "doc_id", "score")
    assert len(scores) == len(odd_rows) and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2] and dict(scores)[10] > 0.9
    assert has_clashing_columns(result)


def test_sample_rows_limits_training_set_size(spark):
    docs = documents(spark, make_documents(["text"] * 50))
    model = fit_quality_model(docs, docs.withColumn("quality", F.lit(1)), sample_rows=9)
    assert model.bias == pytest.approx(np.log(10))


def test_scores_default_to_one_half_without_labels(odd_docs, no_docs):
    model = fit_quality_model(odd_docs, no_docs.withColumn("quality", F.lit(1)))
    assert set(rows(with_quality_score(odd_docs, model), "score")) == {(0.5,)}
    assert rows(with_quality_score(no_docs, model)) == []
