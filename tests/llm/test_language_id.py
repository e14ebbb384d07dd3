"""Tests for character n-grams, FTRL training and language prediction."""

from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import bag, rows
from tests.llm.samples import (
    SYLLABLES,
    write_data_folder,
    doc,
    documents,
    has_clashing_columns,
    generate_text,
    read_rows,
)
from trendlens.llm.ftrl import FtrlParams, fit_temperature, fit_weights, softmax
from trendlens.llm.language_id import (
    count_ngrams,
    fit_language_model,
    filter_by_language,
    with_language,
)
from trendlens.llm.queries import document_languages


@pytest.fixture(scope="module")
def labelled(spark):
    langs = list(SYLLABLES) * 40
    return documents(
        spark,
        [
            doc(doc_id, generate_text(doc_id, 30, lang), lang)
            for doc_id, lang in enumerate(langs)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_ngrams_are_counted_within_each_text():
    features, counts, offsets = count_ngrams(
        pa.array(["Ab, ÄB ab!", "", "ab 12 äb\nAB", "漢🙂"])
    )
    for row, normalized in enumerate([" ab äb ab ", " ", " ab äb ab ", " 漢 "]):
        ngrams = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(counts[offsets[row] : offsets[row + 1]]) == sorted(
            ngrams.values()
        )
    assert features[: offsets[1]].tolist() == features[offsets[2] : offsets[3]].tolist()


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=900)
    sparse_rows = [
        (np.array([label, rng.integers(3, 200)]), np.ones(2)) for label in labels
    ]
    weights = fit_weights(sparse_rows, labels, (200, 3), FtrlParams(l1=1))
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()
    assert fit_weights(sparse_rows, labels, (200, 3), FtrlParams(l1=0))[3:].any()
    assert (
        fit_weights(sparse_rows, labels, (200, 3), FtrlParams(l1=1, l2=900)).max()
        < weights.max() / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(8000, 4))
    labels = np.array([rng.choice(4, p=probs) for probs in softmax(logits)])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = bag(document_languages(spark, sample_dir))
    docs = read_rows(sample_dir)
    true_labels = {row["doc_id"]: row["lang"] for row in docs}
    holdout_results = {
        doc_id: (true_labels[doc_id] == lang, score)
        for doc_id, is_holdout, lang, score in predictions
        if is_holdout
    }
    accuracy, confidence = np.mean(list(holdout_results.values()), axis=0)
    assert accuracy > 0.97 and confidence == pytest.approx(accuracy, abs=0.03)
    relabelled = [
        row | {"lang": "xx"} if row["doc_id"] in holdout_results else row
        for row in docs
    ]
    assert (
        bag(document_languages(spark, write_data_folder(tmp_path, relabelled[::-1])))
        == predictions
    )


def test_prediction_uses_full_text(spark, model):
    mixed_docs = [
        doc(
            0,
            f"{generate_text(0, 1500, prefix_lang)}\n{generate_text(0, 5000, main_lang)}",
            main_lang,
        )
        for prefix_lang, main_lang in permutations(SYLLABLES, 2)
    ]
    predictions = rows(
        with_language(documents(spark, mixed_docs), model), "lang", "lang_pred"
    )
    assert all(lang == predicted for lang, predicted in predictions)


def test_idf_uses_all_rows_regardless_of_sample_size(labelled, model):
    sampled_model = fit_language_model(labelled, sample_bytes=1)
    assert sampled_model.languages == ["de", "en", "fr"] and np.array_equal(
        sampled_model.idf, model.idf
    )
    assert len(sampled_model.weights) < len(model.weights)


def test_handles_edge_case_documents(odd_docs, odd_rows, model):
    result_df = with_language(odd_docs.withColumn("lang_pred", F.lit(0)), model)
    predictions = bag(result_df, "doc_id", "lang_pred", "lang_score", "lang")
    assert [row[:3] for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (1, 2, 3, 7)
    ]
    assert all(
        row[1] == row[3] and row[2] > 0.9
        for row in predictions
        if row[0] in (None, 8, 11, 12)
    )
    assert len(predictions) == len(odd_rows) and has_clashing_columns(result_df)
    filtered_df = filter_by_language(odd_docs, model, 0.9, wanted=["de", "fr"])
    assert bag(filtered_df, "doc_id") == [
        row[:1] for row in predictions if row[1] != "en" and row[2] >= 0.9
    ]
    assert filtered_df.columns == odd_docs.columns
    assert fit_language_model(odd_docs).languages == ["de", "en", "fr"]


def test_training_and_prediction_handle_empty_input(odd_docs, no_docs, model):
    empty_model = fit_language_model(no_docs)
    assert set(
        rows(with_language(odd_docs, empty_model), "lang_pred", "lang_score")
    ) == {("und", 0)}
    assert (
        rows(filter_by_language(odd_docs, empty_model))
        == rows(with_language(no_docs, model))
        == []
    )
