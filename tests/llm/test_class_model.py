"""Tests for exchange clustering and the class bigram model."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import bag, rows
from tests.llm.samples import documents, ascii_lower, make_documents, read_rows, words
from trendlens.llm.class_model import fit_and_score, fit_class_model, score_documents
from trendlens.llm.exchange import count_class_bigrams, cluster_by_exchange
from trendlens.llm.queries import fluency_scores
from trendlens.llm.word_classes import cluster_items, assign_word_classes

END = " "
METRIC_COLUMNS = ("score", "n_tokens", "n_known", "perplexity")
SMALL_MODEL_PARAMS = {"classes": 6, "single_words": 20, "ending_groups": 16}


def tokens(text):
    return [*words(ascii_lower(text)), END]


def get_word_classes(model, word_list):
    """Map each word to its vocabulary class, falling back to the class of its item."""
    fallback_classes = model.carried.item_classes.of(pa.array(word_list)).tolist()
    return dict(zip(word_list, fallback_classes)) | dict(
        rows(model.vocabulary, "word", "word_class")
    )


def generate_sentences(count):
    """Generate sentences with rare nouns and verbs. 10% of each have the other's suffix."""
    rng = random.Random(3)
    nouns = [f"noun{i}{'ion' if i % 10 else 'ate'}" for i in range(200)]
    verbs = [f"verb{i}{'ate' if i % 10 else 'ion'}" for i in range(200)]
    return [f"the {rng.choice(nouns)} {rng.choice(verbs)} now" for _ in range(count)]


def build_reference_scorer(model, train_texts, eval_texts=()):
    """Build a reference scorer from counts over the training texts and the model's six classes."""
    train_tokens = [word for text in train_texts for word in tokens(text)]
    vocabulary = sorted(
        {word for text in [*train_texts, *eval_texts] for word in tokens(text)}
    )
    word_to_class = get_word_classes(model, vocabulary) | {END: 0}
    word_counts = Counter(train_tokens)
    class_counts = Counter(map(word_to_class.get, train_tokens))
    types_per_class = Counter(
        word_to_class[word] for word in word_counts if word != END
    )
    class_bigrams = Counter(pairwise(map(word_to_class.get, [END, *train_tokens])))
    assert (model.tokens, model.types) == (len(train_tokens), len(word_counts))

    def bigram_prob(prev_word, word):
        prev_class = word_to_class[prev_word]
        word_class = word_to_class[word]
        transition = (class_bigrams[prev_class, word_class] + 0.1) / (
            class_counts[prev_class] + 0.6
        )
        return (
            transition
            * (word_counts[word] + 0.1)
            / (class_counts[word_class] + 0.1 * (types_per_class[word_class] + 1))
        )

    def compute_metrics(text):
        doc_tokens = tokens(text)
        score = math.fsum(
            math.log10(bigram_prob(*pair)) for pair in pairwise([END, *doc_tokens])
        )
        return (
            score,
            len(doc_tokens),
            sum(word in word_counts for word in doc_tokens),
            10 ** (-score / len(doc_tokens)),
        )

    return compute_metrics


def log_likelihood(bigrams, assignments):
    """Return the log-likelihood, up to a constant, minus a penalty for each class in use."""
    class_bigrams = count_class_bigrams(bigrams, assignments, 5)
    joint, marginals = (
        counts[counts > 0] for counts in (class_bigrams, class_bigrams.sum(axis=0))
    )
    return (
        joint @ np.log(joint) - 2 * marginals @ np.log(marginals) - 10 * len(marginals)
    )


def test_exchange_clustering_reaches_local_optimum():
    sequence = np.random.default_rng(1).integers(6, size=3000).cumsum() % 25
    bigrams = np.zeros((25, 25), dtype=np.int64)
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)
    assignments = cluster_by_exchange(bigrams, 5, tolerance=1e-12)
    assert assignments[0] == 0 and set(assignments[1:]) == {1, 2, 3, 4}
    for item in range(1, 25):
        for target_class in range(1, 5):
            candidate = np.where(np.arange(25) == item, target_class, assignments)
            assert (
                log_likelihood(bigrams, candidate)
                <= log_likelihood(bigrams, assignments) + 1e-6
            )


def test_model_learns_parts_of_speech_and_word_order(spark):
    parts_of_speech = [
        ["the", "a"],
        ["red", "old", "big"],
        ["cat", "dog", "owl"],
        ["runs", "naps"],
    ]
    rng = random.Random(0)
    texts = [" ".join(map(rng.choice, parts_of_speech)) for _ in range(300)]
    model = fit_class_model(documents(spark, make_documents(texts)), classes=5)
    word_to_class = dict(rows(model.vocabulary, "word", "word_class"))
    classes = [
        set(map(word_to_class.get, word_group)) for word_group in parts_of_speech
    ]
    assert sorted(map(list, classes)) == [[1], [2], [3], [4]]
    eval_df = documents(spark, make_documents(["A red owl naps", "naps owl red a"]))
    in_order, out_of_order = bag(
        score_documents(eval_df, model), "doc_id", "score", "unigram_score"
    )
    assert (
        in_order[1] == pytest.approx(-math.log10(36), abs=0.2) and out_of_order[1] < -10
    )
    assert in_order[2] == pytest.approx(out_of_order[2])


@pytest.mark.parametrize("carried_words", [0, 10**5])
def test_edge_case_scores_match_reference(odd_docs, odd_rows, carried_words):
    model = fit_class_model(
        odd_docs.filter("lang = 'en'"),
        carried_words=carried_words,
        **SMALL_MODEL_PARAMS,
    )
    texts = [row["text"] for row in odd_rows]
    reference_scorer = build_reference_scorer(
        model, [row["text"] for row in odd_rows if row["lang"] == "en"], texts
    )
    actual = bag(score_documents(odd_docs, model), *METRIC_COLUMNS)
    assert np.array(actual) == pytest.approx(
        np.array(sorted(map(reference_scorer, texts))), rel=1e-9
    )


def test_score_only_rows_are_excluded_from_training(odd_docs, odd_rows):
    model, scores_df = fit_and_score(
        odd_docs, F.col("lang") == "en", carried_words=100, **SMALL_MODEL_PARAMS
    )
    texts = [row["text"] for row in odd_rows]
    reference_scorer = build_reference_scorer(
        model, [row["text"] for row in odd_rows if row["lang"] == "en"], texts
    )
    assert np.array(bag(scores_df, *METRIC_COLUMNS)) == pytest.approx(
        np.array(sorted(map(reference_scorer, texts)))
    )


@pytest.mark.parametrize("carried_words", [0, 150, 10**5])
def test_rare_words_are_reassigned_from_suffix_class(spark, carried_words):
    texts = generate_sentences(3000)
    docs = documents(spark, make_documents(texts))
    model = fit_class_model(
        docs, classes=6, single_words=2, carried_words=carried_words
    )
    entries = rows(model.vocabulary, "word", "word_class", "moved")
    prefix_classes = {(word[:4], word_class) for word, word_class, _ in entries}
    assert (
        len(prefix_classes)
        == len({word_class for _, word_class in prefix_classes})
        == 4
    )
    assert sum(moved for *_, moved in entries) == 40
    actual = [
        row[1:] for row in bag(score_documents(docs, model), "doc_id", *METRIC_COLUMNS)
    ]
    assert np.array(actual) == pytest.approx(
        np.array([*map(build_reference_scorer(model, texts), texts)])
    )


def test_word_classes_are_independent_of_partitioning_and_batch_size(spark, configure):
    docs = documents(spark, make_documents(generate_sentences(600)))
    initial_classes = cluster_items(docs, classes=6, single_words=2, groups=1024)
    vocabulary = bag(assign_word_classes(docs.coalesce(1), initial_classes))
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "100"})
    assert bag(assign_word_classes(docs.repartition(7), initial_classes)) == vocabulary


def test_blank_texts_contribute_only_end_token(spark):
    docs = documents(spark, make_documents([None, "", " \n"]))
    model = fit_class_model(docs, **SMALL_MODEL_PARAMS)
    expected = build_reference_scorer(model, ["", "", ""])("")
    assert (
        rows(score_documents(docs, model), *METRIC_COLUMNS)
        == [pytest.approx(expected)] * 3
    )


def test_model_outperforms_unigram_baseline_on_holdout(spark, sample_dir):
    tokens_by_id = {row["doc_id"]: tokens(row["text"]) for row in read_rows(sample_dir)}
    is_holdout = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in tokens_by_id
    }
    counts = Counter(
        word
        for doc_id, doc_tokens in tokens_by_id.items()
        if not is_holdout[doc_id]
        for word in doc_tokens
    )
    total, gains = counts.total(), []
    for doc_id, *metrics, baseline_score, score, _ in rows(
        fluency_scores(spark, sample_dir)
    ):
        doc_tokens = tokens_by_id.pop(doc_id)
        assert metrics == [
            is_holdout[doc_id],
            len(doc_tokens),
            sum(word in counts for word in doc_tokens),
            total,
        ]
        unigram_probs = [
            (counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for word in doc_tokens
        ]
        assert baseline_score == pytest.approx(
            sum(map(math.log10, unigram_probs)), rel=1e-10
        )
        gains += [(score - baseline_score) / len(doc_tokens)] * is_holdout[doc_id]
    assert not tokens_by_id and np.mean(gains) > 0.1


def test_training_and_scoring_handle_empty_input(spark, no_docs):
    model = fit_class_model(no_docs, **SMALL_MODEL_PARAMS)
    assert (model.tokens, model.types) == (0, 0) and rows(
        score_documents(no_docs, model)
    ) == []
    scores_df = score_documents(documents(spark, make_documents(["a b"])), model)
    assert rows(scores_df, "n_tokens", "n_known", "perplexity") == [
        (3, 0, pytest.approx(6))
    ]
