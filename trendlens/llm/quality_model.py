"""Quality classification using boosted trees trained only on document-level text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrow_text import (
    with_small_arrow_batches,
    join_strings,
    iter_text_chunks,
    split_words,
)
from trendlens.llm.boosting import BoostingParams, Forest, fit_forest
from trendlens.llm.expressions import STOP_WORDS

# Maximum number of labelled training rows. Only features are collected, about 200 bytes per row.
SAMPLE_ROWS = 50_000

# Each category defines a feature: the fraction of a text's bytes that belong to it.
_BYTE_CATEGORIES = {
    "capitals": string.ascii_uppercase.encode(),
    "small_letters": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "signs": string.punctuation.encode(),
    "non_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *_BYTE_CATEGORIES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "stop_words",
    "capitalised_words",
    "top_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_runs",
    "line_words",
    "repeated_lines",
    "finished_lines",
)

_NGRAM_WORDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    params: BoostingParams = BoostingParams(),
    seed: int = 0,
) -> Forest:
    """Fit a binary classifier for ``labels[label_col]`` on at most ``sample_rows`` documents.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Conflicting
    labels for an id resolve to 0. If no valid labels remain, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
    )
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id")
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(sampling_hash).limit(sample_rows)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [extract_text_features(chunk) for chunk in iter_text_chunks(texts)]
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURE_NAMES), values
        )

    sample = (
        with_small_arrow_batches(docs.select("doc_id", "text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            sampling_hash.alias("draw"),
            "label",
            extract_features("text").alias("statistics"),
        )
        # Deduplicate to one row per document id.
        .groupBy("draw", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        pc.list_flatten(sample["statistics"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    return fit_forest(features, sample["label"].to_numpy().astype(float), params)


def with_quality_score(
    docs: DataFrame, model: Forest, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1 as ``output_col``, without a shuffle.

    Null text is scored as empty text, whose features are all 0, and long texts are not truncated.
    A value equal to a split threshold takes the left branch. Rows are scored independently, so
    duplicate rows and null ids are preserved, and empty input gives empty output.
    An existing column with the output name is overwritten; all others are preserved.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        scores = [
            model.probability(extract_text_features(chunk))
            for chunk in iter_text_chunks(texts)
        ]
        return pa.array(np.concatenate(scores))

    return with_small_arrow_batches(docs).withColumn(
        output_col, predict_quality("text")
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    features = _extract_byte_features(texts) | _extract_word_features(texts)
    features |= _extract_line_features(texts, features["words"])
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    sizes = pc.binary_length(texts).to_numpy()
    all_bytes = np.frombuffer(join_strings(texts).as_buffer(), np.uint8)
    bytes_by_text = np.split(all_bytes, sizes.cumsum()[:-1])
    counts = np.array(
        [np.bincount(text_bytes, minlength=256) for text_bytes in bytes_by_text]
    )
    return {
        name: counts[:, list(byte_values)].sum(axis=1) / np.maximum(sizes, 1)
        for name, byte_values in _BYTE_CATEGORIES.items()
    }


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_ids = split_words(texts)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary
    codes = encoded.indices.to_numpy()
    # Count the occurrences of each distinct (text, word) pair.
    pairs, counts = np.unique(text_ids << 32 | codes, return_counts=True)
    text_idx = pairs >> 32
    word_idx = pairs & 0xFFFFFFFF
    n_words = np.bincount(text_idx, counts, len(texts))
    divisor = np.maximum(n_words, 1)

    def mean(values: pa.Array | np.ndarray) -> np.ndarray:
        return (
            np.bincount(text_idx, counts * np.asarray(values)[word_idx], len(texts))
            / divisor
        )

    lengths = pc.utf8_length(vocab).to_numpy()
    max_counts = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(max_counts, text_idx, counts)
    stop_words = pa.array(sorted(STOP_WORDS), vocab.type)
    return {
        "words": n_words,
        "word_length": mean(lengths),
        "short_words": mean(lengths <= 2),
        "long_words": mean(lengths >= 20),
        "stop_words": mean(pc.is_in(pc.utf8_lower(vocab), stop_words)),
        "capitalised_words": mean(pc.utf8_is_upper(vocab)),
        "top_word": max_counts / divisor,
        "repeated_words": np.bincount(text_idx, counts - 1, len(texts)) / divisor,
        "repeated_pairs": _count_repeated_ngrams(codes, text_ids, 2, len(texts))
        / divisor,
        "repeated_runs": _count_repeated_ngrams(
            codes, text_ids, _NGRAM_WORDS, len(texts)
        )
        / divisor,
    }


def _extract_line_features(
    texts: pa.Array, n_words: np.ndarray
) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_nonblank = pc.not_equal(lines, "")
    lines = lines.filter(is_nonblank)
    text_ids = line_lists.value_parent_indices().filter(is_nonblank).to_numpy()
    divisor = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
    has_end_punctuation = np.asarray(pc.not_equal(pc.ascii_rtrim(lines, '.!?"'), lines))
    codes = lines.dictionary_encode().indices.to_numpy()
    return {
        "line_words": n_words / divisor,
        "repeated_lines": _count_repeated_ngrams(codes, text_ids, 1, len(texts))
        / divisor,
        "finished_lines": np.bincount(text_ids, has_end_punctuation, len(texts))
        / divisor,
    }


def _count_repeated_ngrams(
    codes: np.ndarray, text_ids: np.ndarray, n: int, n_texts: int
) -> np.ndarray:
    """Count the n-grams in each text whose hash matches an earlier n-gram in the same text."""
    n_ngrams = max(len(codes) - n + 1, 0)
    hashes = np.zeros(n_ngrams, dtype=np.uint64)
    for shift in range(n):
        hashes = (
            hashes + codes[shift : shift + n_ngrams].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    # The text index fits in the high bits because a chunk has at most a few thousand rows.
    keys = text_ids[:n_ngrams] << 48 | (hashes >> 16).astype(np.int64)
    keys = np.sort(keys[text_ids[:n_ngrams] == text_ids[n - 1 :]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 48, minlength=n_texts)
