"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Text is lowercased, and each run of characters other than letters and marks is collapsed to one
separator. Character n-grams of length 1 to 3 are hashed to features, weighted by TF-IDF, and
L2-normalized. Term frequencies are not scaled sublinearly, so mixed-language text is classified as
its dominant language.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.numbers import total
from trendlens.llm.arrow_text import (
    with_small_arrow_batches,
    join_strings,
    iter_text_chunks,
    segment_sums,
)
from trendlens.llm.ftrl import (
    FtrlParams,
    SparseRow,
    fit_temperature,
    fit_weights,
    softmax,
)
from trendlens.llm.tallies import distributed_bincount
from trendlens.operators.joins import join_lookup
from trendlens.sources.scratch import materialize_with_metrics

UNDETERMINED = "und"

FEATURE_BITS, LONGEST_NGRAM = 18, 3

# Row and byte limits for the training sample, split equally across languages.
SAMPLE_ROWS, SAMPLE_BYTES = 4000, 32 * 1024 * 1024

# Every Nth sampled text is held out of training for temperature calibration.
_CALIBRATION_STRIDE = 5

# Length range of the excerpt added for each sampled text, so training also covers short texts.
_EXCERPT_CHARS = (4, 64)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 128 * 1024


class LanguageModel(NamedTuple):
    """A fitted model. ``rows`` maps features to ``weights`` rows; unused ones share a zero row."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    params: FtrlParams = FtrlParams(),
    seed: int = 0,
) -> LanguageModel:
    """Fit a model that predicts ``label_col`` from ``text``.

    Rows with a null label or no letters are ignored. Document frequencies are computed over all
    remaining rows. Weights are fitted on a seeded, deduplicated sample of whole texts, limited by
    ``sample_rows`` and ``sample_bytes``. Each language may exceed its quota by one text.
    """
    labelled = docs.select(F.col(label_col).alias("label"), "text").filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample, n_docs = _balanced_sample(labelled, sample_rows, sample_bytes, seed)
    doc_freqs = distributed_bincount(labelled, _extract_features, 2**FEATURE_BITS)
    idf = (np.log((1 + n_docs) / (1 + doc_freqs)) + 1).astype(np.float32)

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    rows = _to_sparse_rows(texts, idf) + _to_sparse_rows(
        _sample_excerpts(texts, seed), idf
    )
    labels = np.tile(labels, 2)
    is_holdout = np.tile(sample["place"].to_numpy() % _CALIBRATION_STRIDE == 0, 2)
    train, holdout = (
        [rows[i] for i in np.flatnonzero(mask)] for mask in (~is_holdout, is_holdout)
    )
    weights = fit_weights(
        train, labels[~is_holdout], (len(idf), len(languages)), params, seed
    )
    logits = np.array([values @ weights[features] for features, values in holdout])
    temperature = fit_temperature(logits, labels[is_holdout])

    is_active = weights.any(axis=1)
    compact_weights = np.vstack([np.zeros_like(weights[:1]), weights[is_active]])
    row_indices = (np.cumsum(is_active) * is_active).astype(np.int32)
    return LanguageModel(
        languages.tolist(), idf, row_indices, compact_weights, temperature
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's most likely language, ``lang_pred``, and probability, ``lang_score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically. Rows are scored independently, so duplicate rows and
    null ids are preserved, and empty input gives empty output.
    Existing columns with the output names are overwritten; all others are preserved.
    """

    @F.arrow_udf("struct<language: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(chunk, model)
                for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
            ]
        )

    prediction = predict_language("text")
    output_cols = {
        "lang_pred": prediction["language"],
        "lang_score": prediction["score"],
    }
    return with_small_arrow_batches(docs).withColumns(output_cols)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose language scores at least ``min_score`` and is in ``wanted``, if provided.

    Rows are returned unchanged. Those with an undetermined language are always dropped.
    """
    scored = with_language(docs.select(F.struct("*").alias("doc"), "text"), model)
    allowed_languages = [
        lang for lang in wanted or model.languages if lang != UNDETERMINED
    ]
    is_match = F.col("lang_pred").isin(allowed_languages) & (
        F.col("lang_score") >= min_score
    )
    return scored.filter(is_match).select("doc.*")


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text, returning CSR-style feature indices, counts and offsets."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, empty)
    codes = _normalize_code_points(
        np.frombuffer(join_strings(padded).as_py().encode("utf-32-le"), np.uint32)
    )
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(padded).to_numpy()
    )
    keep_mask = np.append(
        True, (codes[1:] | codes[:-1] != 0) | (text_ids[1:] != text_ids[:-1])
    )
    codes = codes[keep_mask]
    text_ids = text_ids[keep_mask] << FEATURE_BITS

    keys = []
    hashes = np.ones(len(codes), dtype=np.uint32)
    for shift in range(LONGEST_NGRAM):
        last_codes = codes[shift:]
        hashes = (hashes[: len(last_codes)] + last_codes) * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 15) * _HASH_MULTIPLIER
        start_ids = text_ids[: len(last_codes)]
        keys.append(
            (start_ids | hashes >> (32 - FEATURE_BITS))[start_ids == text_ids[shift:]]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return (keys & 2**FEATURE_BITS - 1).astype(np.int32), counts, offsets


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and marks, and map all other characters to 0."""
    unique_codes = np.flatnonzero(np.bincount(code_points))
    characters = pa.array(map(chr, unique_codes), pa.string())
    lookup = np.zeros(unique_codes[-1] + 1, dtype=np.uint32)
    lookup[unique_codes] = list(map(ord, pc.utf8_lower(characters).to_pylist()))
    lookup[unique_codes] *= np.asarray(
        pc.match_substring_regex(characters, r"[\pL\pM]")
    )
    return lookup.take(code_points)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [count_ngrams(chunk)[0] for chunk in iter_text_chunks(texts, _CHUNK_BYTES)]
    )


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, counts, offsets = count_ngrams(texts)
    values = counts.astype(np.float32) * idf.take(features)
    norms = np.sqrt(segment_sums(values * values, offsets), dtype=np.float32)
    return features, values / np.repeat(norms, np.diff(offsets)), offsets


def _to_sparse_rows(texts: pa.Array, idf: np.ndarray) -> list[SparseRow]:
    rows = []
    for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
        features, values, offsets = _compute_tf_idf(chunk, idf)
        rows += zip(np.split(features, offsets[1:-1]), np.split(values, offsets[1:-1]))
    return rows


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    lang_ids = np.zeros(len(texts), dtype=np.int64)
    scores = np.zeros(len(texts))
    if model.languages:
        features, values, offsets = _compute_tf_idf(texts, model.idf)
        rows = model.rows.take(features).astype(np.intp)
        logits = [
            segment_sums(weights.take(rows) * values, offsets)
            for weights in model.weights.T
        ]
        probs = softmax(np.column_stack(logits) / model.temperature)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        lang_ids = (1 + probs.argmax(axis=1)) * has_letter
        scores = probs.max(axis=1) * has_letter
    languages = pa.array([UNDETERMINED, *model.languages]).take(lang_ids)
    return pa.StructArray.from_arrays([languages, scores], ["language", "score"])


def _balanced_sample(
    labelled: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> tuple[pa.Table, int]:
    """Return a sample stratified by ``label`` and ranked by ``place``, and the input row count."""
    hashed = labelled.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    counts = hashed.groupBy("label").agg(
        F.count("*").alias("rows"), F.count_distinct("draw").alias("texts")
    )
    counts, metrics = materialize_with_metrics(
        counts, languages=F.count("*"), rows=total("rows")
    )
    share = 1 / max(metrics["languages"], 1)
    # Downsample first to keep window partitions small. The margin makes a shortfall very unlikely.
    is_candidate = F.col("draw") / 2.0**64 + 0.5 <= (
        1.25 * share * max_rows + 25
    ) / F.col("texts")
    candidates = join_lookup(hashed, counts, ["label"]).filter(is_candidate).distinct()
    window = Window.partitionBy("label").orderBy("draw", "text")
    prior_bytes = F.sum(F.octet_length("text")).over(window) - F.octet_length("text")
    ranked = candidates.withColumns(
        {"place": F.row_number().over(window), "earlier": prior_bytes}
    )
    within_quota = (F.col("place") - 1 < share * max_rows) & (
        F.col("earlier") < share * max_bytes
    )
    sample = ranked.filter(within_quota).select("label", "place", "text").toArrow()
    return (
        sample.sort_by([("label", "ascending"), ("place", "ascending")]),
        metrics["rows"],
    )


def _sample_excerpts(texts: pa.Array, seed: int) -> pa.Array:
    rng = np.random.default_rng(seed % 2**64)
    excerpts = []
    for text in texts.to_pylist():
        length = int(np.exp(rng.uniform(*np.log(_EXCERPT_CHARS))))
        start = text.rfind(" ", 0, rng.integers(max(len(text) - length, 1))) + 1
        excerpts.append(text[start : start + length])
    return pa.array(excerpts, pa.string())
