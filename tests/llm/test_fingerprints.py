"""Tests for document fingerprints (multiset hashes of paragraphs)."""

import hashlib
import struct

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.building import create_df
from tests.comparing import rows
from tests.llm.samples import has_clashing_columns, generate_text, words
from trendlens.llm.fingerprints import (
    to_hex,
    remove_paragraphs,
    fingerprint,
    add_paragraphs,
    estimate_cosine_similarity,
    with_fingerprints,
)

A, B, C = "abc"


def reference_fingerprint(text):
    uniform_sums, sign_sums = [0] * 8, [0] * 128
    for paragraph in filter(words, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).hexdigest().encode()
        seeds = [
            xxh64_intdigest(struct.pack("<i", counter), 42) for counter in range(10)
        ]
        hashes = [xxh64_intdigest(digest, seed) for seed in seeds]
        uniform_sums = [
            total + hash_value for total, hash_value in zip(uniform_sums, hashes)
        ]
        bits = hashes[8] | hashes[9] << 64
        sign_sums = [
            total + 2 * (bits >> lane & 1) - 1 for lane, total in enumerate(sign_sums)
        ]
    return [total % 2**32 for total in uniform_sums] + [
        total % 2**16 for total in sign_sums
    ]


def evaluate(spark, expression, *input_rows):
    schema_ddl = ", ".join(f"{name} string" for name in "abc"[: len(input_rows[0])])
    return [
        value for (value,) in rows(create_df(spark, schema_ddl, input_rows), expression)
    ]


def test_edge_case_fingerprints_match_reference(odd_docs, odd_rows):
    result_df = with_fingerprints(odd_docs.withColumn("fingerprint", F.lit("stale")))
    actual = rows(result_df, "text", "fingerprint")
    assert len(actual) == len(odd_rows)
    assert all(lanes == reference_fingerprint(text) for text, lanes in actual)
    assert has_clashing_columns(result_df)


def test_empty_input_returns_no_rows(no_docs):
    assert rows(with_fingerprints(no_docs)) == []


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates(spark):
    pairs = [
        ("x\ny\nx", "y\n\nx\n \nx\n"),
        ("x\ny\nx", "x\ny"),
        ("x\n" * 2**16, ""),
        (None, " "),
    ]
    assert evaluate(spark, fingerprint(A) == fingerprint(B), *pairs) == [
        True,
        False,
        False,
        True,
    ]


def test_incremental_updates_match_full_recomputation(spark):
    old = generate_text("old", 500)
    new = generate_text("new", 30)
    texts = [(old, new, f"{new}\n{old}"), (None, new, new), (old, "", old)]
    assert all(
        evaluate(spark, add_paragraphs(fingerprint(A), B) == fingerprint(C), *texts)
    )
    assert all(
        evaluate(spark, remove_paragraphs(fingerprint(C), B) == fingerprint(A), *texts)
    )


def test_cosine_similarity_estimates_paragraph_overlap(spark):
    base = generate_text(1, 1200).split("\n")
    other = generate_text(2, 1200).split("\n")
    pairs = [
        ("\n".join(base), "\n".join(base[:overlap] + other[overlap:]))
        for overlap in (0, 30, 60, 90)
    ]
    similarity = estimate_cosine_similarity(fingerprint(A), fingerprint(B))
    assert evaluate(spark, similarity, *pairs) == pytest.approx(
        [0, 0.3, 0.6, 0.9], abs=0.2
    )
    assert evaluate(spark, similarity, ("x\ny", "y\nx"), (None, ""), ("", "x")) == [
        1,
        1,
        0,
    ]


def test_hex_encoding_has_fixed_width(spark):
    lanes = reference_fingerprint("x")
    expected_hex = "".join(
        f"{value:0{8 if lane < 8 else 4}x}" for lane, value in enumerate(lanes)
    )
    assert evaluate(spark, to_hex(fingerprint(A)), ("x",), ("",)) == [
        expected_hex,
        "0" * 576,
    ]
