"""Tests for unique keys, fold assignment, text chunking and distributed counts."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tests.comparing import bag
from tests.llm.samples import doc, documents, words
from trendlens.llm.arrow_text import iter_text_chunks, split_words, segment_sums
from trendlens.llm.corpus import in_fold, wrap_with_unique_key
from trendlens.llm.tallies import distributed_bincount


def test_keys_are_unique_and_independent_of_partitioning(
    odd_docs, odd_rows, at_either_size
):
    actual = bag(wrap_with_unique_key(odd_docs), "key", "doc.doc_id", "doc.n_chars")
    assert len({key for key, _, _ in actual}) == len(odd_rows)
    assert [key for key, doc_id, _ in actual if doc_id == 11] == [
        (11, 0),
        (11, 1),
        (11, 2),
    ]
    assert [doc_id for _, doc_id, _ in actual[-2:]] == [None, None]
    assert (
        bag(
            wrap_with_unique_key(odd_docs.repartition(5)),
            "key",
            "doc.doc_id",
            "doc.n_chars",
        )
        == actual
    )


def test_folds_are_assigned_by_crc32_of_id_string(spark):
    ids = [-7, 0, *range(100, 120), 2**63 - 1]
    docs = documents(spark, [doc(doc_id, "") for doc_id in [None, *ids]])
    expected = [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in ids]
    assert bag(docs, "doc_id", in_fold(2, 4)) == [(None, False), *expected]


def test_chunking_preserves_order_without_splitting_texts():
    texts = pa.array(["ab", None, "cd", "efghij", "k"])
    assert [chunk.to_pylist() for chunk in iter_text_chunks(texts, 4)] == [
        ["ab", "", "cd"],
        ["efghij"],
        ["k"],
    ]


def test_words_are_split_on_ascii_whitespace_only(odd_rows):
    texts = [row["text"] or "" for row in odd_rows]
    actual_words, text_indices = split_words(pa.array(["skipped", *texts])[1:])
    expected = [
        (word, index) for index, text in enumerate(texts) for word in words(text)
    ]
    assert list(zip(actual_words.to_pylist(), text_indices)) == expected


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_distributed_bincount_aggregates_across_partitions(odd_docs, odd_rows):
    actual = distributed_bincount(
        odd_docs.repartition(4), lambda texts: pc.utf8_length(texts).to_numpy(), 2**21
    )
    expected = Counter(len(row["text"] or "") for row in odd_rows)
    assert {
        bin_index: actual[bin_index] for bin_index in np.flatnonzero(actual)
    } == expected
