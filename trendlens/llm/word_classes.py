"""Assign a class to every word in a corpus using two-stage exchange clustering.

The first stage builds the classes by moving *items* between them until a pass brings no gain. An
item is either a single frequent word or a bucket of other words grouped by suffix. Items also
provide a class for out-of-vocabulary words.

The second stage scores every word, however rare, against every class using its own neighbours, and
reassigns it if another class fits better than its item's. All words are processed in parallel on
the executors, as in the distributed exchange algorithm of Uszkoreit and Brants (2008).
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrow_text import (
    with_small_arrow_batches,
    lengths_to_offsets,
    iter_text_chunks,
    split_words,
)
from trendlens.llm.exchange import (
    count_class_bigrams,
    cluster_by_exchange,
    reassign_words,
)
from trendlens.llm.tallies import distributed_bincount
from trendlens.sources.scratch import materialize_as_table

ENDING_CHARS = 3

# Longer words are excluded from frequent-word lists, which bounds the size of those lists.
FREQUENT_WORD_BYTES = 64

CHUNK_BYTES = 4 * 1024 * 1024

# A task flushes its counts to the shuffle once it buffers this many distinct words or occurrences.
_WORDS_PER_FLUSH = 1_000_000
_USES_PER_FLUSH = 2_000_000

_NEIGHBOURS_SCHEMA = "word string, cells array<short>, counts array<int>"
_VOCABULARY_SCHEMA = "word string, count long, word_class int, moved boolean"


class ItemIndex(NamedTuple):
    """Maps words to item ids: 0 is end of text, then the frequent ``words``, then suffix buckets."""

    words: pa.Array
    groups: int

    def count(self) -> int:
        """Return the number of items."""
        return 1 + len(self.words) + self.groups

    def of(self, words: pa.Array) -> np.ndarray:
        """Return each word's item id."""
        ranks = look_up_ranks(words, self.words)
        suffixes = pc.utf8_slice_codeunits(words.filter(ranks < 0), -ENDING_CHARS)
        suffixes = suffixes.dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()],
            int,
        )
        item_ids = 1 + ranks.astype(np.int64)
        item_ids[ranks < 0] = (
            1 + len(self.words) + (hashes % self.groups)[suffixes.indices.to_numpy()]
        )
        return item_ids


class ItemClasses(NamedTuple):
    """The class assigned to each item, and the resulting class bigram counts."""

    items: ItemIndex
    assigned: np.ndarray
    pairs: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class of each word's item."""
        return self.assigned[self.items.of(words)]


def cluster_items(
    docs: DataFrame, classes: int, single_words: int, groups: int
) -> ItemClasses:
    """Cluster items into classes using the item bigram counts of the whole corpus."""
    partial_counts = _select_texts(docs).mapInArrow(
        _count_words, "word string, count long"
    )
    word_counts = materialize_as_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    item_index = ItemIndex(
        collect_top_words(word_counts, single_words)["word"].combine_chunks(), groups
    )
    num_items = item_index.count()

    def get_bigram_bins(texts: pa.Array) -> np.ndarray:
        words, text_indices = split_lowercase_words(texts)
        stream, _ = add_boundary_markers(item_index.of(words), text_indices, len(texts))
        return stream[:-1] * num_items + stream[1:]

    bigrams = distributed_bincount(
        docs, get_bigram_bins, num_items * num_items
    ).reshape(num_items, num_items)
    assignments = cluster_by_exchange(bigrams, classes)
    return ItemClasses(
        item_index,
        assignments.astype(np.uint8),
        count_class_bigrams(bigrams, assignments, classes),
    )


def assign_word_classes(docs: DataFrame, item_classes: ItemClasses) -> DataFrame:
    """Return each ``word``, its ``count``, its ``word_class`` and whether it ``moved`` class.

    Each task counts a word's neighbours by class, and the partial counts are summed in a streaming
    pass, so the most frequent word needs no more memory than a rare one.
    """
    return (
        _select_texts(docs)
        .mapInArrow(
            lambda batches: _count_neighbours(batches, item_classes), _NEIGHBOURS_SCHEMA
        )
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            lambda batches: _reassign_word_batches(batches, item_classes),
            _VOCABULARY_SCHEMA,
        )
    )


def collect_top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the rows of the ``limit`` most frequent words, breaking ties by byte order."""
    short_words = vocabulary.filter(F.octet_length("word") <= FREQUENT_WORD_BYTES)
    # Find the cutoff from a histogram of counts: n tokens give fewer than sqrt(2n) distinct counts.
    histogram = (
        short_words.groupBy(F.col("count").alias("level"))
        .count()
        .orderBy(F.desc("level"))
        .toArrow()
    )
    cutoffs = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) >= limit
    ]
    frequent_words = short_words.filter(F.col("count") >= int(cutoffs.max(initial=0)))
    return frequent_words.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with ASCII letters lowercased, and the index of each word's text."""
    return split_words(pc.ascii_lower(texts))


def look_up_ranks(words: pa.Array, ranked_words: pa.Array) -> np.ndarray:
    """Return each word's index in ``ranked_words``, or -1 if it is missing."""
    return pc.index_in(words, ranked_words.cast(words.type)).fill_null(-1).to_numpy()


def add_boundary_markers(
    values: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``values`` with a 0 before the first text and after each, and the words' positions."""
    stream = np.zeros(1 + len(values) + num_texts, dtype=values.dtype)
    positions = 1 + np.arange(len(values)) + text_indices
    stream[positions] = values
    return stream, positions


def _select_texts(docs: DataFrame) -> DataFrame:
    return with_small_arrow_batches(docs.select("text"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_word = pa.Table.from_batches(buffer).group_by("word", use_threads=False)
        totals = by_word.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return totals.to_batches(max_chunksize=2**16)

    buffer = []
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
            counts = pc.value_counts(split_lowercase_words(texts)[0])
            buffer.append(pa.record_batch(counts.flatten(), ["word", "count"]))
            if sum(map(len, buffer)) > _WORDS_PER_FLUSH:
                yield from merge_counts(buffer)
                buffer = []
    if buffer:
        yield from merge_counts(buffer)
    pa.default_memory_pool().release_unused()


def _count_neighbours(
    batches: Iterator[pa.RecordBatch], item_classes: ItemClasses
) -> Iterator[pa.RecordBatch]:
    """Yield sparse ``counts`` per word, with ``cells`` indexing preceding, then following classes."""
    buffer = []
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
            words, text_indices = split_lowercase_words(texts)
            encoded = words.dictionary_encode()
            classes = item_classes.of(encoded.dictionary)[encoded.indices.to_numpy()]
            stream, positions = add_boundary_markers(classes, text_indices, len(texts))
            occurrences = {
                "word": encoded,
                "before": stream[positions - 1],
                "after": stream[positions + 1],
            }
            buffer.append(pa.record_batch(occurrences))
            if sum(map(len, buffer)) > _USES_PER_FLUSH:
                yield from _by_word(buffer, len(item_classes.pairs))
                buffer = []
    if buffer:
        yield from _by_word(buffer, len(item_classes.pairs))
    pa.default_memory_pool().release_unused()


def _by_word(buffer: list[pa.RecordBatch], classes: int) -> list[pa.RecordBatch]:
    occurrences = pa.concat_batches(buffer)
    words = occurrences["word"].dictionary
    width = 2 * classes
    keys = np.stack([occurrences["before"], occurrences["after"]], dtype=np.int64)
    keys[1] += classes
    keys += occurrences["word"].indices.to_numpy() * np.int64(width)
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(words) + 1) * width)
    columns = {
        "word": words,
        "cells": pa.ListArray.from_arrays(offsets, (keys % width).astype(np.int16)),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }
    return pa.table(columns).to_batches(max_chunksize=2**15)


def _reassign_word_batches(
    batches: Iterator[pa.RecordBatch], item_classes: ItemClasses
) -> Iterator[pa.RecordBatch]:
    for words, neighbour_counts in _sum_counts_by_word(
        batches, 2 * len(item_classes.pairs)
    ):
        old_classes = item_classes.of(words)
        new_classes = reassign_words(neighbour_counts, old_classes, item_classes.pairs)
        yield pa.record_batch(
            {
                "word": words,
                "count": neighbour_counts.sum(axis=1).astype(np.int64) // 2,
                "word_class": new_classes.astype(np.int32),
                "moved": new_classes != old_classes,
            }
        )


def _sum_counts_by_word(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the distinct words of sorted batches with their summed counts as dense rows.

    A batch's last word may continue in the next batch, so its counts are carried over.
    """
    pending, pending_sums = [], 0
    for batch in batches:
        encoded = pa.concat_arrays([*pending, batch["word"]]).dictionary_encode()
        words, bins = encoded.dictionary, batch["cells"]
        word_indices = (
            encoded.indices[len(pending) :].take(bins.value_parent_indices()).to_numpy()
        )
        keys = word_indices * np.int64(width) + bins.flatten().to_numpy()
        sums = np.bincount(keys, batch["counts"].flatten(), len(words) * width).reshape(
            -1, width
        )
        sums[0] += pending_sums
        yield words[:-1], sums[:-1]
        pending, pending_sums = [words[-1:]], sums[-1]
    if pending:
        yield pending[0], pending_sums[None]
