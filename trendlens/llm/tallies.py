"""Distributed aggregation of counts over a corpus into a fixed-length vector."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrow_text import with_small_arrow_batches, iter_text_chunks

_SLICE_SIZE = 16_384
_SLICE_SCHEMA = "start long, cells array<short>, counts array<long>"

# Pre-aggregate slices in groups of this many tasks, so that no reducer reads from all tasks.
_TASKS_PER_MERGE = 1024


def distributed_bincount(
    docs: DataFrame, get_bins: Callable[[pa.Array], np.ndarray], num_bins: int
) -> np.ndarray:
    """Apply ``get_bins`` to all texts in chunks and count the occurrences of each bin index.

    Each task counts locally, and a shuffle sums the non-zero counts per slice. The driver collects
    at most one vector of ``num_bins`` counts, regardless of corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, dtype=np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                np.add.at(counts, get_bins(texts), 1)
        return _to_sparse_batches(
            {
                offset: counts[offset : offset + _SLICE_SIZE]
                for offset in range(0, num_bins, _SLICE_SIZE)
            }
        )

    slices = (
        with_small_arrow_batches(docs.select("text"))
        .mapInArrow(count_partition, _SLICE_SCHEMA)
        .withColumn("merge", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
        .repartition("start", "merge")
        .mapInArrow(_merge_slices, _SLICE_SCHEMA)
        .repartition("start")
        .mapInArrow(_merge_slices, _SLICE_SCHEMA)
    )
    totals = np.zeros(num_bins, dtype=np.int64)
    for start, bins, counts in _iter_slices(slices.toArrow().to_batches()):
        totals[start:][bins] = counts
    return totals


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(_SLICE_SIZE, dtype=np.int64))
    for start, bins, counts in _iter_slices(batches):
        sums[start][bins] += counts
    return _to_sparse_batches(sums)


def _to_sparse_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for start, counts in slices.items():
        bins = np.flatnonzero(counts).astype(np.int16)
        if len(bins):
            yield pa.record_batch(
                {"start": [start], "cells": [bins], "counts": [counts[bins]]}
            )


def _iter_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start, bins, counts in zip(batch["start"], batch["cells"], batch["counts"]):
            yield start.as_py(), bins.values.to_numpy(), counts.values.to_numpy()
