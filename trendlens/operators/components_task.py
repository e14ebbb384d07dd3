"""Partition-local step of the connected components algorithm."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# Number of Arrow batches processed together. Bounds memory usage per task.
BATCHES_AT_ONCE = 50


def as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert ranked edges to star graphs, linking each node to its lowest-ranked connected node."""
    while chunk := list(islice(batches, BATCHES_AT_ONCE)):
        src, dst, src_rank, dst_rank = pa.concat_batches(chunk).columns
        encoded = pa.concat_arrays([src, dst]).dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
        ranks[endpoints] = np.concatenate([src_rank, dst_rank])
        rank_order = np.argsort(ranks)
        nodes = encoded.dictionary.take(rank_order)
        roots = _find_component_roots(
            np.argsort(rank_order)[endpoints].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch([nodes, nodes.take(roots)], ["src", "dst"])


def _find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while True:
        prev_roots = roots.copy()
        np.minimum.at(
            roots, prev_roots[edges].max(axis=0), prev_roots[edges].min(axis=0)
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        if np.array_equal(roots, prev_roots):
            return roots
