"""Pack documents into training sequences using first-fit decreasing (Johnson, 1973).

Documents are partitioned by a seeded hash into groups that fit in a task's memory, and each group
is tokenized and packed independently. With thousands of documents per group, the efficiency lost by
not packing across groups is negligible.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrow_text import lengths_to_offsets
from trendlens.llm.corpus import wrap_with_unique_key
from trendlens.llm.sharding import argsort_by_key, map_buckets, assign_random_buckets
from trendlens.llm.tokenizing import Encoder

SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens int, ids binary,
    pieces array<struct<
        doc_id: long, copy: long, doc_tokens: long, start: long, length: long, offset: long
    >>
"""

# A task needs about ten times this much memory to tokenize and pack a group.
GROUP_BYTES = 16 * 1024 * 1024

# Target group count for a small corpus, reduced if groups would have too few documents.
_PARALLEL_GROUPS, _MIN_GROUP_DOCS = 8, 1000

_TOKENS_PER_BATCH = 1024 * 1024


class TournamentTree:
    """Track remaining capacity per bin. Each internal node stores the maximum of its children."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Place an item in the first bin with enough capacity and return the bin index."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        bin_index = node - self._leaves
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Return the bin index of each item. Items of equal size are placed in input order."""
    sizes = np.asarray(sizes, dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    tree = TournamentTree(len(sizes), capacity)
    bins = np.empty(len(sizes), dtype=np.int64)
    bins[order] = [tree.place(size) for size in sizes[order].tolist()]
    return bins


def pack_sequences(
    docs: DataFrame,
    vocabulary: str,
    seq_len: int = 2048,
    eos_id: int = 1,
    pad_id: int = 0,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack documents into sequences of ``seq_len`` ids: ``n_tokens`` tokens followed by padding.

    Each document is tokenized and terminated with ``eos_id``. Only documents longer than a sequence
    are split, into full sequences and a remainder. Each entry in ``pieces`` describes ``length``
    tokens at ``offset`` in the sequence, taken from position ``start`` of a document with
    ``doc_tokens`` tokens. Sequence ids are not contiguous.
    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.

    Null or empty text yields only ``eos_id``. Rows that share an id, including null, are all packed
    and distinguished by ``copy``. Pieces of equal length are placed in seeded random order. Other
    columns are ignored, and empty input gives empty output.
    """
    if seq_len < 1:
        raise ValueError("a sequence must hold at least one token")
    records = wrap_with_unique_key(docs.select(F.col("doc_id").cast("long"), "text"))
    min_groups = min(max(docs.count() // _MIN_GROUP_DOCS, 1), _PARALLEL_GROUPS)
    bucketed, n_groups, _ = assign_random_buckets(
        records, seed, group_bytes, min_groups
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _build_sequences(
            *_tokenize_group(batches, vocabulary), seq_len, eos_id, pad_id, seed
        )
        # The worker is reused across tasks and would otherwise retain the whole group's memory.
        pa.default_memory_pool().release_unused()

    return map_buckets(
        bucketed.select("bucket", "key", "doc.*"), n_groups, pack, SEQUENCE_SCHEMA
    )


def _tokenize_group(
    batches: Iterator[pa.RecordBatch], vocabulary: str
) -> tuple[pa.Table, pa.ListArray]:
    """Return the group's rows without the ``text`` column, and each row's token ids."""
    group = pa.concat_batches(list(batches))
    return pa.table(group.drop_columns("text")), Encoder(vocabulary).encode(
        group["text"]
    )


def _build_sequences(
    group: pa.Table,
    token_ids: pa.ListArray,
    seq_len: int,
    eos_id: int,
    pad_id: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    bucket_id = group["bucket"][0].as_py()
    tokens = token_ids.values.to_numpy()
    bounds = token_ids.offsets.to_numpy().astype(np.int64)
    doc_tokens = np.diff(bounds) + 1
    doc_order = np.random.default_rng([seed % 2**64, bucket_id]).permutation(
        argsort_by_key(group)
    )
    rows, starts, sizes, bins = _assign_pieces_to_bins(doc_order, doc_tokens, seq_len)
    bin_offsets = lengths_to_offsets(np.bincount(bins))
    token_offsets = lengths_to_offsets(sizes)
    offsets = token_offsets[:-1] - token_offsets[bin_offsets[bins]]
    pieces = pa.record_batch(
        {
            "doc_id": group["doc_id"].combine_chunks().take(rows),
            "copy": pc.struct_field(group["key"].combine_chunks(), "copy").take(rows),
            "doc_tokens": doc_tokens[rows],
            "start": starts,
            "length": sizes,
            "offset": offsets,
        }
    ).to_struct_array()

    batch_size = max(_TOKENS_PER_BATCH // seq_len, 1)
    for first_bin in range(0, len(bin_offsets) - 1, batch_size):
        splits = bin_offsets[first_bin : first_bin + batch_size + 1]
        batch = np.full((len(splits) - 1, seq_len), pad_id, dtype="<u4")
        for piece in range(splits[0], splits[-1]):
            row, dest = (
                rows[piece],
                batch[bins[piece] - first_bin, offsets[piece] :][: sizes[piece]],
            )
            content = tokens[bounds[row] + starts[piece] : bounds[row + 1]][
                : sizes[piece]
            ]
            dest[: len(content)], dest[len(content) :] = content, eos_id
        yield pa.record_batch(
            {
                "sequence_id": (bucket_id << 32) + first_bin + np.arange(len(batch)),
                "n_tokens": np.diff(token_offsets[splits]).astype(np.int32),
                "ids": [row.tobytes() for row in batch],
                "pieces": pa.ListArray.from_arrays(
                    splits - splits[0], pieces[splits[0] : splits[-1]]
                ),
            }
        )


def _assign_pieces_to_bins(
    order: np.ndarray, doc_tokens: np.ndarray, seq_len: int
) -> list[np.ndarray]:
    """Split documents into pieces and return each one's row, start, size and bin, sorted by bin."""
    counts = -(-doc_tokens[order] // seq_len)
    rows = np.repeat(order, counts)
    starts = (
        np.arange(len(rows)) - np.repeat(lengths_to_offsets(counts)[:-1], counts)
    ) * seq_len
    sizes = np.minimum(doc_tokens[rows] - starts, seq_len)
    bins = first_fit_decreasing(sizes, seq_len)
    bin_order = np.argsort(bins, kind="stable")
    return [column[bin_order] for column in (rows, starts, sizes, bins)]
