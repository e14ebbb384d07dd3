"""Helpers for processing Arrow text columns within a task, in chunks that bound memory usage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MAX_CHUNK_BYTES = 1024 * 1024
MAX_CHUNK_ROWS = 4096

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless it is already set, and return ``df`` unchanged.

    By default a batch of texts is tens of megabytes, and each task holds several copies off-heap.
    The setting is read at execution time, so it must stay set. It does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts totalling at most ``max_bytes``.

    A text over the limit gets its own chunk. Nulls become empty strings.
    """
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
            - 1
            - start
        )
        num_rows = int(np.clip(rows_within_limit, 1, MAX_CHUNK_ROWS))
        yield texts.slice(start, num_rows)
        start += num_rows


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_indices = word_lists.value_parent_indices()
    is_word = pc.not_equal(words, "")
    return words.filter(is_word), text_indices.filter(is_word).to_numpy()


def join_strings(strings: pa.Array, separator: str = "") -> pa.Scalar:
    """Concatenate the strings into a single scalar, delimited by ``separator``."""
    as_list = pa.LargeListArray.from_arrays([0, len(strings)], strings)
    return pc.binary_join(as_list, pa.scalar(separator, strings.type))[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums
