"""Near-duplicate detection by SimHash (Charikar, 2002), with Golay-code blocking keys.

A fingerprint is split into three segments in cyclic order. If two fingerprints differ in at most
two bits, then by the pigeonhole principle some segment is equal and the next differs in at most
one bit. Each key therefore combines one exact segment with a Golay codeword near the next. At about
33 bits, random collisions stay rare among tens of billions of fingerprints. Candidate pairs are
verified by Hamming distance. Exact duplicates share a fingerprint, so they enter the join only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trendlens.llm.arrow_text import (
    with_small_arrow_batches,
    join_strings,
    lengths_to_offsets,
    iter_text_chunks,
    split_words,
)
from trendlens.llm.corpus import wrap_with_unique_key
from trendlens.llm.golay import (
    CHECK_BITS,
    WORD_BITS,
    error_patterns,
    find_nearby_codewords,
)
from trendlens.operators.components import connected_components
from trendlens.operators.joins import (
    join_lookup,
    make_lookup_joiner,
    materialize_with_size,
    make_salted_joiner,
)
from trendlens.sources.scratch import materialize_as_table

SHINGLE_SEED = 42

# A home (nearest-codeword) key shared by more fingerprints than this is excluded from the join.
# Its fingerprints are matched by single-bit flips instead.
HOT_BUCKET_SIZE = 32

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

_SHINGLES_PER_BATCH = 2**18
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    crowd: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Texts are linked if their fingerprints differ in at most ``max_distance`` bits (0 to 2). No such
    pair is missed. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Texts are never truncated, and a bit whose votes tie is 0. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input gives empty output. ``crowd`` is the hot-key threshold.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize_as_table(
        with_small_arrow_batches(docs).select("doc_id", fingerprint)
    )
    return _with_component_min(fingerprints, "doc_id", max_distance, crowd).select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    crowd: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each group of ``near_duplicate_groups``.

    Null ids sort last, and only one copy of a duplicate row is kept.
    """
    records = wrap_with_unique_key(with_small_arrow_batches(docs))
    fingerprint = simhash("doc.text", shingle_words).alias("fingerprint")
    grouped = _with_component_min(
        materialize_as_table(records.select("key", fingerprint)),
        "key",
        max_distance,
        crowd,
    )
    duplicate_keys = grouped.filter(F.col("key") != F.col("leader")).select("key")
    return join_lookup(records, duplicate_keys, ["key"], "left_anti").select("doc.*")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with too few words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprints(chunk, shingle_words)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.array(np.concatenate(fingerprints))

    return simhash_udf(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2, crowd: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Return ``src``/``dst`` edges between distinct fingerprints within ``max_distance`` bits.

    The edges give the same connected components as the full set of matching pairs.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("the keys find all pairs only up to a distance of 2 bits")
    patterns = error_patterns()
    keys = materialize_as_table(
        fingerprints.select("fingerprint").mapInArrow(
            lambda batches: _generate_golay_keys(batches, patterns),
            "fingerprint long, key long, is_home boolean",
        )
    )
    home_keys = keys.filter("is_home").select("key", F.col("fingerprint").alias("dst"))
    hot_keys, hot_key_bytes = materialize_with_size(
        home_keys.groupBy("key").count().filter(F.col("count") > crowd)
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("dst")))
    verified_edges = (
        keys.join(
            make_lookup_joiner(home_keys, ["key"], hot_key_bytes, "left_anti")(
                hot_keys
            ),
            "key",
        )
        .filter(distance.between(1, max_distance))
        .select(
            F.least("fingerprint", "dst").alias("src"), F.greatest("fingerprint", "dst")
        )
        .toDF("src", "dst")
    )
    hot_rows = make_lookup_joiner(keys, ["key"], hot_key_bytes, "left_semi")(hot_keys)
    return verified_edges.union(
        _link_by_bit_flips(hot_rows.select("fingerprint").distinct(), max_distance)
    )


def _link_by_bit_flips(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link the fingerprints of hot keys without enumerating all pairs.

    Two fingerprints are within two bits if and only if some ``point`` is within one bit of both. At
    most 65 share a point, and all link to one representative: the point itself, if it is among them.
    """
    flip_masks = F.expr(
        "array_prepend(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    fingerprint = F.col("fingerprint")
    point_window = Window.partitionBy("point").orderBy(
        fingerprint != F.col("point"), fingerprint
    )
    return (
        fingerprints.select(fingerprint, F.explode(flip_masks).alias("flip"))
        .select(fingerprint, fingerprint.bitwiseXOR(F.col("flip")).alias("point"))
        .select(
            fingerprint.alias("src"),
            F.first(fingerprint).over(point_window).alias("dst"),
        )
        .filter(
            F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))).between(1, max_distance)
        )
    )


def _with_component_min(
    fingerprints: DataFrame, id_col: str, max_distance: int, crowd: int
) -> DataFrame:
    """Add ``leader``, the minimum value of ``id_col`` in each row's connected component."""
    distinct = materialize_as_table(
        fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance, crowd)
    )
    component_lookup = components.select(
        F.col("node").alias("fingerprint"), "component"
    )
    members = materialize_as_table(
        distinct.join(component_lookup, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    min_ids = members.groupBy("component").agg(F.min("least").alias("leader"))
    min_id_lookup = make_salted_joiner(members, ["component"])(min_ids).select(
        "fingerprint", "leader"
    )
    return make_salted_joiner(fingerprints, ["fingerprint"])(min_id_lookup)


def _generate_golay_keys(
    batches: Iterator[pa.RecordBatch], patterns: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield up to 18 keys per fingerprint. ``is_home`` flags the three nearest-codeword keys."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
        ]
        for segment_index, segment in enumerate(segments):
            codewords = find_nearby_codewords(
                segments[(segment_index + 1) % len(segments)], patterns
            )
            rows, ranks = np.nonzero(codewords >= 0)
            prefix = (segment_index << WORD_BITS | segment[rows]) << (
                WORD_BITS - CHECK_BITS
            )
            keys = prefix | codewords[rows, ranks]
            yield pa.record_batch(
                {"fingerprint": fingerprints[rows], "key": keys, "is_home": ranks == 0}
            )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, text_indices = split_words(pc.ascii_lower(texts))
    joined_bytes = join_strings(words, " ").as_buffer().to_pybytes()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    shingle_starts = np.arange(len(words))
    text_ends = text_offsets[text_indices + 1]
    shingle_starts = shingle_starts[
        (shingle_starts + shingle_words <= text_ends)
        | (shingle_starts == text_offsets[text_indices])
    ]
    byte_starts = word_starts[shingle_starts]
    byte_ends = (
        word_starts[
            np.minimum(shingle_starts + shingle_words, text_ends[shingle_starts])
        ]
        - 1
    )

    votes = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        batch_slice = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(byte_starts[batch_slice].tolist(), byte_ends[batch_slice].tolist())
        hashes = [
            xxh64_intdigest(joined_bytes[start:end], SHINGLE_SEED)
            for start, end in spans
        ]
        # A histogram of each byte's values, per text, gives the votes for its eight bits.
        row_offsets = text_indices[shingle_starts[batch_slice]] * 256
        for byte_index, values in enumerate(
            np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        ):
            histograms = np.bincount(
                row_offsets + values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            votes[:, byte_index] += np.einsum("tv,vb->tb", histograms, _BITS_OF_BYTE)
    shingle_counts = np.bincount(text_indices[shingle_starts], minlength=len(texts))
    is_set = 2 * votes.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
