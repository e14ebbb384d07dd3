"""Homomorphic multiset hashes of documents (based on Bellare and Micciancio, 1997).

Each paragraph (a non-blank line) is hashed to a wide vector. A text's fingerprint is the lane-wise
sum of these vectors modulo a power of two. It is therefore independent of paragraph order, and
paragraphs can be added or removed incrementally without reading the rest of the text.

The first lanes hold uniform 32-bit values and determine equality. Each paragraph adds 1 or -1 to
every remaining lane, so their cosine similarity estimates the paragraph overlap of two texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.expressions import (
    has_word,
    indices,
    let,
    split_lines,
    array_sum,
    text_or_empty,
)

UNIFORM_LANES, UNIFORM_BITS = 8, 32
SIGN_LANES, SIGN_BITS = 128, 16


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of ``text_col`` as an array of lanes, without a shuffle.

    Null, empty and blank texts get an all-zero fingerprint, and long texts are not truncated. Rows
    are processed independently, so duplicate rows and null ids are preserved and empty input gives
    empty output. An existing ``output_col`` is overwritten, and all other columns are preserved.
    """
    return docs.withColumn(output_col, fingerprint(text_col))


def fingerprint(text: Column | str) -> Column:
    """Return the multiset hash of a text's paragraphs as an array of lanes."""
    paragraphs = F.filter(split_lines(text_or_empty(text)), has_word)
    return let(
        F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 256)),
        _sum_digest_vectors,
    )


def add_paragraphs(lanes: Column, paragraphs: Column | str) -> Column:
    """Return the fingerprint after adding the given text's paragraphs at any position."""
    return _mod_lanes(
        F.zip_with(lanes, fingerprint(paragraphs), lambda value, delta: value + delta)
    )


def remove_paragraphs(lanes: Column, paragraphs: Column | str) -> Column:
    """Return the fingerprint after removing the given text's paragraphs."""
    return _mod_lanes(
        F.zip_with(lanes, fingerprint(paragraphs), lambda value, delta: value - delta)
    )


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints.

    The result is in [0, 1], with a standard error below 0.09. Equal fingerprints give exactly 1.
    An empty text has similarity 0 to any non-empty text.
    """

    def dot(u: Column, v: Column) -> Column:
        return array_sum(F.zip_with(u, v, lambda x, y: x * y)).cast("double")

    def cosine(u: Column, v: Column) -> Column:
        return F.try_divide(dot(u, v), F.sqrt(dot(u, u) * dot(v, v)))

    estimate = let(
        _center_sign_lanes(left),
        lambda u: let(_center_sign_lanes(right), lambda v: cosine(u, v)),
    )
    clipped = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
    return F.when(left == right, 1.0).otherwise(clipped)


def to_hex(lanes: Column) -> Column:
    """Format the fingerprint as a lowercase hex string, zero-padding each lane to its full width."""

    def format_lane(value: Column, lane: Column) -> Column:
        width = F.when(lane < UNIFORM_LANES, UNIFORM_BITS // 4).otherwise(
            SIGN_BITS // 4
        )
        return F.lpad(F.hex(value), width, "0")

    return F.lower(F.array_join(F.transform(lanes, format_lane), ""))


def _sum_digest_vectors(digests: Column) -> Column:
    """Expand each paragraph digest to a vector by hashing it with a counter, and sum the vectors."""

    def sum_uniform_lane(lane: Column) -> Column:
        return array_sum(
            digests, lambda digest: F.pmod(F.xxhash64(lane, digest), 2**UNIFORM_BITS)
        )

    def sum_sign_lanes(hashes: Column) -> Column:
        def sum_signs(bit: Column) -> Column:
            return 2 * array_sum(
                hashes, lambda hash_value: F.bit_get(hash_value, bit)
            ) - F.size(hashes)

        return F.transform(indices(64), sum_signs)

    def hash_digests(counter: int) -> Column:
        return F.transform(digests, lambda digest: F.xxhash64(F.lit(counter), digest))

    sign_blocks = [
        let(hash_digests(UNIFORM_LANES + block), sum_sign_lanes)
        for block in range(SIGN_LANES // 64)
    ]
    return _mod_lanes(
        F.concat(F.transform(indices(UNIFORM_LANES), sum_uniform_lane), *sign_blocks)
    )


def _mod_lanes(lanes: Column) -> Column:
    def mod_lane(value: Column, lane: Column) -> Column:
        return F.pmod(
            value, F.when(lane < UNIFORM_LANES, 2**UNIFORM_BITS).otherwise(2**SIGN_BITS)
        )

    return F.transform(lanes, mod_lane)


def _center_sign_lanes(lanes: Column) -> Column:
    """Extract the sign lanes and convert them from unsigned to signed integers."""
    half_range = 2 ** (SIGN_BITS - 1)
    unsigned = F.slice(lanes, UNIFORM_LANES + 1, SIGN_LANES)
    return F.transform(
        unsigned, lambda value: (value + half_range) % (2 * half_range) - half_range
    )
