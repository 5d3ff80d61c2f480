"""Homomorphic multiset hashes of documents, implemented purely as Spark expressions.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of those vectors
modulo a power of two. It is therefore independent of paragraph order, and a paragraph can be added
or removed without reading the others. A fingerprint is 512 hex digits:

* 32 lanes modulo 2^32 sum uniform hash values and distinguish different multisets.
* 64 lanes modulo 2^16 sum +1/-1 values and let :func:`estimate_similarity` estimate the overlap.

The hash protects against accidental collisions but is not secure against adversarial ones.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.columns import let

PARAGRAPH_BREAK = r"[\r\n]+"


class _Band(NamedTuple):
    """A group of equal-width lanes, with its hex offset and the term each paragraph hash adds."""

    first_digit: int
    lanes: int
    bits: int
    term: Callable[[Column], Column]

    def each_lane(self, value: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(self.lanes - 1)), value)

    def write(self, value: Callable[[Column], Column]) -> Column:
        def encode_lane(lane: Column) -> Column:
            return F.lpad(
                F.hex(F.pmod(value(lane), F.lit(1 << self.bits))), self.bits // 4, "0"
            )

        return F.lower(F.array_join(self.each_lane(encode_lane), ""))

    def read(self, fingerprint: Column, lane: Column) -> Column:
        width = self.bits // 4
        hex_digits = F.substring(
            fingerprint, lane * width + self.first_digit + 1, width
        )
        sign_bit = 1 << (self.bits - 1)
        return F.conv(hex_digits, 16, 10).cast("long").bitwiseXOR(sign_bit) - sign_bit


_UNIFORM_BAND = _Band(0, 32, 32, lambda hashed: F.shiftrightunsigned(hashed, 32))
_SIGN_BAND = _Band(256, 64, 16, lambda hashed: F.shiftright(hashed, 63).bitwiseOR(1))
_BANDS = (_UNIFORM_BAND, _SIGN_BAND)


def fingerprint(text: Column, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    """Hash the multiset of a text's non-empty paragraphs. Null and empty texts hash to all zeros.

    ``paragraph_break`` is a regular expression; by default every line is a paragraph.
    """
    paragraphs = F.array_remove(
        F.split(F.coalesce(text, F.lit("")), paragraph_break), ""
    )

    def sum_band(band: _Band, digests: Column) -> Column:
        return band.write(
            lambda lane: F.aggregate(
                digests,
                F.lit(0).cast("long"),
                lambda acc, digest: acc
                + band.term(F.xxhash64(lane + band.first_digit, digest)),
            )
        )

    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    return let(
        digests, lambda hashes: F.concat(*(sum_band(band, hashes) for band in _BANDS))
    )


def add_fingerprints(base: Column, delta: Column) -> Column:
    """Return the fingerprint of the sum of two multisets, or null if either is null."""
    return _combine(base, delta, 1)


def remove(base: Column, delta: Column) -> Column:
    """Subtract a sub-multiset's fingerprint ``delta`` from ``base``; null if either is null."""
    return _combine(base, delta, -1)


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate the fraction of paragraphs that two texts share from their fingerprints.

    This is the Tanimoto coefficient of the paragraph counts, accurate to about 0.1. It is 1 if
    and only if the fingerprints are equal.
    """

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    def tanimoto(vectors: Column) -> Column:
        overlap = dot(vectors[0], vectors[1])
        sq_distance = (
            dot(vectors[0], vectors[0]) + dot(vectors[1], vectors[1]) - 2 * overlap
        )
        # Clamp the distance, since unequal fingerprints differ by at least one paragraph.
        return F.when(
            overlap > 0,
            overlap / (overlap + F.greatest(sq_distance, F.lit(_SIGN_BAND.lanes))),
        )

    def compare(pair: Column) -> Column:
        sign_vectors = F.transform(
            pair,
            lambda fp: _SIGN_BAND.each_lane(lambda lane: _SIGN_BAND.read(fp, lane)),
        )
        estimate = F.coalesce(let(sign_vectors, tanimoto), F.lit(0.0))
        return F.when(pair[0] == pair[1], 1.0).when(pair[0] != pair[1], estimate)

    return let(F.array(first, second), compare)


def with_fingerprints(
    docs: DataFrame, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's ``text``. Requires no shuffle."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), paragraph_break))


def _combine(base: Column, delta: Column, sign: int) -> Column:
    def combine_band(band: _Band, pair: Column) -> Column:
        return band.write(
            lambda lane: band.read(pair[0], lane) + sign * band.read(pair[1], lane)
        )

    return let(
        F.array(base, delta),
        lambda pair: F.when(
            pair[0].isNotNull() & pair[1].isNotNull(),
            F.concat(*(combine_band(band, pair) for band in _BANDS)),
        ),
    )
