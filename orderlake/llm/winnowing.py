"""Document fingerprints by winnowing.

Every run of ``gram`` words is hashed, and of every ``window`` neighbouring
hashes the smallest is kept with its position; among equal ones the rightmost.
Two texts that share ``window + gram - 1`` words in a row therefore share a
kept hash, wherever the passage stands. Words are runs of letters and digits
in lower case.

Everything is an array expression inside one row, so fingerprinting needs no
shuffle, and its work grows with the length of the text.

Defined results: null texts and texts without words have an empty
fingerprint; a text with fewer than ``gram`` words is one gram, and one with
fewer than ``window`` grams keeps their smallest; two empty fingerprints are
alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits of a packed value that hold the position, counted back from the largest.
#: No text that Spark can hold has more words.
PLACE_BITS = 31
LAST_PLACE = (1 << PLACE_BITS) - 1


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def winnow(text: Column, gram: int = 3, window: int = 8) -> Column:
    """The kept hashes of a text, in order, as structs of hash and position
    (the number of the gram's first word, from 0)."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def packed(hashes: Column) -> Column:
        """Per gram: 32 bits of hash above the inverted position, so that the
        smallest value is the smallest hash and the rightmost of equal ones."""
        grams = F.greatest(F.size(hashes) - gram, F.lit(0))
        return F.transform(F.sequence(F.lit(0), grams), lambda k: F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(*(F.get(hashes, k + j) for j in range(gram))), 32), PLACE_BITS
        ).bitwiseOR((F.lit(LAST_PLACE) - k).cast("long")))

    def kept(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values) - window + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda k: F.array_min(F.slice(values, k, window))))

    def fingerprint(hashes: Column) -> Column:
        return F.when(F.size(hashes) > 0, _with(packed(hashes), kept)).otherwise(F.array().cast("array<bigint>"))

    smallest = _with(F.transform(words, lambda w: F.xxhash64(w)), fingerprint)
    return F.transform(smallest, lambda v: F.struct(
        F.shiftrightunsigned(v, PLACE_BITS).alias("hash"),
        (F.lit(LAST_PLACE) - v.bitwiseAND(LAST_PLACE)).cast("int").alias("position")))


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes that two lists of kept hashes have in common."""
    common, both = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(both > 0, common / both).otherwise(1.0)
