"""Document fingerprints: threshold-scaled sketches of word shingles, in DataFrame functions only.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so a long
text keeps more than a short one and sketches of very unequal texts still compare:
the share of one text that another contains is the share of its kept hashes found
there.  Where nothing falls below the threshold, the smallest hash is kept, so no text
with words goes without a sketch.  The sketch of texts put together is the union of
their sketches, reduced by the same rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One in this many hashes is kept.
SCALE = 8
HASH_RANGE = 1 << 63


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(text: Column, width: int = 5) -> Column:
    """Hashes (0 to 2^63) of each run of ``width`` words; a shorter text is one run, none without words.

    Upper and lower case count as the same and white space only parts the words.
    """

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]).bitwiseAND(F.lit(HASH_RANGE - 1)))
        return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return bound(F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), ""), runs)


def reduced(hashes: Column, scale: int = SCALE) -> Column:
    """The sketch of a list of hashes: those below the threshold, or else the smallest; sorted, each once."""

    def keep(all_hashes: Column) -> Column:
        least = F.filter(F.array(F.array_min(all_hashes)), lambda h: h.isNotNull())
        return bound(F.filter(all_hashes, lambda h: h < HASH_RANGE // scale), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(least))

    return F.sort_array(F.array_distinct(bound(hashes, keep)))


def sketch(text: Column, width: int = 5, scale: int = SCALE) -> Column:
    """The sketch of a text; an empty list for a null text or one without words."""
    return reduced(shingle_hashes(F.coalesce(text, F.lit("")), width), scale)


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The sketch of two texts' shingles together."""
    return reduced(F.concat(a, b), scale)


def containment(a: Column, b: Column) -> Column:
    """The estimated share (0 to 1) of the first text's shingles that the second has; texts without words are alike."""
    share = F.size(F.array_intersect(a, b)) / F.size(a)
    return F.when(F.size(a) > 0, share).otherwise(F.when(F.size(b) == 0, 1.0).otherwise(0.0))


def spelled(sketch: Column) -> Column:
    """A sketch as text: its hashes as 16 hex digits each."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
