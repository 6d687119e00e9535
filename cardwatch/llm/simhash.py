"""SimHash near-duplicates: one 64-bit fingerprint per text, linked at a few differing bits.

A fingerprint has eight bytes.  With at most four differing bits, at least four bytes
stand equal in their places, so near fingerprints meet in an inverted index on byte
positions.  Its postings join three positions each: twenty triples are enough for every
choice of four equal places to hold one whole.  Within a posting the equal bytes of a
pair are tallied, pairs below the guaranteed four are dropped, and the rest are verified
by their differing bits.  Equal fingerprints count as one, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.llm.batches import extended, slices, with_arrays
from cardwatch.llm.components import components
from cardwatch.session import checkpoint_root

BYTES = 8
# Postings above this many fingerprints are linked by shared neighbours instead of by pairs.
PAIRED_UP_TO = 20_000


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``width`` words; A-Z count as a-z, white space splits words."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    runs = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) > width else [b" ".join(words)]
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), dtype=np.uint64)


def fingerprint(text: str | None, width: int) -> int:
    """Each bit is 1 if it is set in over half of the shingle hashes; 0 for a text without words."""
    hashes = shingle_hashes(text or "", width)
    ones = np.zeros(64, dtype=np.int64)
    for begin in range(0, len(hashes), 4096):
        part = hashes[begin : begin + 4096].astype(">u8").view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, text: str = "text", width: int = 4, into: str = "simhash") -> DataFrame:
    """Add the fingerprint of each text as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            values = [fingerprint(t, width) for t in part.column(text).to_pylist()]
            yield with_arrays(part, {into: pa.array(values, type=pa.int64())})

    return df.mapInArrow(run, extended(df.schema, StructType().add(into, "long").fields))


def position_triples() -> list[tuple[int, ...]]:
    """Twenty triples of byte positions, one of which lies in any four positions.

    The positions form three groups in a ring; a triple lies in one group, or has two
    positions in a group and one in the next.
    """
    rings = [(0, 3, 6), (1, 4, 7), (2, 5)]
    triples = [t for g in rings for t in combinations(g, 3)]
    return triples + [(*two, one) for g, after in zip(rings, rings[1:] + rings[:1], strict=True) for two in combinations(g, 2) for one in after]


def postings(distinct: DataFrame) -> DataFrame:
    """(posting, simhash): each fingerprint under its twenty triples; the posting holds the bytes and the triple's number."""
    keys = []
    for number, triple in enumerate(position_triples()):
        mask = reduce(int.__or__, (0xFF << 8 * p for p in triple))
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(number).alias("triple"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("bytes")))
    return distinct.select("simhash", F.explode(F.array(*keys)).alias("posting")).select("posting.*", "simhash")


def near_in_runs(key: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values of one key (keys stand together), without those that others imply."""
    group = np.arange(len(value))
    left, right = [], []
    ends = np.searchsorted(key, key, side="right")
    alive = np.arange(len(value))
    for lag in range(1, len(value)):
        alive = alive[alive + lag < ends[alive]]
        if not alive.size:
            break
        at = alive[group[alive] != group[alive + lag]]
        differing = (value[at] ^ value[at + lag]).view(np.uint64)
        equal_bytes = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        at, differing = at[equal_bytes >= BYTES - max_bits], differing[equal_bytes >= BYTES - max_bits]
        for i in at[np.bitwise_count(differing) <= max_bits].tolist():
            a, b = _top(group, i), _top(group, i + lag)
            if a != b:
                group[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + lag)
            group[i] = group[i + lag] = min(a, b)
    return value[left], value[right]


def _top(group: np.ndarray, i: int) -> int:
    while group[i] != i:
        i = group[i]
    return int(i)


def links(distinct: DataFrame, max_bits: int = 4, paired_up_to: int = PAIRED_UP_TO) -> DataFrame:
    """(a, b): links that connect all fingerprints of at most ``max_bits`` (0 to 4) differing bits.

    Links that follow from others of a posting are left out, so a dense group of n gives
    about n links and not n squared.  Fingerprints of an oversized posting are not paired
    at all: each is written with every value at up to two differing bits, and all that
    share such a value are within four bits of each other.  This costs the same for
    each fingerprint, whatever the posting's size.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("byte positions guarantee four equal bytes only up to four differing bits")
    checkpoint_root(distinct.sparkSession)
    all_postings = postings(distinct)
    oversized = all_postings.groupBy("triple", "bytes").count().where(F.col("count") > paired_up_to).drop("count").checkpoint()
    found = []
    if not oversized.isEmpty():
        found.append(neighbour_links(all_postings.join(oversized, ["triple", "bytes"], "left_semi").select("simhash").distinct(), max_bits))
        all_postings = all_postings.join(oversized, ["triple", "bytes"], "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A posting may go on in the next batch, so the last one waits.
        rest = np.zeros((0, 3), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([batch.column(c).to_numpy() for c in ("triple", "bytes", "simhash")], axis=1)])
            changes = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            stop = int(changes[-1]) if changes.size else 0
            yield linked(rows[:stop])
            rest = rows[stop:]
        yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        key = np.cumsum(np.concatenate([[0], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])) if len(rows) else rows[:, 0]
        a, b = near_in_runs(key, np.ascontiguousarray(rows[:, 2]), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    ordered = all_postings.withColumn("triple", F.col("triple").cast("long")).repartition("triple", "bytes")
    found.append(ordered.sortWithinPartitions("triple", "bytes").mapInArrow(run, "a long, b long"))
    return reduce(DataFrame.unionByName, found)


def neighbour_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links through shared values: each fingerprint to the smallest one on the other side of a value.

    The two sides together go ``max_bits`` far, so no link is too long, and two
    fingerprints that near share a value in the middle, so none is missing.
    """

    def around(bits: int, name: str) -> DataFrame:
        near = F.transform(F.lit(flips(bits)), lambda m: F.col("simhash").bitwiseXOR(m))
        return distinct.select(F.col("simhash").alias(name), F.explode(near).alias("value"))

    hubs = around(max_bits // 2, "a").groupBy("value").agg(F.min("a").alias("a"))
    return around(max_bits - max_bits // 2, "b").join(hubs, "value").where("a <> b").select("a", "b").distinct()


def flips(bits: int) -> list[int]:
    """Longs with at most this many bits set."""
    values = [sum(1 << p for p in at) for n in range(bits + 1) for at in combinations(range(64), n)]
    return [v - ((v >> 63) << 64) for v in values]


def near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", width: int = 4, max_bits: int = 4) -> DataFrame:
    """(key, fingerprint, component_id) for every row; component_id is the smallest key reachable by links.

    Null texts and texts without words have fingerprint zero and link like any other.
    Rows with a null key belong to a component but never name it; one made of them alone
    has a null component_id.  Only the key and the text are read, so other columns don't
    matter.
    """
    checkpoint_root(df.sparkSession)
    marked = fingerprints(df.select(F.col(key).alias("key"), F.col(text).alias("text")), width=width).select("key", "simhash").checkpoint()
    distinct = marked.groupBy("simhash").agg(F.min("key").alias("first_key"))
    roots = components(links(distinct.select("simhash"), max_bits))
    rooted = distinct.join(roots, distinct.simhash == roots.node, "left").select("simhash", "first_key", F.coalesce("root", "simhash").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    component = rooted.select("simhash", "root").join(named, "root").select("simhash", "component_id")
    return marked.join(component, "simhash").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
