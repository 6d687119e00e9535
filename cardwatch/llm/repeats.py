"""Stretches of a text in which a few words repeat again and again, such as stuck output or copied menus.

A run is a stretch of words with a smallest period q (words q apart are equal) that is
at least 4 periods and 6 words long and that no neighbouring word extends.  Runs come from
the text's suffixes: neighbours in suffix order are united by decreasing length of their
common prefix, and each class keeps its positions in order.  When two classes meet at
length l, positions that become neighbours at distance d have a common prefix of exactly
l, so the words from the first on have period d for d + l words.  No position between
them begins alike, so d is the smallest period, and each run is met once.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cardwatch.llm.batches import extended, slices, with_arrays
from cardwatch.llm.words import Words

MIN_PERIODS, MIN_WORDS = 4, 6
# A run's first two periods begin alike for at least this many words.
SHARED = MIN_WORDS - 1
RUN = ("start", "length", "period")


def may_repeat(ids: np.ndarray) -> bool:
    """False only for words that hold no run.

    In a run of period q all but the last q + 4 positions see their next five words again
    within q words.  So there are neighbouring positions, at least 3q - 4 of them, whose
    five words come again, one of them within q.
    """
    if len(ids) < MIN_WORDS:
        return False
    key = np.zeros(len(ids) - SHARED + 1, dtype=np.uint64)
    for i in range(SHARED):
        key = key * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + len(key)].astype(np.uint64)
    ordered = np.sort(key)
    if (ordered[1:] != ordered[:-1]).all():
        return False
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    gap = np.zeros(len(key) + 2, dtype=np.int64)
    gap[order[again] + 1] = order[again + 1] - order[again]
    edges = np.flatnonzero(np.diff(gap != 0))
    first, last = edges[::2] + 1, edges[1::2] + 1
    nearest = np.minimum.reduceat(gap, np.stack([first, last], axis=1).ravel())[::2]
    return bool((last - first + SHARED - 1 >= (MIN_PERIODS - 1) * nearest).any())


def suffix_order(ids: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in order, by doubling the length that is compared."""
    rank, width = np.unique(ids, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank * (len(ids) + 1)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.zeros_like(rank)
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        width *= 2
        if rank[order[-1]] == len(ids) - 1 or width >= len(ids):
            return order


def common_prefixes(words: list[int], order: list[int]) -> list[int]:
    """For each suffix in order, how many words it shares with the one before it."""
    place, shared = [0] * len(order), [0] * len(order)
    for i, start in enumerate(order):
        place[start] = i
    ended, length = [*words, -1], 0
    for start, i in enumerate(place):
        if i == 0:
            length = 0
            continue
        other = order[i - 1]
        while ended[start + length] == ended[other + length]:
            length += 1
        shared[i] = length
        length = max(length - 1, 0)
    return shared


def runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period."""
    if not may_repeat(ids):
        return []
    words, order = ids.tolist(), suffix_order(ids).tolist()
    shared = np.array(common_prefixes(words, order))
    meeting = np.flatnonzero(shared >= SHARED)
    meeting = meeting[np.argsort(-shared[meeting], kind="stable")]
    parent = list(range(len(words)))
    positions: dict[int, list[int]] = {}
    found = []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def seed(left: int, right: int, length: int) -> None:
        period = right - left
        enough = length + period >= max(MIN_WORDS, MIN_PERIODS * period)
        if enough and (left == 0 or words[left - 1] != words[right - 1]):
            found.append((left, length + period, period))

    for i, length in zip(meeting.tolist(), shared[meeting].tolist(), strict=True):
        a, b = top(order[i - 1]), top(order[i])
        few, many = positions.pop(a, [a]), positions.pop(b, [b])
        if len(few) > len(many):
            a, b, few, many = b, a, many, few
        for at, before, after in zip(few, [-1, *few], [*few[1:], len(words)], strict=False):
            k = bisect(many, at)
            if k and many[k - 1] > before:
                seed(many[k - 1], at, length)
            if k < len(many) and many[k] < after:
                seed(at, many[k], length)
        for at in few:
            insort(many, at)
        parent[a], positions[b] = b, many
    return sorted(found, key=lambda r: (r[0], r[2]))


def find(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (start, length, period in words, counted from 0) and ``collapsed`` to each row.

    ``collapsed`` has the text's words with one blank between them, without those that
    repeat: a word goes if a run holds it after the run's first period.  A null text and
    one without words have no runs and an empty ``collapsed``.  Columns of these two names
    are replaced; all others stay.  Each text is read whole, in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words, found = Words(part.column(text)), []
            keep = np.ones(len(words.ids), dtype=bool)
            for end, count in zip(words.ends.tolist(), words.counts.tolist(), strict=True):
                found.append(runs(words.ids[end - count : end]))
                for start, length, period in found[-1]:
                    keep[end - count + start + period : end - count + start + length] = False
            rows = [[dict(zip(RUN, r, strict=True)) for r in one] for one in found]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN]))
            yield with_arrays(part, {"runs": pa.array(rows, type=kind), "collapsed": words.joined(keep)})

    kind = ArrayType(StructType([StructField(name, LongType()) for name in RUN]))
    return df.mapInArrow(run, extended(df.schema, [StructField("runs", kind), StructField("collapsed", StringType())]))
