"""Token counts: how many pieces each text takes, without encoding it.

The distinct words of a task go into a trie, one level of characters at a time.  The
best score and its number of pieces are found once for each prefix, however many
words share it, and a word's count is what stands at its last node.  Long texts
without blanks share hardly any prefix and are split one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from cardwatch.llm.batches import extended, slices, with_arrays
from cardwatch.llm.pieces import MARK, Vocabulary
from cardwatch.llm.sentencepiece import LONG_WORD, split_long_word

KNOWN_WORDS = 250_000
WORDS_AT_ONCE = 20_000


def count_words(v: Vocabulary, words: list[str]) -> np.ndarray:
    """The number of pieces of each word (blanks as marks)."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    points, codes = v.encode_chars("".join(map(words.__getitem__, order.tolist())))
    starts = np.cumsum(sizes) - sizes
    counts = np.zeros(len(words), dtype=np.int64)
    node = np.zeros(len(words), dtype=np.int64)
    # For each node of the level above, by how many characters back: the trie state of a piece
    # begun there, the best score up to there, and that score's number of pieces.
    state = np.zeros((1, 1), dtype=np.int64)
    score = np.zeros((1, 1), dtype=np.float32)
    pieces = np.zeros((1, 1), dtype=np.int64)
    for depth in range(int(sizes[0]) if words else 0):
        live = int(np.searchsorted(-sizes, -(depth + 1), side="right"))
        at = starts[:live] + depth
        edges, first, node = np.unique(node[:live] << 21 | points[at].astype(np.int64), return_index=True, return_inverse=True)
        above, char, code = edges >> 21, points[at][first], codes[at][first]
        state = v.step(state[:, above], code[None, :])
        found = np.where(state >= 0, v.piece[state], -1)
        sums = score[:, above] + np.where(found >= 0, v.scores[found], np.float32(-np.inf))
        unknown = found[0] < 0
        sums[0, unknown] = score[0, above][unknown] + v.unknown_score
        # Ties go to the piece that begins furthest back.
        back = len(sums) - 1 - np.argmax(sums[::-1], axis=0)
        here = np.arange(len(above))
        width = np.where(unknown & (back == 0), 1 + (char >= 0x80) + (char >= 0x800) + (char >= 0x10000), 1)
        total = pieces[:, above][back, here] + width
        counts[:live][sizes[:live] == depth + 1] = total[node[sizes[:live] == depth + 1]]
        keep = v.longest - 1
        state = np.concatenate([np.zeros((1, len(above)), dtype=np.int64), state[:keep]])
        score = np.concatenate([sums[back, here][None, :], score[:, above][:keep]])
        pieces = np.concatenate([total[None, :], pieces[:, above][:keep]])
    out = np.empty(len(words), dtype=np.int64)
    out[order] = counts
    return out


def count_texts(v: Vocabulary, chunks: re.Pattern, known: dict[str, int], texts: list[str | None]) -> list[int]:
    """Pieces of each text; ``known`` keeps the counts of words met before, but for long ones."""
    found = [chunks.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = set().union(*found).difference(known)
    long = [w for w in new if len(w) > LONG_WORD]
    short = list(new.difference(long))
    for begin in range(0, len(short), WORDS_AT_ONCE):
        words = short[begin : begin + WORDS_AT_ONCE]
        known.update(zip(words, count_words(v, [w.replace(" ", MARK) for w in words]).tolist(), strict=True))
    known.update((w, len(split_long_word(v, w.replace(" ", MARK)))) for w in long)
    counts = [sum(map(known.__getitem__, words)) for words in found]
    for w in long:
        del known[w]
    return counts


def count_tokens(df: DataFrame, v: Vocabulary, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of pieces that encoding each text would give; 0 for a null or empty text.

    Other columns stay as they are; one named like ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(v)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, known = shared.value, {}
        chunks = re.compile(v.chunk_pattern)
        for part in slices(batches, text):
            counts = count_texts(v, chunks, known, part.column(text).to_pylist())
            yield with_arrays(part, {into: pa.array(counts, type=pa.int64())})

    return df.mapInArrow(run, extended(df.schema, [StructField(into, LongType())]))
