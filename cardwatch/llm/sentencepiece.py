"""SentencePiece encoding and decoding: the best-scoring split of a text into pieces.

A text gets a blank before it, blanks become marks, and Viterbi picks the pieces whose
log scores sum highest; ties go to the longer last piece.  A character without a
piece is written as its UTF-8 bytes.  Pieces never reach across a word's leading
blank, so a task splits each distinct word once, many words at a time in numpy.  Long
texts without blanks are split one by one, from each piece found to the next.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from cardwatch.llm.batches import extended, ragged_take, slices, with_arrays
from cardwatch.llm.pieces import MARK, Vocabulary

# Words that a task remembers, and pieces that they may take together.
KNOWN_WORDS = 250_000
KNOWN_PIECES = 2_000_000
# Characters that a task splits at a time, and the length beyond which a word is split by itself.
CHARS_AT_ONCE = 200_000
LONG_WORD = 200


def split_words(v: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of many words (blanks as marks), one after another, and how many each has."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    by_length = np.argsort(-sizes, kind="stable")
    sizes = sizes[by_length]
    points, codes = v.encode_chars("".join(map(words.__getitem__, by_length.tolist())))
    n, starts = len(points), np.cumsum(sizes) - sizes
    last = np.repeat(starts + sizes, sizes)  # where the character's word ends
    score = np.full((v.longest, n), -np.inf, dtype=np.float32)
    ident = np.full((v.longest, n), -1, dtype=np.int32)
    at, state = np.arange(n), np.zeros(n, dtype=np.int32)
    for length in range(v.longest):
        inside = at + length < last[at]
        at, state = at[inside], state[inside]
        state = v.step(state, codes[at + length])
        at, state = at[state >= 0], state[state >= 0]
        found = v.piece[state]
        hit = found >= 0
        score[length, at[hit]], ident[length, at[hit]] = v.scores[found[hit]], found[hit]
    score[0, ident[0] < 0] = v.unknown_score

    # best[start of the word + its number + p]: the highest sum over its first p characters.
    origin = starts + np.arange(len(words))
    best = np.zeros(n + len(words), dtype=np.float32)
    back = np.zeros(n + len(words), dtype=np.int32)
    for p in range(1, int(sizes[0]) + 1 if len(words) else 0):
        live = int(np.searchsorted(-sizes, -p, side="right"))
        top, taken = np.full(live, -np.inf, dtype=np.float32), np.zeros(live, dtype=np.int32)
        for length in range(min(p, v.longest), 0, -1):
            sums = best[origin[:live] + p - length] + score[length - 1, starts[:live] + p - length]
            taken[sums > top] = length
            np.maximum(top, sums, out=top)
        best[origin[:live] + p], back[origin[:live] + p] = top, taken

    # Walk back from each word's end; unknown characters stand as -1 - code point.
    pos, steps = sizes.copy(), []
    live = np.flatnonzero(pos)
    while live.size:
        length = back[origin[live] + pos[live]]
        pos[live] -= length
        begin = starts[live] + pos[live]
        ids = ident[length - 1, begin].astype(np.int64)
        steps.append((live, np.where(ids < 0, -1 - points[begin].astype(np.int64), ids)))
        live = live[pos[live] > 0]
    counts = np.zeros(len(words), dtype=np.int64)
    for who, _ in steps:
        counts[who] += 1
    ends, flat = np.cumsum(counts), np.zeros(int(counts.sum()), dtype=np.int64)
    for k, (who, ids) in enumerate(steps):
        flat[ends[who] - 1 - k] = ids
    flat, counts = _bytes_for_unknown(v, flat, counts)

    order = np.empty(len(words), dtype=np.int64)
    order[by_length] = np.arange(len(words))
    return ragged_take(flat, (np.cumsum(counts) - counts)[order], counts[order]), counts[order]


def _found_pieces(v: Vocabulary, codes: np.ndarray, first: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, id) of every piece that begins from ``first`` up to ``stop``, by start; id -1 for a character without one."""
    at, state, found = np.arange(first, stop), np.zeros(stop - first, dtype=np.int32), []
    for length in range(1, v.longest + 1):
        inside = at + length <= len(codes)
        at, state = at[inside], state[inside]
        state = v.step(state, codes[at + length - 1])
        hit = np.where(state >= 0, v.piece[state], -1)
        kept = (hit >= 0) | (length == 1)
        found.append((at[kept], np.full(int(kept.sum()), length), hit[kept]))
        at, state = at[state >= 0], state[state >= 0]
    begin, length, ident = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(begin, kind="stable")
    return begin[order], length[order], ident[order]


def split_long_word(v: Vocabulary, word: str) -> np.ndarray:
    """Piece ids of one word (blanks as marks), in time that follows the pieces found in it.

    Scores are summed in double precision: over a long text, single precision loses the
    digits that tell close splits apart.
    """
    points, codes = v.encode_chars(word)
    n = len(points)
    length_to, piece_to = array("i", bytes(4 * (n + 1))), array("i", bytes(4 * (n + 1)))
    best = [0.0]  # for the characters from ``first`` on
    for first in range(0, n, CHARS_AT_ONCE):
        stop = min(n, first + CHARS_AT_ONCE)
        best += [-np.inf] * (stop - first + v.longest + 1 - len(best))
        begin, length, ident = _found_pieces(v, codes, first, stop)
        scores = np.where(ident >= 0, v.scores[ident], v.unknown_score)
        # For one end, longer pieces come first and keep their place in a tie.
        for a, size, i, score in zip((begin - first).tolist(), length.tolist(), ident.tolist(), scores.tolist(), strict=True):
            total = best[a] + score
            if total > best[a + size]:
                best[a + size] = total
                length_to[first + a + size], piece_to[first + a + size] = size, i
        best = best[stop - first :]
    ids, pos = array("q"), n
    while pos:
        i, pos = piece_to[pos], pos - length_to[pos]
        ids.append(i if i >= 0 else -1 - int(points[pos]))
    return _bytes_for_unknown(v, np.array(ids, dtype=np.int64)[::-1], np.array([len(ids)]))[0]


def _bytes_for_unknown(v: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    where = np.flatnonzero(ids < 0)
    if not where.size:
        return ids.astype(np.int32), counts
    spelled = [chr(-1 - i).encode("utf-8") for i in ids[where].tolist()]
    width = np.ones(len(ids), dtype=np.int64)
    width[where] = [len(b) for b in spelled]
    out = np.repeat(ids, width)
    out[out < 0] = v.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
    word = np.repeat(np.arange(len(counts)), counts)
    return out.astype(np.int32), np.bincount(word, weights=width, minlength=len(counts)).astype(np.int64)


class Encoder:
    """Encodes texts with the words it has split before at hand."""

    def __init__(self, v: Vocabulary):
        self.v, self.chunks = v, re.compile(v.chunk_pattern)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.int32)

    def _keep(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(counts) - counts])
        self.lengths = np.concatenate([self.lengths, counts])
        self.pool = np.concatenate([self.pool, ids])

    def _learn(self, new: list[str]) -> None:
        words = [w for w in new if len(w) <= LONG_WORD]
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        begin = 0
        while begin < len(words):
            done = int(ends[begin - 1]) if begin else 0
            stop = max(begin + 1, int(np.searchsorted(ends, done + CHARS_AT_ONCE, side="right")))
            self._keep(words[begin:stop], *split_words(self.v, [w.replace(" ", MARK) for w in words[begin:stop]]))
            begin = stop
        for word in new:
            if len(word) > LONG_WORD:
                ids = split_long_word(self.v, word.replace(" ", MARK))
                self._keep([word], ids, np.array([len(ids)]))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after another, and how many each has."""
        words: list[str] = []
        per_text = []
        for text in texts:
            found = self.chunks.findall(" " + text.replace(MARK, " ")) if text else []
            words += found
            per_text.append(len(found))
        if len(self.known) > KNOWN_WORDS or len(self.pool) > KNOWN_PIECES:
            self._forget()
        self._learn(list(set(words).difference(self.known)))
        slots = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        edges = np.concatenate([[0], np.cumsum(per_text, dtype=np.int64)])
        return ragged_take(self.pool, self.starts[slots], lengths), np.diff(ends[edges])


def piece_bytes(v: Vocabulary) -> list[bytes]:
    """What each id stands for: its text with blanks for marks, or its byte."""
    table = [t.replace(MARK, " ").encode("utf-8") for t in v.texts]
    for byte, i in enumerate(v.byte_ids.tolist()):
        table[i] = bytes([byte])
    return table


def decode_lists(table: list[bytes], lists: pa.ListArray) -> list[str | None]:
    """The text of each list of ids, without the blank that encoding put before it."""
    sizes = np.array([len(b) for b in table], dtype=np.int64)
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    spelled = ragged_take(np.frombuffer(b"".join(table), dtype=np.uint8), (np.cumsum(sizes) - sizes)[ids], sizes[ids])
    ends = np.concatenate([[0], np.cumsum(sizes[ids])])
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    edges = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])].tolist()
    texts = [spelled[a:b].tobytes().decode("utf-8", errors="replace").removeprefix(" ") for a, b in zip(edges, edges[1:], strict=False)]
    return [t if known else None for t, known in zip(texts, lists.is_valid().to_pylist(), strict=True)]


def encode(df: DataFrame, v: Vocabulary, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add the piece ids of each text as a list; no list entries for a null or empty text.

    A mark character inside a text is read as a blank.  Other columns stay as they are;
    one named like ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(v)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in slices(batches, text):
            ids, counts = encoder.encode(part.column(text).to_pylist())
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield with_arrays(part, {into: pa.ListArray.from_arrays(offsets, pa.array(ids, type=pa.int32()))})

    return df.mapInArrow(run, extended(df.schema, [StructField(into, ArrayType(IntegerType()))]))


def decode(df: DataFrame, v: Vocabulary, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """Add the text that each list of piece ids stands for; a null list gives null."""
    shared = df.sparkSession.sparkContext.broadcast(piece_bytes(v))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts = pa.array(decode_lists(shared.value, part.column(pieces)), type=pa.string())
                yield with_arrays(part, {into: texts})

    return df.mapInArrow(run, extended(df.schema, [StructField(into, StringType())]))
