"""A vocabulary of text pieces with log scores, held in a double-array trie."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

# A blank is written as this mark inside pieces.
MARK = "▁"
# A character without a piece costs this much more than the rarest piece.
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces by id, and the trie that finds them.

    ``base``, ``check`` and ``piece`` are the double array: from state ``s`` character
    code ``c`` leads to ``t = base[s] + c`` if ``check[t] == s``, and ``piece[t]`` is the
    id of the piece that ends there, or -1.  ``codes`` maps a code point to its
    character code, 0 for those in no piece.
    """

    texts: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    codes: np.ndarray
    longest: int
    unknown_score: np.float32
    chunk_pattern: str

    def encode_chars(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Code points of a text and their character codes."""
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        return points, self.codes[np.minimum(points, len(self.codes) - 1)]

    def step(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The states after one more character; -1 where no piece goes on."""
        to = self.base[state] + code
        return np.where((state >= 0) & (self.check[to] == state), to, -1)


def double_array(words: list[tuple[list[int], int]], alphabet: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack a trie of (character codes, id) into base, check and piece arrays."""
    words = sorted(words)
    size = 4 * sum(len(w) for w, _ in words) + 2 * alphabet + 2
    used = bytearray(size)
    used[0] = 1
    base, check, piece = (np.full(size, fill, dtype=np.int32) for fill in (0, -2, -1))
    todo = [(0, 0, len(words), 0)]
    top = 0
    while todo:
        state, lo, hi, depth = todo.pop()
        if lo < hi and len(words[lo][0]) == depth:
            piece[state] = words[lo][1]
            lo += 1
        children = []
        while lo < hi:
            code, first = words[lo][0][depth], lo
            while lo < hi and words[lo][0][depth] == code:
                lo += 1
            children.append((code, first, lo))
        if not children:
            continue
        free = used.find(0, children[0][0])
        while any(used[free - children[0][0] + c] for c, _, _ in children):
            free = used.find(0, free + 1)
        base[state] = free - children[0][0]
        for code, first, last in children:
            to = int(base[state]) + code
            used[to], check[to], top = 1, state, max(top, to)
            todo.append((to, first, last, depth + 1))
    end = top + alphabet + 2
    return base[:end], check[:end], piece[:end]


def vocabulary(pieces: list[tuple[int, str, float]], byte_ids: list[int], texts: list[str]) -> Vocabulary:
    """Build the trie from (id, piece, log score); ``byte_ids`` are the ids of bytes 0 to 255."""
    alphabet = sorted({ord(c) for _, text, _ in pieces for c in text})
    codes = np.zeros(max(alphabet) + 2, dtype=np.int32)
    codes[alphabet] = np.arange(1, len(alphabet) + 1)
    base, check, piece = double_array([(codes[[ord(c) for c in t]].tolist(), i) for i, t, _ in pieces], len(alphabet))
    scores = np.zeros(len(texts), dtype=np.float32)
    scores[[i for i, _, _ in pieces]] = [s for _, _, s in pieces]
    lowest = np.float32(min(s for _, _, s in pieces))
    return Vocabulary(
        texts=texts, scores=scores, byte_ids=np.array(byte_ids, dtype=np.int32), base=base, check=check, piece=piece,
        codes=codes, longest=max(len(t) for _, t, _ in pieces), unknown_score=lowest - np.float32(UNKNOWN_PENALTY),
        chunk_pattern=chunk_pattern([t for _, t, _ in pieces]),
    )


def chunk_pattern(pieces: list[str]) -> str:
    """A pattern that cuts a text where no piece can reach across, so that chunks encode alone.

    Usual vocabularies have blanks only at the start of a piece and no line ends at
    all; a chunk is then a word with the blanks before it, or one line end.  A
    vocabulary with blanks inside pieces gets whole texts as chunks.
    """
    if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
        return r"[\s\S]+"
    alone = "".join(c for c in "\n\t\r" if not any(c in p for p in pieces))
    return (f"[{alone}]|" if alone else "") + f" *[^ {alone}]+| +"


def load(model_file: str) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces.

    A unigram model brings its log scores.  A merge-based model brings only the rank of
    each piece; its log scores follow from the rank by Zipf's law, ``-log(rank)``.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    kinds = model.SentencePiece
    normal = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
    if model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
        normal = [(i, text, -float(np.log(rank + 2))) for rank, (i, text, _) in enumerate(normal)]
    by_byte = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    if len(by_byte) != 256:
        raise ValueError(f"{model_file} has no pieces for single bytes")
    return vocabulary(normal, [by_byte[b] for b in range(256)], [p.piece for p in model.pieces])
