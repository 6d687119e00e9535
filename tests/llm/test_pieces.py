"""Encoding, decoding and counting against the SentencePiece library with the same pieces and scores."""

import os
import random
import re
import time

import numpy as np
import pytest

from cardwatch.llm import pieces, sentencepiece, token_counts

# Made-up texts: plain words, blanks, line ends, characters without a piece, a long word.
TEXTS = [
    "Hello world, this is a test.", "  two  blanks and\ttabs\n\nlines ", "Étion en ñandú ßchön", "日本語 와 emoji 🙂🙃 ok",
    "x", " ", "a▁b", "ababababab" * 40, "123 456.78 <s> </s> <0x41>", "\n", "the the the", "zażółć gęślą jaźń", "\x00 odd  ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(vocabulary):
    """The same pieces as a unigram model of the library."""
    import sentencepiece as sp
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for p, score in zip(model.pieces, vocabulary.scores.tolist(), strict=True):
        p.score = score
    return sp.SentencePieceProcessor(model_proto=model.SerializeToString())


def sample_texts():
    rng = random.Random(5)
    alphabet = "abcdeéñ тш日  \n.,1"
    return TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(300)]


def test_encoding_equals_the_library(vocabulary, library):
    texts = sample_texts()
    ids, counts = sentencepiece.Encoder(vocabulary).encode(texts)
    at = 0
    for text, n in zip(texts, counts.tolist(), strict=True):
        assert ids[at : at + n].tolist() == library.encode(text), text
        at += n


def total(vocabulary, ids) -> float:
    """The summed score of pieces, where bytes count nothing."""
    return float(vocabulary.scores[ids].astype(np.float64).sum())


def test_long_texts_without_blanks_score_as_well_as_the_library_and_take_little_time(vocabulary, library):
    # Made-up texts like embedded images, paragraphs of Chinese with odd characters, and one repeated letter.
    rng = random.Random(6)
    image = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(400_000))
    chinese = "".join(rng.choice("的一是在不了有和人这中大为上个国我以要他🙂ü") for _ in range(50_000))
    for text in (image, chinese, "a" * 30_000):
        started = time.process_time()
        ids, counts = sentencepiece.Encoder(vocabulary).encode([text])
        assert time.process_time() - started < 5
        theirs = np.array(library.encode(text))
        assert counts.tolist() == [len(ids)] and library.decode(ids.tolist()) == text
        # Over such lengths the library's sums are rounded, so a few pieces of nearly equal score may differ.
        assert total(vocabulary, ids) >= total(vocabulary, theirs) - 1e-3 and len(ids) == pytest.approx(len(theirs), rel=1e-4)
        assert token_counts.count_texts(vocabulary, re.compile(vocabulary.chunk_pattern), {}, [text]) == [len(ids)]


@pytest.mark.parametrize("at_once", [7, 200_000])
def test_both_ways_to_split_a_word_score_alike(vocabulary, monkeypatch, at_once):
    monkeypatch.setattr(sentencepiece, "CHARS_AT_ONCE", at_once)
    words = [w.replace(" ", pieces.MARK) for t in sample_texts() for w in re.findall(vocabulary.chunk_pattern, t)]
    ids, counts = sentencepiece.split_words(vocabulary, words)
    table = sentencepiece.piece_bytes(vocabulary)
    for word, together in zip(words, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        alone = sentencepiece.split_long_word(vocabulary, word)
        # Splits of equal score may differ, as rounding decides between them.
        assert total(vocabulary, alone) == pytest.approx(total(vocabulary, together), abs=1e-3), word
        assert b"".join(table[i] for i in alone) == word.replace(pieces.MARK, " ").encode()


def test_decoding_gives_the_text_back(spark, vocabulary):
    texts = [None, "", *sample_texts()]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = sentencepiece.decode(sentencepiece.encode(df, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
    assert rows[0].pieces == [] and df.columns + ["pieces"] == list(rows[0].asDict())


def test_counts_equal_encoded_lengths(spark, vocabulary):
    texts = [None, "", *sample_texts()]
    _, lengths = sentencepiece.Encoder(vocabulary).encode(texts)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(df, vocabulary).collect()}
    assert got == dict(enumerate(lengths.tolist()))


def test_empty_table(spark, vocabulary):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert sentencepiece.encode(df, vocabulary).count() == 0
    assert token_counts.count_tokens(df, vocabulary).count() == 0


def test_vocabulary_with_blanks_inside_pieces_takes_whole_texts():
    assert pieces.chunk_pattern(["▁a", "b▁c"]) == r"[\s\S]+"
