"""Language identification by string kernels.

Two texts are alike by the character n-grams that both hold, whatever their number: the
blended-spectrum presence kernel.  A ridge regression for each language against the rest
is fitted on a bounded sample, with the kernel seen through a few landmark texts
(Nystroem).  Its weights fold into one matrix by n-gram, so a batch of texts is scored
by one matrix product for each n-gram length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from cardwatch.llm.batches import extended, slices, with_arrays

UNKNOWN = "und"
# For n-grams of 1, 2 and 3 characters: the bits of the number that stands for an n-gram.
BITS = (12, 14, 15)
MIX = [np.uint32(x) for x in (2654435761, 2246822519, 3266489917)]
TEXTS_AT_ONCE = 64


@dataclass
class Model:
    """The learned languages, and the weight of each n-gram for each of them, by n-gram length."""

    languages: list[str]
    weights: list[np.ndarray]


def presence(texts: list[str]) -> list[np.ndarray]:
    """For each n-gram length, which n-grams each text holds; rows have length one."""
    out = [np.zeros((len(texts), 1 << bits), dtype=np.float32) for bits in BITS]
    for row, text in enumerate(texts):
        chars = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
        mixed = np.zeros(len(chars), dtype=np.uint32)
        for n, bits in enumerate(BITS):
            mixed = (mixed[: len(chars) - n] ^ chars[n:]) * MIX[n] if len(chars) > n else chars[:0]
            out[n][row, mixed >> np.uint32(32 - bits)] = 1
    return [x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1)) for x in out]


def sample(df: DataFrame, learn_from: Column, text: str, lang: str, key: str, per_language: int, in_all: int, max_chars: int) -> list[tuple[str, str]]:
    """(text, language) of at most ``per_language`` texts each and ``in_all`` together, the same ones on each run."""
    row = [F.col(key).alias("key"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash")]
    labelled = df.where(learn_from & F.col(lang).isNotNull())
    rows = labelled.where(F.rlike(text, F.lit(r"\p{L}"))).select(*row, F.xxhash64(key).alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "key", "hash"))
    chosen = rows.withColumn("place", place).where(F.col("place") <= per_language).orderBy("place", "lang").limit(in_all)
    chosen = chosen.select("key", "lang", "hash", "draw").distinct()
    texts = labelled.select(*row, F.substring(text, 1, max_chars).alias("text")).join(F.broadcast(chosen), ["key", "lang", "hash"]).distinct()
    return [(r.text, r.lang) for r in texts.orderBy("draw", "lang", "text").collect()]


def fit(samples: list[tuple[str, str]], landmarks: int = 128, ridge: float = 0.01) -> Model:
    """Fit one ridge regression for each language on the kernel with the first ``landmarks`` samples."""
    languages = sorted({lang for _, lang in samples})
    if not languages:
        return Model([], [])
    seen = presence([text for text, _ in samples])
    marks = [x[:landmarks] for x in seen]
    kernel = sum(x @ z.T for x, z in zip(seen, marks, strict=True)) / len(BITS)
    values, vectors = np.linalg.eigh(kernel[: len(marks[0])].astype(float))
    keep = values > 1e-6 * values[-1]
    map_to_features = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ map_to_features
    truth = np.array([[lang == name for name in languages] for _, lang in samples], dtype=float)
    solved = np.linalg.solve(features.T @ features + ridge * len(samples) * np.eye(features.shape[1]) / 100, features.T @ truth)
    by_mark = (map_to_features @ solved / len(BITS)).astype(np.float32)
    return Model(languages, [z.T @ by_mark for z in marks])


def classify(model: Model, texts: list[str | None]) -> list[tuple[str, float]]:
    """(language, score from 0 to 1) of each text."""
    out = [(UNKNOWN, 0.0)] * len(texts)
    readable = [i for i, t in enumerate(texts) if model.languages and t and any(map(str.isalpha, t))]
    for begin in range(0, len(readable), TEXTS_AT_ONCE):
        rows = readable[begin : begin + TEXTS_AT_ONCE]
        scores = sum(x @ w for x, w in zip(presence([texts[i] for i in rows]), model.weights, strict=True))
        for i, best, score in zip(rows, scores.argmax(axis=1).tolist(), np.clip(scores.max(axis=1), 0, 1).tolist(), strict=True):
            out[i] = (model.languages[best], score)
    return out


def identify(df: DataFrame, learn_from: Column | None = None, text: str = "text", lang: str = "lang", key: str = "doc_id",
             per_language: int = 256, in_all: int = 2048, max_chars: int = 20_000) -> DataFrame:
    """Add lang_pred and score to each row, learned from the rows where ``learn_from`` holds and the language is known.

    At most ``per_language`` texts of a language and ``in_all`` together are learned from,
    each up to ``max_chars`` characters, so what is fetched has a fixed bound;
    every row is classified, by its whole text alone.  A text that is null or has no
    letter gets ``und`` and score 0, and so does every text if no language is known.
    Other columns stay as they are; those named like the new ones are replaced.
    """
    model = fit(sample(df, F.lit(True) if learn_from is None else learn_from, text, lang, key, per_language, in_all, max_chars))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = classify(shared.value, part.column(text).to_pylist())
            yield with_arrays(part, {"lang_pred": pa.array([f[0] for f in found]), "score": pa.array([f[1] for f in found], type=pa.float64())})

    return df.mapInArrow(run, extended(df.schema, [StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
