"""The bit-sliced search against scoring every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import bit_sliced


def test_equals_scoring_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = [(int(i * 7 - 30), [float(x) for x in np.round(rng.normal(size=6), 1)], "extra") for i in range(300)]
    # Made-up odd rows: a repeated vector, null and non-finite parts, none at all.
    vectors += [(5000, vectors[0][1], "x"), (5001, None, "x"), (5010, [1.0, None], "x"), (5020, [float("nan")] * 6, "x"), (5030, [float("inf")] * 6, "x"), (5040, [], "x")]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, score string")
    sound = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, _ in vectors if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in sound if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v, strict=True)), i) for i, v in sound.items() if i != q)
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])}
    for rows_per_block in (64, 100_000):
        got = bit_sliced.top_k(df, F.col("vec_id") % 10 == 0, k=4, rows_per_block=rows_per_block, queries_per_block=9)
        assert {tuple(r) for r in got.collect()} == expected


def test_fewer_rows_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(0, [0.0, 0.0]), (1, [1.0, -1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in bit_sliced.top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0)]
    assert bit_sliced.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_keys(spark):
    # Made-up rows: key 0 stands twice and asks with its smaller vector, [1, 1]; key 1 is found twice.
    df = spark.createDataFrame([(0, [2.0, 0.0]), (0, [1.0, 1.0]), (1, [3.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<float>")
    got = bit_sliced.top_k(df, F.col("vec_id") == 0, k=3, scale=1).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3), (0, 2, 2, 2), (0, 3, 1, 1)]
