"""Repeating stretches against a plain search over all starts and periods."""

import random

import numpy as np

from cardwatch.llm import repeats


def plain_runs(words):
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            if length >= max(6, 4 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_the_plain_search():
    rng = random.Random(5)
    some = 0
    for _ in range(2500):
        letters = rng.choice([1, 2, 3, 9])
        words = [rng.randrange(letters) for _ in range(rng.randrange(0, 40))]
        for _ in range(rng.randrange(3)):
            unit = [rng.randrange(letters) for _ in range(rng.randint(1, 7))]
            at = rng.randint(0, len(words))
            words[at:at] = (unit * 7)[: rng.randint(0, 6 * len(unit))]
        expected = plain_runs(words)
        some += len(expected)
        assert repeats.runs(np.array(words, dtype=np.int32)) == expected, words
    assert some > 1000


def test_long_periodic_text_takes_little_time():
    words = np.array([*range(50_000), *([1, 2, 3] * 50_000)], dtype=np.int32)
    assert repeats.runs(words) == [(50_000, 150_000, 3)]


def test_texts_are_collapsed(spark):
    # Made-up odd texts: null, empty, blank, white space at the ends, a letter that is no ASCII white space.
    texts = [None, "", " \n\t", " so it goes  on and on and on and on and on\nend ", "a b c c c c c c d", "plain text here"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in repeats.find(df).collect()}
    assert [got[i].collapsed for i in range(6)] == ["", "", "", "so it goes on and end", "a b c d", "plain text here"]
    assert [[tuple(r) for r in got[i].runs] for i in range(6)] == [[], [], [], [(3, 9, 2)], [(1, 6, 1)], []]
    assert repeats.find(df.limit(0)).count() == 0
