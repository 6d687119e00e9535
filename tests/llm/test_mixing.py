"""Targets against sharing step by step, and what a mix takes."""

from collections import defaultdict

from cardwatch.llm import mixing


def plain_targets(sizes):
    """Share by weight, cut at three times the size, and share the excess again until none is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), float(sum(sizes.values()))
    free = set(order)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in order)
        target = {s: min(t, 3.0 * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < 3 * sizes[s]}
    return target


def test_mix_meets_its_targets_and_repeats_itself(spark):
    # Made-up sources: one holds most documents, one is tiny, one has no name, one has no words.
    source = lambda i: "hot" if i % 3 else ["a", None, "é", "tiny" if i < 60 else "b", "empty"][i // 3 % 5]
    rows = [(i, source(i), "" if source(i) == "empty" else " w" * (i * 37 % 90), "x") for i in range(3000)]
    rows += [(None, "a", None, "x"), (7, "hot", " w" * 5, "x"), (7, "hot", " w" * 5, "x")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, taken string")
    got = mixing.mix(df, block=64).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for _, s, text, _ in rows:
        sizes[s] += len((text or "").split())
    by_id = {i: s for i, s, _, _ in rows}
    for r in got:
        taken[by_id[r.doc_id]] += r.taken
        target[by_id[r.doc_id]] = r.target
        assert r.taken == r.copies * r.size and r.taken <= 3 * r.size
    expected = plain_targets(sizes)
    assert len(got) == len(rows) and all(abs(target[s] - expected[s]) < 1e-6 * (1 + expected[s]) for s in target)
    assert all(abs(taken[s] - target[s]) <= 45.5 for s in target)
    assert sorted(map(str, mixing.mix(df.repartition(5), block=64).collect())) == sorted(map(str, got))


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
