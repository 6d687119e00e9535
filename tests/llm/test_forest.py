"""Near-duplicates by shingles against a comparison of all pairs.  All texts are made up for the tests."""

import random
from itertools import combinations

from cardwatch.llm import forest


def plain_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    sets = {k: plain_set(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {k: (len(sets[k]), top(k), top(k) == k) for k in texts}


def edited(rng, text, changes):
    words = text.split()
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    base = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([40, 150, 300]))) for _ in range(12)]
    texts = [None, "", " \n\t", "one", "ONE", "É é", "two words", "a b c d e", "A b  c d\te", "a b c d", *base, base[0].upper(), base[1]]
    texts += [edited(rng, t, changes) for t in base for changes in (1, 1, 2, 3, 5)]
    # A crowd: copies of one text with other words changed in each are more like it than like each other.
    texts += [edited(rng, base[-1] + " " + base[-2], rng.randint(1, 6)) for _ in range(120)] + [base[-1] + " " + base[-2]]
    order = rng.sample(range(1000), len(texts))
    rows = dict(zip(order, texts, strict=True))
    df = spark.createDataFrame([(k, t, 7) for k, t in rows.items()] + [(None, base[0], 7), (None, "alone", 7)], "doc_id long, text string, n_shingles long")
    got = forest.near_duplicates(df).collect()
    expected = plain_groups(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got if r.doc_id is not None} == expected
    same = next(k for k, t in rows.items() if t == base[0])
    assert sorted((tuple(r)[1:] for r in got if r.doc_id is None), key=str) == sorted([(expected[same][0], expected[same][1], False), (1, None, True)], key=str)


def test_links_within_a_crowd_that_are_no_near_neighbours(spark):
    rng = random.Random(7)
    template = " ".join(f"t{i}" for i in range(400))
    # Forms filled in differently are less alike than the limit, but every third has a reworked copy that reaches it.
    forms = [edited(rng, template, 5) for _ in range(300)]
    texts = dict(enumerate(forms + [edited(rng, t, 6) for t in forms[::3]]))
    got = forest.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_groups(texts)


def test_empty_table_and_texts_without_candidates(spark):
    df = spark.createDataFrame([(1, "nothing is like this one at all"), (2, "and this one stands alone as well")], "doc_id long, text string")
    assert {tuple(r) for r in forest.near_duplicates(df).collect()} == {(1, 3, 1, True), (2, 3, 2, True)}
    assert forest.near_duplicates(df.limit(0)).count() == 0
