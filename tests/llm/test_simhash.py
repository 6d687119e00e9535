"""Fingerprints and near-duplicate groups against plain versions."""

import random
from itertools import combinations

import numpy as np
import xxhash

from cardwatch.llm import components, simhash


def plain_fingerprint(text, width=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """{key: smallest key reachable} from {key: fingerprint}."""
    root = {k: k for k in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_triples_lie_in_any_four_positions():
    triples = [set(t) for t in simhash.position_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_near_duplicates_equal_the_plain_version(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("alpha beta gamma delta epsilon Zeta eta".split()) + str(rng.randint(0, 99)) for _ in range(400)) for _ in range(4)]
    # Made-up odd texts: null, empty, blank, one word, accents that don't count as A-Z.
    texts = [None, "", " \n\t", "one", "ONE", "É é", "two words", *base, *base]
    for text in base:
        for _ in range(6):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i * 3 % 101, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, (None, base[0], "x")], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    prints = {k: plain_fingerprint(t) for k, t, _ in rows}
    assert {k: int(r.fingerprint, 16) for k, r in got.items() if k is not None} == prints
    groups = plain_groups(prints)
    assert {k: r.component_id for k, r in got.items() if k is not None} == groups
    assert got[None].component_id == groups[next(k for k, t, _ in rows if t == base[0])]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_links_connect_alike_with_and_without_pairs(spark):
    rng = np.random.default_rng(7)
    centres = rng.integers(-(2**63), 2**63, 5)
    values = {int(c) for c in centres}
    for c in centres.tolist():
        for _ in range(25):
            flips = rng.integers(0, 64, rng.integers(1, 5))
            c2 = (c + (1 << 64)) % (1 << 64)
            for b in flips.tolist():
                c2 ^= 1 << b
            values.add(c2 - (c2 >> 63 << 64))
    df = spark.createDataFrame([(v,) for v in values], "simhash long")
    for bits in (4, 3):
        expected = {}
        unsigned = {v: v % (1 << 64) for v in values}
        root = {v: v for v in values}
        for _ in range(6):
            for a, b in combinations(values, 2):
                if (unsigned[a] ^ unsigned[b]).bit_count() <= bits:
                    root[a] = root[b] = min(root[a], root[b])
        expected = {v: r for v, r in root.items() if v != r or list(root.values()).count(r) > 1}
        for limit in (1000, 3):
            found = components.components(simhash.links(df, bits, paired_up_to=limit))
            assert {r.node: r.root for r in found.collect()} == expected, (bits, limit)


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("(id * 37) % 201 a", "((id + 1) * 37) % 201 b")
    assert {r.root for r in components.components(chain).collect()} == {0}
