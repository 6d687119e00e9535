"""Bucketed operators against plain, unbucketed forms on random inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwatch.operators.band import band_anchors, band_pairs, with_neighbour, with_partner
from cardwatch.operators.scd1 import apply_changes
from cardwatch.operators.sequence import time_bucket, with_previous


def events(spark, seed, n=300, keys=3, span=4 * 3600):
    rnd = random.Random(seed)
    rows = [(f"k{rnd.randrange(keys)}", rnd.randrange(span), f"{i:05d}", rnd.choice("ABC")) for i in range(n)]
    # A burst of ties at one second, and an event with no value, to exercise peers and NULLs.
    rows += [("k0", 100, f"t{i}", rnd.choice("AB")) for i in range(5)] + [("k1", 200, "n0", None)]
    return spark.createDataFrame(rows, "k string, s long, id string, v string")


@pytest.mark.parametrize("seed,n,width,descending", [(1, 1, 60, False), (2, 2, 7, False), (3, 3, 600, True), (4, 2, 1, True)])
def test_with_previous_matches_plain_lag(spark, seed, n, width, descending):
    df = events(spark, seed)
    got = with_previous(df, ["k"], ["s", "id"], time_bucket(F.col("s"), width), ["id", "v"], n, descending=descending)
    order = [F.col("s").desc(), F.col("id").desc()] if descending else [F.col("s"), F.col("id")]
    w = Window.partitionBy("k").orderBy(*order)
    want = df
    for k in range(1, n + 1):
        want = want.withColumn(f"prev{k}_id", F.lag("id", k).over(w)).withColumn(f"prev{k}_v", F.lag("v", k).over(w))
    cols = sorted(want.columns)
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


@pytest.mark.parametrize("seed,band", [(5, 3600), (6, 900), (7, 60)])
def test_band_anchors_match_brute_force(spark, seed, band):
    df = events(spark, seed)
    got = sorted(tuple(r) for r in band_anchors(df, ["k"], "v", "s", band).collect())
    rows = [tuple(r) for r in df.collect()]
    points = {(k, v, s) for k, s, _, v in rows if v is not None}
    want = []
    for k, v, s in points:
        partners = [s2 for k2, v2, s2 in points if k2 == k and v2 != v and abs(s2 - s) <= band]
        if partners:
            want.append((k, v, s, max(s, min(partners))))
    assert got == sorted(want)


@pytest.mark.parametrize("seed,band", [(8, 3600), (9, 300)])
def test_band_pairs_match_brute_force(spark, seed, band):
    df = events(spark, seed, n=150)
    got = sorted((r["first_id"], r["second_id"]) for r in band_pairs(df, ["k"], "v", "s", "id", band).collect())
    rows = [tuple(r) for r in df.collect()]
    want = sorted(
        (a[2], b[2]) for a in rows for b in rows
        if a[0] == b[0] and a[3] is not None and b[3] is not None and a[3] != b[3]
        and (a[1], a[2]) < (b[1], b[2]) and b[1] - a[1] <= band
    )
    assert got == want


def test_changes_apply_in_order_and_keep_audit_dates(spark):
    """Made-up accounts: unchanged, changed and changed back, emptied, repeated, and new with a later change."""
    day = dt.date(2025, 4, 1)

    def on(n):
        return day + dt.timedelta(days=n)

    stored = spark.createDataFrame(
        [("a", "x", day, None), ("b", "x", day, None), ("c", "x", day, on(1)), ("d", None, day, None), ("e", "x", day, None)],
        "k string, v string, create_dt date, update_dt date")
    log = [(1, on(2), "b", "y"), (20_000, on(3), "b", "x"), (3, on(2), "c", "x"), (4, on(4), "d", None), (5, on(5), "n", "x"),
           (6, on(6), "n", "x "), (7, on(7), "n", "x "), (8, on(8), "e", None), (9, on(9), "m", None)]
    changes = spark.createDataFrame(log, "change_no long, change_day date, k string, v string")
    got = {r[0]: tuple(r[1:]) for r in apply_changes(stored, changes, "k", ["v"]).collect()}
    assert got == {
        "a": ("x", day, None), "b": ("x", day, on(3)), "c": ("x", day, on(1)), "d": (None, day, None), "e": (None, day, on(8)),
        "n": ("x ", on(5), on(6)), "m": (None, on(9), None),
    }


@pytest.mark.parametrize("seed,band", [(10, 3600), (11, 600), (12, 60)])
def test_events_with_a_partner_or_neighbour_match_brute_force(spark, seed, band):
    df = events(spark, seed, n=60, span=12 * 3600).withColumn("at", F.timestamp_seconds("s").cast("timestamp_ntz"))
    rows = [tuple(r) for r in df.select("k", "s", "id", "v").collect()]

    def close(a, b):
        return a[0] == b[0] and a[2] != b[2] and abs(a[1] - b[1]) <= band

    partners = sorted(a[2] for a in rows if any(close(a, b) and None not in (a[3], b[3]) and a[3] != b[3] for b in rows))
    assert sorted(r["id"] for r in with_partner(df, ["k"], "v", "s", band).collect()) == partners
    neighbours = sorted(a[2] for a in rows if any(close(a, b) for b in rows))
    found = with_neighbour(df, ["k"], "at", band)
    assert found.columns == df.columns and sorted(r["id"] for r in found.collect()) == neighbours
    assert len(neighbours) < len(rows) or band == 3600
