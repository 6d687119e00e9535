"""Hand-worked cases for the fraud rules.  Every input row is made up for the test."""

import datetime as dt

import pytest
from builders import D, fact, open_history, owners, ts

from cardwatch.plans import rules

NEXT = D + dt.timedelta(days=1)


def inputs(spark, fact_rows, owner_rows, cities=None, first=D, last=D):
    hist = open_history(spark, cities or {"T1": "Moscow", "T2": "Kazan"})
    return rules.RuleInputs(fact(spark, fact_rows), owners(spark, owner_rows), hist, first, last)


def times(df):
    return sorted(r["event_dt"].strftime("%H:%M:%S") for r in df.collect())


def test_passport_expiry_inclusive_and_null_never_expires(spark):
    own = [
        ("C1", None, "K1", "P1", D, "a b c", None),
        ("C2", None, "K2", "P2", NEXT, "a b c", None),
        ("C3", None, "K3", "P3", None, "a b c", None),
    ]
    rows = [(f"{i}", ts(D, "10:00"), "10.00", c, "SUCCESS", "T1") for i, c in enumerate(["C1", "C2", "C3"])]
    out = rules.bad_passport(inputs(spark, rows, own)).collect()
    assert [r["passport"] for r in out] == ["P1"]


def test_contract_expiry_inclusive_and_null_never_matches(spark):
    own = [
        ("C1", D, "K1", "P1", None, "x", None),
        ("C2", NEXT, "K2", "P2", None, "x", None),
        ("C3", None, "K3", "P3", None, "x", None),
    ]
    rows = [(f"{i}", ts(D, "10:00"), "10.00", c, "REJECT", "T1") for i, c in enumerate(["C1", "C2", "C3"])]
    out = rules.bad_account(inputs(spark, rows, own)).collect()
    assert [r["passport"] for r in out] == ["P1"]


def test_expired_and_listed_passport_gives_one_row(spark):
    own = [("C1", None, "K1", "P1", D, "x", D)]
    rows = [("1", ts(D, "10:00"), "10.00", "C1", "SUCCESS", "T1")]
    assert rules.bad_passport(inputs(spark, rows, own)).count() == 1


def test_listing_after_the_day_is_not_seen(spark):
    own = [("C1", None, "K1", "P1", None, "x", NEXT), ("C2", None, "K2", "P2", None, "x", D)]
    rows = [("1", ts(D, "10:00"), "10.00", "C1", "SUCCESS", "T1"), ("2", ts(D, "10:00"), "1.00", "C2", "SUCCESS", "T1")]
    assert [r["passport"] for r in rules.bad_passport(inputs(spark, rows, own)).collect()] == ["P2"]


def test_null_patronymic_keeps_row_with_null_name(spark):
    own = [("C1", None, "K1", "P1", D, None, None)]
    rows = [("1", ts(D, "10:00"), "10.00", "C1", "SUCCESS", "T1")]
    out = rules.bad_passport(inputs(spark, rows, own)).collect()
    assert len(out) == 1 and out[0]["fio"] is None


CLIENT = [("C1", None, "K1", "P1", None, "x", None), ("C2", None, "K1", "P1", None, "x", None)]


def cities(spark, events, mode):
    rows = [(f"{i:03d}", t, "10.00", "C1" if i % 2 else "C2", "SUCCESS", term) for i, (t, term) in enumerate(events)]
    given = inputs(spark, rows, CLIENT, first=D, last=NEXT)
    who = [given.owners] if mode == "cities_anchor" else []
    return times(getattr(rules, mode)(given.enriched(), *who))


def test_cities_simple_pair(spark):
    ev = [(ts(D, "10:00"), "T1"), (ts(D, "10:30"), "T2")]
    assert cities(spark, ev, "cities_anchor") == ["10:30:00", "10:30:00"]
    assert cities(spark, ev, "cities_pair") == ["10:30:00"]
    assert cities(spark, ev, "cities_consecutive") == ["10:30:00"]


def test_cities_three_operations(spark):
    ev = [(ts(D, "10:00"), "T1"), (ts(D, "10:20"), "T2"), (ts(D, "10:40"), "T2")]
    assert cities(spark, ev, "cities_anchor") == ["10:20:00", "10:20:00", "10:40:00"]
    assert cities(spark, ev, "cities_pair") == ["10:20:00", "10:40:00"]
    assert cities(spark, ev, "cities_consecutive") == ["10:20:00"]


@pytest.mark.parametrize("second,hit", [("11:00:00", True), ("11:00:01", False)])
def test_cities_hour_is_inclusive_in_whole_seconds(spark, second, hit):
    ev = [(ts(D, "10:00:00"), "T1"), (ts(D, second), "T2")]
    assert bool(cities(spark, ev, "cities_anchor")) == hit
    assert bool(cities(spark, ev, "cities_pair")) == hit


def test_cities_never_cross_midnight(spark):
    ev = [(ts(D, "23:50"), "T1"), (ts(NEXT, "00:10"), "T2")]
    assert cities(spark, ev, "cities_anchor") == []
    assert cities(spark, ev, "cities_consecutive") == []


OWNERS3 = [(c, None, "K" + c, "P" + c, None, "x", None) for c in ("C1", "C2", "C3", "C9")]


def probe(spark, rows, partition_by, n_ops):
    return [
        (r["event_dt"].strftime("%H:%M:%S"), r["passport"])
        for r in rules.probing(inputs(spark, rows, OWNERS3), partition_by, n_ops).collect()
    ]


BASE = [("2", ts(D, "10:00"), "900", "C1", "REJECT", "T1"), ("3", ts(D, "10:05"), "800", "C1", "REJECT", "T1"),
        ("4", ts(D, "10:10"), "700", "C1", "SUCCESS", "T1")]


def test_probing_three_on_one_card(spark):
    assert probe(spark, BASE, (), 3) == [("10:10:00", "PC1")]
    assert probe(spark, BASE, ("card_num",), 4) == []


def test_probing_across_cards_counts_globally_only(spark):
    rows = [(i, t, a, c, r, term) for (i, t, a, _, r, term), c in zip(BASE, ["C1", "C2", "C3"])]
    assert probe(spark, rows, (), 3) == [("10:10:00", "PC3")]
    assert probe(spark, rows, ("card_num",), 3) == []


def test_probing_four_on_one_card(spark):
    rows = [("1", ts(D, "09:55"), "1000", "C1", "REJECT", "T1"), *BASE]
    assert probe(spark, rows, (), 3) == [("10:10:00", "PC1")]
    assert probe(spark, rows, ("card_num",), 4) == [("10:10:00", "PC1")]


@pytest.mark.parametrize("card", ["C9", "C404"])
def test_stranger_breaks_global_chain_but_not_card_chain(spark, card):
    rows = [("1", ts(D, "09:55"), "1000", "C1", "REJECT", "T1"), *BASE, ("9", ts(D, "10:07"), "5000", card, "SUCCESS", "T1")]
    assert probe(spark, rows, (), 3) == []
    assert probe(spark, rows, ("card_num",), 4) == [("10:10:00", "PC1")]


def test_probing_across_a_bucket_edge_reports_once(spark):
    rows = [("1", ts(D, "09:55"), "900", "C1", "REJECT", "T1"), ("2", ts(D, "09:59"), "800", "C1", "REJECT", "T1"),
            ("3", ts(D, "10:03"), "700", "C1", "SUCCESS", "T1")]
    assert probe(spark, rows, (), 3) == [("10:03:00", "PC1")]
    assert probe(spark, rows, ("card_num",), 3) == [("10:03:00", "PC1")]


@pytest.mark.parametrize("last,hit", [("10:20:00", True), ("10:20:01", False)])
def test_probing_twenty_minutes_inclusive(spark, last, hit):
    rows = [("1", ts(D, "10:00:00"), "900", "C1", "REJECT", "T1"), ("2", ts(D, "10:05"), "800", "C1", "REJECT", "T1"),
            ("3", ts(D, last), "700", "C1", "SUCCESS", "T1")]
    assert bool(probe(spark, rows, (), 3)) == hit


def test_equal_amounts_are_not_falling(spark):
    rows = [("1", ts(D, "10:00"), "900", "C1", "REJECT", "T1"), ("2", ts(D, "10:05"), "900", "C1", "REJECT", "T1"),
            ("3", ts(D, "10:10"), "700", "C1", "SUCCESS", "T1")]
    assert probe(spark, rows, (), 3) == []


def test_comma_amounts_compare_as_numbers(spark):
    rows = [("1", ts(D, "10:00"), "1000,00", "C1", "REJECT", "T1"), ("2", ts(D, "10:05"), " 900,00", "C1", "REJECT", "T1"),
            ("3", ts(D, "10:10"), "80,00 ", "C1", "SUCCESS", "T1")]
    assert probe(spark, rows, (), 3) == [("10:10:00", "PC1")]
