"""Type-2 history: hand cases, and the bulk fold against snapshot-by-snapshot merges."""

import datetime as dt

import pytest
from compare import rows_of_spark

from cardwatch.operators.guards import LoadRefused
from cardwatch.operators.scd2 import as_of, history_problems, scd2_history, scd2_merge, snapshot_calendar
from cardwatch.plans import terminals
from cardwatch.sources.tables import Inputs

KEY, TRACKED = terminals.KEY, terminals.TRACKED
D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)
OPEN = dt.datetime(2999, 12, 31, 23, 59, 59)


def snaps(spark, rows):
    """rows: (feed_date, terminal_id, type, city, address)."""
    return spark.createDataFrame(
        rows, "feed_date date, terminal_id string, terminal_type string, terminal_city string, terminal_address string"
    )


def bulk(spark, rows, dates, null_safe=False):
    return scd2_history(snaps(spark, rows), snapshot_calendar(spark, dates), KEY, TRACKED, null_safe)


def folded(spark, rows, dates, null_safe=False):
    history = spark.createDataFrame([], terminals.terminal_history_schema())
    s = snaps(spark, rows)
    for d in dates:
        day = s.where(s.feed_date == d).drop("feed_date")
        history = scd2_merge(history, day, KEY, TRACKED, dt.datetime.combine(d, dt.time()), null_safe)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def versions(df):
    return sorted(
        (
            (r[KEY], r["terminal_city"], r["terminal_address"], r["deleted_flg"], r["effective_from"], r["effective_to"])
            for r in df.collect()
        ),
        key=lambda v: tuple("" if x is None else x for x in v[:3]) + v[3:],
    )


def both(spark, rows, dates, null_safe=False):
    a, b = versions(bulk(spark, rows, dates, null_safe)), versions(folded(spark, rows, dates, null_safe))
    assert a == b
    return a


def test_same_snapshot_twice_changes_nothing(spark):
    rows = [(D1, "T1", "ATM", "A", "x"), (D2, "T1", "ATM", "A", "x")]
    assert both(spark, rows, [D1, D2]) == [("T1", "A", "x", 0, dt.datetime(2025, 3, 1), OPEN)]


def test_city_change_closes_at_previous_second(spark):
    rows = [(D1, "T1", "ATM", "A", "x"), (D2, "T1", "ATM", "B", "x")]
    assert both(spark, rows, [D1, D2]) == [
        ("T1", "A", "x", 0, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1, 23, 59, 59)),
        ("T1", "B", "x", 0, dt.datetime(2025, 3, 2), OPEN),
    ]


def test_leave_and_return_flags_the_first_version(spark):
    rows = [(D1, "T1", "ATM", "A", "x"), (D2, "T2", "ATM", "A", "x"), (D3, "T1", "ATM", "A", "x"), (D3, "T2", "ATM", "A", "x")]
    got = [v for v in both(spark, rows, [D1, D2, D3]) if v[0] == "T1"]
    assert got == sorted([
        ("T1", "A", "x", 1, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1, 23, 59, 59)),
        ("T1", "A", "x", 0, dt.datetime(2025, 3, 3), OPEN),
    ])
    h = bulk(spark, rows, [D1, D2, D3])
    assert as_of(h, dt.datetime(2025, 3, 1, 12)).where("terminal_id = 'T1'").count() == 1
    assert as_of(h, dt.datetime(2025, 3, 2, 12)).where("terminal_id = 'T1'").count() == 0


@pytest.mark.parametrize("null_safe,n", [(False, 2), (True, 3)])
def test_address_to_null_and_back(spark, null_safe, n):
    rows = [(D1, "T1", "ATM", "A", "x"), (D2, "T1", "ATM", "A", None), (D3, "T1", "ATM", "A", "y")]
    assert len(both(spark, rows, [D1, D2, D3], null_safe)) == n


def test_empty_snapshot_closes_every_version(spark):
    history = bulk(spark, [(D1, "T1", "ATM", "A", "x"), (D1, "T2", "POS", "B", None)], [D1])
    empty = spark.createDataFrame([], "terminal_id string, terminal_type string, terminal_city string, terminal_address string")
    out = versions(scd2_merge(history, empty, KEY, TRACKED, dt.datetime(2025, 3, 2)))
    assert [(v[0], v[3], v[5]) for v in out] == [("T1", 1, dt.datetime(2025, 3, 1, 23, 59, 59)), ("T2", 1, dt.datetime(2025, 3, 1, 23, 59, 59))]


def test_merging_the_same_snapshot_again_is_a_no_op(spark):
    rows = [(D1, "T1", "ATM", "A", "x"), (D2, "T1", "ATM", "B", None)]
    h = bulk(spark, rows, [D1, D2])
    again = scd2_merge(h, snaps(spark, rows).where("feed_date = '2025-03-02'").drop("feed_date"), KEY, TRACKED, dt.datetime(2025, 3, 2))
    assert versions(again) == versions(h)


def test_snapshot_with_repeated_or_null_id_is_refused(spark):
    for bad in ([("T1", "ATM", "A", "x"), ("T1", "ATM", "B", "x")], [(None, "ATM", "A", "x")]):
        snap = spark.createDataFrame(bad, "terminal_id string, terminal_type string, terminal_city string, terminal_address string")
        empty = spark.createDataFrame([], terminals.terminal_history_schema())
        with pytest.raises(LoadRefused):
            terminals.merge_snapshot(empty, snap, D1)


@pytest.mark.parametrize("null_safe", [False, True])
def test_bulk_equals_folded_merges_on_the_feed(spark, sf001, null_safe):
    s = terminals.TerminalSnapshots(spark, Inputs(spark, sf001).terminal_feed())
    rows = [tuple(r) for r in s.rows().collect()]
    assert both(spark, rows, sorted(s.dates), null_safe)


def test_bulk_history_has_no_broken_versions(spark, sf001):
    h = terminals.terminal_history(spark, Inputs(spark, sf001).terminal_feed())
    assert history_problems(h, KEY).count() == 0


def test_integrity_check_finds_planted_defects(spark):
    h = spark.createDataFrame(
        [("T1", "ATM", "A", "x", 0, dt.datetime(2025, 3, 1), OPEN), ("T1", "ATM", "B", "x", 0, dt.datetime(2025, 3, 2), OPEN),
         ("T2", "ATM", "A", "x", 1, dt.datetime(2025, 3, 1), OPEN),
         ("T3", "ATM", "A", "x", 0, dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 1))],
        terminals.terminal_history_schema(),
    )
    got = rows_of_spark(history_problems(h, KEY))
    assert got == {("T1", "many_open", 2): 1, ("T1", "overlap", 2): 1, ("T2", "bad_flag", 1): 1, ("T3", "inverted", 1): 1}
