"""Follow-ups on made-up operations: series of repeated charges over borders of hours and days."""

import datetime as dt

from builders import D, fact, ts

from cardwatch.plans import reviews


def test_repeated_charges_form_series(spark):
    start = ts(D, "23:58:50")
    # Every 40 seconds over midnight; then a pause, a rejected try, another amount and missing values.
    rows = [(f"{n}", start + dt.timedelta(seconds=40 * n), "5.00", "C1", "SUCCESS", "T1") for n in range(5)]
    rows += [("6", start + dt.timedelta(seconds=221), "5,0", "C1", "SUCCESS", "T1"), ("7", start + dt.timedelta(seconds=221), "5", "C1", "SUCCESS", "T1"),
             ("8", start, "5", "C1", "REJECT", "T1"), ("9", start, "6", "C1", "SUCCESS", "T1"), ("a", start, "5", None, "SUCCESS", "T1"),
             ("b", start, "5", None, "SUCCESS", "T1"), ("c", None, "5", "C1", "SUCCESS", "T1")]
    for seconds in (10, 60, 3600):
        got = reviews.double_charges(fact(spark, rows), bucket_seconds=seconds).collect()
        assert sorted((r.transaction_id, r.original_id, r.seconds_after) for r in got) == [("1", "0", 40), ("2", "0", 80), ("3", "0", 120), ("4", "0", 160), ("7", "6", 0)]


def test_only_charges_with_an_equal_one_are_sorted(spark):
    rows = [(f"{n}", ts(D, "10:00"), f"{n}", "C1", "SUCCESS", "T1") for n in range(4)]
    text = reviews.double_charges(fact(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    windows = [n for n, line in enumerate(text.splitlines()) if "Window [" in line]
    picks = [n for n, line in enumerate(text.splitlines()) if "Join LeftSemi, (_equal" in line]
    # Below a plan's windows stand the steps that come before them.
    assert windows and picks and max(picks) > max(windows)
