"""What a daily load reads and writes, dates that come too late, and loads of many dates that are stopped."""

import datetime as dt
import tempfile

import pytest
from compare import rows_of_spark
from pyspark.sql import functions as F

from cardwatch.operators.key_index import KeyIndex
from cardwatch.plans import warehouse
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources.change_table import ChangeTable
from cardwatch.sources.feeds import Feeds
from cardwatch.sources.tables import Inputs

DAY = dt.date(2025, 3, 1)


def folder(name):
    return tempfile.mkdtemp(prefix=f"cardwatch-{name}-", dir="/tmp")


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


def without(inputs, *days):
    """The feeds as if no file of these dates had arrived."""
    files = inputs.feed_files()
    for day in days:
        files = files.where(~files.source_file.contains(f"{day:%d%m%Y}"))
    return Feeds(inputs.txn_feed(), inputs.terminal_feed(), inputs.blacklist_feed(), files)


def first_days(inputs, n):
    return without(inputs, *Feeds.of(inputs).feed_dates()[n:])


def test_stored_keys_are_looked_up_where_they_lie(spark):
    index = KeyIndex(spark, folder("keys"), "id", buckets=4)
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    keys = spark.createDataFrame([(f"{100 * i + j:05}", day) for i, day in enumerate(days) for j in range(100)], "id string, feed_date date")
    index.add(keys.where(keys.feed_date < days[2]))
    index.add(keys.where(keys.feed_date == days[2]))
    index.add(keys.where(keys.feed_date == days[2]))
    new = spark.createDataFrame([("00199", 1), ("00200", 2), ("00999", 3), (None, 4)], "id string, line int")
    again = KeyIndex(spark, index.path, "id", buckets=4)
    held = again.held(new, days)
    assert {r.line for r in held.collect()} == {1, 2}
    assert {r.line for r in again.held(new, days[:2]).collect()} == {1}
    assert again.dates_between("00150", "00160") == {days[1]}
    assert again.held(new.where("line > 2"), days).count() == 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = again.held(new, days)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The new keys are dealt to the buckets; that is the only exchange.
    assert "Join" in plan and "Bucketed: true" in plan and plan.count("Exchange ") == 1


def test_a_change_table_reads_as_of_every_date(spark):
    table = ChangeTable(spark, folder("changes"), "k", "k string, v int, live boolean", stays=F.col("live"))
    loads = [[("a", 1, True), ("b", 1, True)], [], [("a", 2, True), ("b", 1, False)], [("b", 3, False), ("b", 4, True)], [("a", 2, False)]]
    states = [{"a": 1, "b": 1}, {"a": 1, "b": 1}, {"a": 2}, {"a": 2, "b": 4}, {"b": 4}]
    days = [DAY + dt.timedelta(days=i) for i in range(len(loads))]
    for day, rows in zip(days, loads, strict=True):
        table.change(spark.createDataFrame(rows, table.schema), day)
    for fold in (None, days[2], days[3]):
        if fold:
            table.fold(fold)
        assert [{r.k: r.v for r in table.as_of(d).collect()} for d in days] == states
        assert table.folded(days[4]) == fold


def test_a_load_writes_only_what_its_date_changes(spark, inputs):
    wh, feeds = Warehouse(spark, folder("wh")), first_days(inputs, 3)
    days = feeds.feed_dates()
    seen = {}
    for day in days:
        wh.load_day(feeds, day)
        seen[day] = rows_of_spark(wh.blacklist()), rows_of_spark(wh.history())
    assert {d: (rows_of_spark(wh.blacklist(d)), rows_of_spark(wh.history(d))) for d in days} == seen
    written = wh._versions().changes(days[-1], days[-2])
    new = seen[days[2]][1] - seen[days[1]][1]
    assert written.count() == sum(new.values()) < feeds.lines("terminals", [days[2]]).count() / 2


def test_files_of_a_date_before_the_first_loaded_one_are_set_aside(spark, inputs):
    feeds = first_days(inputs, 3)
    days = feeds.feed_dates()
    wh = Warehouse(spark, folder("wh"))
    wh.load_master(inputs)
    wh.run(without(inputs, days[0], *Feeds.of(inputs).feed_dates()[2:]))
    for _ in range(2):
        wh.run(feeds)
        assert wh.loaded_days() == days[1:]
        assert {r.report_dt for r in wh.report().select("report_dt").collect()} <= set(days[1:])
        aside = wh.set_aside().collect()
        assert {r.source_file for r in aside} == {f[1] for f in feeds.files_of(days[0]).values()} and len(aside) == 3
        assert {r.reason for r in aside} == {"dated before the first loaded date"}


@pytest.mark.parametrize("missed", [0, 1])
def test_a_missed_date_is_made_up_for(spark, inputs, missed):
    feeds = first_days(inputs, 4)
    days = feeds.feed_dates()
    whole, late = Warehouse(spark, folder("wh")), Warehouse(spark, folder("wh"))
    late.skip(days[missed])
    late.load_master(inputs)
    late.backfill(without(inputs, days[missed], *Feeds.of(inputs).feed_dates()[4:]))
    assert late.loaded_days() == [d for d in days if d != days[missed]]
    late.report_again(days)
    late.load_missed(feeds, days[missed])
    late.load_missed(feeds, days[missed])
    whole.load_master(inputs)
    whole.backfill(feeds)
    whole.report_again(days)
    for name in ("fact", "blacklist", "history", "report"):
        assert rows_of_spark(getattr(late, name)()) == rows_of_spark(getattr(whole, name)()), name


def test_a_stopped_first_load_goes_on_at_the_first_date_not_loaded(spark, inputs, monkeypatch):
    monkeypatch.setattr(warehouse, "DATES_AT_ONCE", 2)
    feeds = first_days(inputs, 5)
    days = feeds.feed_dates()
    whole, wh = Warehouse(spark, folder("wh")), Warehouse(spark, folder("wh"))
    whole.backfill(feeds)
    real, marked = Warehouse.mark_loaded, []

    def stop(self, files, edition=None):
        if marked:
            raise RuntimeError("stopped before the second run of dates was committed")
        marked.append(real(self, files, edition))

    monkeypatch.setattr(Warehouse, "mark_loaded", stop)
    with pytest.raises(RuntimeError):
        wh.backfill(feeds)
    monkeypatch.setattr(Warehouse, "mark_loaded", real)
    again = Warehouse(spark, wh.root)
    assert again.loaded_days() == days[:2]
    assert again.backfill(feeds) == days[2:]
    for name in ("fact", "blacklist", "history"):
        assert rows_of_spark(getattr(again, name)()) == rows_of_spark(getattr(whole, name)()), name
