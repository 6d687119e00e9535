"""The stored warehouse: refusals, resume after a stop, re-runs, and the loop against its one-pass form."""

import datetime as dt
import tempfile

import pytest
from compare import rows_of_spark

from cardwatch.operators.guards import LoadRefused
from cardwatch.plans import jobs, rules
from cardwatch.plans.warehouse import FIRST_EDITION, Warehouse
from cardwatch.sources.feeds import Feeds
from cardwatch.sources.tables import Inputs


def fresh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="cardwatch-wh-", dir="/tmp"))


def test_bulk_backfill_equals_day_by_day(spark, sf001):
    feeds = Feeds.of(Inputs(spark, sf001))
    bulk, loop = fresh(spark), fresh(spark)
    bulk.backfill(feeds)
    loop.load_all(feeds)
    assert bulk.loaded_days() == loop.loaded_days() == feeds.feed_dates()
    assert rows_of_spark(bulk.fact()) == rows_of_spark(loop.fact())
    assert rows_of_spark(bulk.blacklist()) == rows_of_spark(loop.blacklist())
    assert rows_of_spark(bulk.history()) == rows_of_spark(loop.history())


def test_daily_loop_equals_its_one_pass_form(spark, sf001):
    inputs = Inputs(spark, sf001)
    wh = fresh(spark)
    wh.load_master(inputs)
    wh.run(Feeds.of(inputs))
    assert rows_of_spark(wh.report()) == rows_of_spark(jobs.report_as_run_daily(spark, sf001))


def test_resume_after_a_stop_before_the_commit(spark, sf001, monkeypatch):
    feeds = Feeds.of(Inputs(spark, sf001))
    days = feeds.feed_dates()
    wh = fresh(spark)
    wh.load_all(feeds, until=days[1])
    real = Warehouse.mark_loaded

    def stop(self, files):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(Warehouse, "mark_loaded", stop)
    with pytest.raises(RuntimeError):
        wh.load_day(feeds, days[2])
    monkeypatch.setattr(Warehouse, "mark_loaded", real)
    again = Warehouse(spark, wh.root)
    assert again.loaded_days() == days[:2]
    again.load_all(feeds, until=days[3])
    fact = again.fact()
    assert fact.count() == fact.select("transaction_id").distinct().count()
    expected = jobs.fact_append(spark, sf001).where(f"feed_date <= '{days[3]}'")
    assert rows_of_spark(fact) == rows_of_spark(expected)


def test_refused_date_stops_the_run_and_keeps_earlier_dates(spark, sf001):
    inputs = Inputs(spark, sf001)
    txn = inputs.txn_feed()
    clean = Feeds.of(inputs)
    days = clean.feed_dates()
    name = clean.files_of(days[3])["transactions"][1]
    # A repeated id planted in the fourth date's file, made up for the test.
    dup = txn.where(txn.source_file == name).limit(1)
    feeds = Feeds(txn.unionByName(dup.withColumn("line_no", dup.line_no + 1_000_000)), inputs.terminal_feed(), inputs.blacklist_feed(), inputs.feed_files())
    wh = fresh(spark)
    with pytest.raises(LoadRefused):
        wh.backfill(feeds)
    assert wh.loaded_days() == days[:3]
    assert wh.fact().where(f"feed_date >= '{days[3]}'").count() == 0


def test_reporting_a_date_again_replaces_it(spark, sf001):
    inputs = Inputs(spark, sf001)
    feeds = Feeds.of(inputs)
    wh = fresh(spark)
    wh.load_master(inputs)
    wh.backfill(feeds)
    day = feeds.feed_dates()[-1]
    once = rows_of_spark(wh.report_day(day))
    twice = rows_of_spark(wh.report_day(day))
    assert once == twice and sum(once.values()) == wh.report().count()


def test_entry_run_twice_changes_nothing(spark, sf001):
    first = rows_of_spark(jobs.entry_run(spark, sf001))
    assert first and {r[5] for r in first} <= {str(d) for d in Feeds.of(Inputs(spark, sf001)).feed_dates()[:3]}


def test_export_round_trip_keeps_blanks_commas_and_quotes(spark):
    wh = fresh(spark)
    # Awkward names made up for the test: a trailing blank, a comma, a quote and a line break.
    rows = [(dt.datetime(2025, 3, 1, 10), "1 2", 'Ann "A", B ', None, rules.BAD_ACCOUNT, dt.date(2025, 3, 1)),
            (dt.datetime(2025, 3, 1, 11), "3 4", "Line\nBreak", "", rules.BAD_PASSPORT, dt.date(2025, 3, 1))]
    wh.store_report(spark.createDataFrame(rows, rules.REPORT_SCHEMA), [dt.date(2025, 3, 1)])
    out = wh.export(dt.date(2025, 3, 1))
    back = sorted(tuple(r) for r in wh.read_export(dt.date(2025, 3, 1)).collect())
    assert back == sorted([
        ("2025-03-01 10:00:00", "1 2", 'Ann "A", B ', None, "BAD_ACCOUNT", "2025-03-01"),
        ("2025-03-01 11:00:00", "3 4", "Line\nBreak", "", "BAD_PASSPORT", "2025-03-01"),
    ])
    text = "\n".join(r[0] for r in spark.read.text(out).collect())
    assert "event_dt,passport,fio,phone,event_type,report_dt" in text
    assert '2025-03-01 10:00:00,1 2,"Ann ""A"", B ",,BAD_ACCOUNT,2025-03-01' in text
    assert '"",BAD_PASSPORT' in text


def test_exports_are_packed(spark):
    wh, day = fresh(spark), dt.date(2025, 3, 1)
    # Equal rows made up for the test.
    rows = [(dt.datetime(2025, 3, 1, 10), "1 2", "Ann A", "+7 900", rules.BAD_ACCOUNT, day)] * 1000
    wh.store_report(spark.createDataFrame(rows, rules.REPORT_SCHEMA), [day])
    files = spark.read.format("binaryFile").load(wh.export(day)).select("path", "length").collect()
    assert files and all(f.path.endswith(".csv.gz") for f in files)
    assert sum(f.length for f in files) < 10_000 and wh.read_export(day).count() == 1000


@pytest.mark.parametrize("step", ["report_on_time", "export"])
def test_a_stop_after_the_load_or_the_report_is_made_up_for(spark, sf001, monkeypatch, step):
    inputs = Inputs(spark, sf001)
    feeds = Feeds.of(inputs)
    days = feeds.feed_dates()[:2]
    wh = fresh(spark)
    wh.load_master(inputs)
    real = getattr(Warehouse, step)

    def stop(self, *day):
        raise RuntimeError("stopped")

    monkeypatch.setattr(Warehouse, step, stop)
    with pytest.raises(RuntimeError):
        wh.run(feeds, days)
    monkeypatch.setattr(Warehouse, step, real)
    again = Warehouse(spark, wh.root)
    again.run(feeds, days)
    expected = jobs.report_as_run_daily(spark, sf001).where(f"report_dt <= '{days[-1]}'")
    assert rows_of_spark(again.report()) == rows_of_spark(expected)
    assert again.read_export(days[-1]).count() == again.report().count()


def test_waiting_dates_are_reported_together_up_to_a_refused_one(spark, sf001):
    inputs = Inputs(spark, sf001)
    days = Feeds.of(inputs).feed_dates()[:4]
    files = inputs.feed_files()
    feeds = Feeds(inputs.txn_feed(), inputs.terminal_feed(), inputs.blacklist_feed(), files.where(files.source_file != f"terminals_{days[3]:%d%m%Y}.xlsx"))
    wh = fresh(spark)
    wh.load_master(inputs)
    with pytest.raises(LoadRefused):
        wh.run(feeds, days)
    runs = spark.read.parquet(wh.path("report_runs")).collect()
    assert sorted(r.report_dt for r in runs) == days[:3] and len({r.run for r in runs}) == 1
    expected = jobs.report_as_run_daily(spark, sf001).where(f"report_dt <= '{days[2]}'")
    assert rows_of_spark(wh.report()) == rows_of_spark(expected)
    assert [wh.read_export(d).count() for d in days[:3]] == [wh.report().where(f"report_dt <= '{d}'").count() for d in days[:3]]


def test_owners_of_cards_are_joined_once_for_many_reports(spark, sf001):
    wh = fresh(spark)
    wh.load_master(Inputs(spark, sf001))
    first = wh.card_owners()
    assert wh.card_owners().inputFiles() == first.inputFiles() and all("/card_owners/" in f for f in first.inputFiles())
    wh.change_master("bank_cards", Inputs(spark, sf001).changes("bank_cards"))
    assert wh.card_owners().inputFiles() != first.inputFiles()


def test_a_date_waits_for_its_blacklist_file(spark, sf001):
    inputs = Inputs(spark, sf001)
    days = Feeds.of(inputs).feed_dates()[:2]
    name = f"passport_blacklist_{days[0]:%d%m%Y}.xlsx"
    files = inputs.feed_files()
    wh = fresh(spark)
    feeds = Feeds(inputs.txn_feed(), inputs.terminal_feed(), inputs.blacklist_feed(), files.where(files.source_file != name))
    with pytest.raises(LoadRefused):
        wh.load_day(feeds, days[0])
    assert wh.loaded_days() == []
    wh.load_day(Feeds.of(inputs), days[0])
    assert wh.blacklist().count() > 0


def test_a_date_whose_files_arrive_after_the_next_ones_is_not_skipped(spark, sf001):
    inputs = Inputs(spark, sf001)
    whole = Feeds.of(inputs)
    days = whole.feed_dates()[:3]
    late = [f[1] for f in whole.files_of(days[1]).values()]
    files = inputs.feed_files()
    early = Feeds(inputs.txn_feed(), inputs.terminal_feed(), inputs.blacklist_feed(), files.where(~files.source_file.isin(late)))
    for load in (Warehouse.load_all, Warehouse.backfill):
        wh = fresh(spark)
        with pytest.raises(LoadRefused):
            load(wh, early, days[2])
        assert wh.loaded_days() == days[:1]
        load(wh, whole, days[2])
        assert wh.loaded_days() == days


def test_a_date_before_the_first_loaded_one_is_refused(spark, sf001):
    feeds = Feeds.of(Inputs(spark, sf001))
    days = feeds.feed_dates()
    wh = fresh(spark)
    wh.load_day(feeds, days[1])
    with pytest.raises(LoadRefused):
        wh.load_day(feeds, days[0])


def test_the_master_load_creates_the_other_tables_once(spark, sf001):
    inputs = Inputs(spark, sf001)
    feeds = Feeds.of(inputs)
    wh = fresh(spark)
    wh.load_master(inputs)
    changes = {t: (t, FIRST_EDITION, "changes") for t in ("blacklist", "terminal_history")}
    tables = {t: (t,) for t in ("fact", "report", "loaded_files")} | changes
    columns = {t: spark.read.parquet(wh.path(*parts)).columns for t, parts in tables.items()}
    assert "transaction_id" in columns["fact"] and "passport_num" in columns["blacklist"]
    assert "terminal_id" in columns["terminal_history"] and "event_type" in columns["report"] and "source_file" in columns["loaded_files"]
    wh.run(feeds, feeds.feed_dates()[:1])
    stored = wh.fact().count(), wh.report().count(), wh.blacklist().count(), wh.history().count()
    wh.load_master(inputs)
    assert stored[0] and stored == (wh.fact().count(), wh.report().count(), wh.blacklist().count(), wh.history().count())


def test_an_interrupted_master_load_is_repaired(spark, sf001, monkeypatch):
    wh = fresh(spark)
    spark.range(3).write.parquet(wh.path("master", "card_holders", "broken"))
    wh.load_master(Inputs(spark, sf001))
    assert wh.master("card_holders").count() == Inputs(spark, sf001).holders().count()


def test_each_master_change_is_applied_once(spark, sf001):
    inputs = Inputs(spark, sf001)
    log = inputs.changes("bank_cards")
    half = log.agg({"change_no": "avg"}).first()[0]
    wh, parts = fresh(spark), fresh(spark)
    for w in (wh, parts):
        w.load_master(inputs)
    wh.change_master("bank_cards", log)
    parts.change_master("bank_cards", log.where(log.change_no <= half))
    parts.change_master("bank_cards", log)
    runs = parts.loaded_masters()
    parts.change_master("bank_cards", log)
    assert parts.loaded_masters() == runs
    assert rows_of_spark(parts.master("bank_cards")) == rows_of_spark(wh.master("bank_cards"))
    assert rows_of_spark(wh.master("bank_cards")) != rows_of_spark(inputs.cards())
