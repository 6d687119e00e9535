"""Jobs over a folder of raw tables: each takes ``(spark, folder)`` and returns a DataFrame.

These compute straight from the delivered feeds, as if every feed date had been
loaded; the stored warehouse (:mod:`cardwatch.plans.warehouse`) produces the same
tables day by day.  Defaults that depend on dates (report date, merge date,
as-of instant) are taken from the data: the last feed date.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import feed_date_of, feed_entity_of
from cardwatch.operators.scd2 import history_problems
from cardwatch.plans import blacklist as bl
from cardwatch.plans import facts, owners, reviews, rules, summaries, terminals
from cardwatch.plans.warehouse import Warehouse, delta_of_both, report_delta
from cardwatch.session import scratch_path
from cardwatch.sources.deliveries import deliveries
from cardwatch.sources.feeds import Feeds
from cardwatch.sources.ingest import StagingArea
from cardwatch.sources.tables import MASTERS, Inputs


class Context:
    """Derived tables of one folder of raw inputs, built lazily and shared by the jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.inputs = Inputs(spark, folder)

    @cached_property
    def feed_days(self) -> tuple[dt.date, dt.date]:
        """First and last feed date of the delivered transaction files: the report days."""
        files = self.inputs.feed_files().where(feed_entity_of("source_file") == "transactions")
        row = files.select(feed_date_of("source_file").alias("d")).agg(F.min("d"), F.max("d")).first()
        return row[0], row[1]

    @cached_property
    def fact(self) -> DataFrame:
        """The fact as a load stores it; the load itself refuses repeated ids, so they are not looked for again."""
        return facts.typed_fact(facts.staged_lines(self.inputs.txn_feed()))

    @cached_property
    def owners(self) -> DataFrame:
        return owners.card_owners(self.inputs.cards(), self.inputs.accounts(), self.inputs.holders())

    @cached_property
    def blacklist(self) -> DataFrame:
        return bl.blacklist_upsert(self.inputs.blacklist_feed())

    @cached_property
    def snapshots(self) -> terminals.TerminalSnapshots:
        return terminals.TerminalSnapshots(self.spark, self.inputs.terminal_feed())

    @cached_property
    def history(self) -> DataFrame:
        return self.snapshots.history(null_safe=False)

    def rule_inputs(self, first_day: dt.date | None = None, last_day: dt.date | None = None, cities: bool = True) -> rules.RuleInputs:
        """What the rules read; without ``cities`` the terminal history is left out."""
        lo, hi = self.feed_days
        listed = owners.owners_with_listing(self.owners, self.blacklist)
        return rules.RuleInputs(self.fact, listed, self.history if cities else None, first_day or lo, last_day or hi)


# Feeds and checks ---------------------------------------------------------------------------


def feed_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered feed file with entity, feed date, extension, line count and first-delivery mark."""
    i = Inputs(spark, folder)
    return deliveries(i.txn_feed(), i.terminal_feed(), i.blacklist_feed())


def txn_feed_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction lines that would break the fact load, one row per line and failed check."""
    lines = facts.staged_lines(Inputs(spark, folder).txn_feed())
    return facts.line_problems(lines).select("source_file", "line_no", "transaction_id", "reason")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered in a file dated after their own day."""
    return facts.late_arrivals(Inputs(spark, folder).txn_feed())


def fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction fact of every first-delivered line with an id; refused on repeated ids or bad amounts."""
    ctx = Context(spark, folder)
    lines = facts.checked_lines(ctx.inputs.txn_feed())
    wh = _fresh_warehouse(spark, "fact-append")
    wh.store_fact(lines)
    return wh.fact(ctx.feed_days[1])


def fact_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """First-delivered transaction lines without an id, kept aside instead of loaded."""
    return facts.quarantine(facts.staged_lines(Inputs(spark, folder).txn_feed()))


def terminal_snapshot_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated terminal ids per first-delivered snapshot."""
    return terminals.snapshot_check(Inputs(spark, folder).terminal_feed())


# Blacklist ----------------------------------------------------------------------------------


def blacklist_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The passport blacklist after every file: last listing wins, nothing is removed."""
    ctx = Context(spark, folder)
    wh, last = _fresh_warehouse(spark, "blacklist"), ctx.feed_days[1]
    wh.store_blacklist(bl.blacklist_lines(ctx.inputs.blacklist_feed()))
    return wh.blacklist(last)


def blacklist_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The blacklist as it stood after each feed date's load."""
    ctx = Context(spark, folder)
    lo, hi = ctx.feed_days
    return bl.blacklist_by_day(ctx.inputs.blacklist_feed(), lo, hi)


# Terminal history ---------------------------------------------------------------------------


def terminal_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 terminal history after every snapshot, plain inequality as change test."""
    ctx = Context(spark, folder)
    wh, last = _fresh_warehouse(spark, "terminal-history"), max(ctx.snapshots.dates)
    wh.store_history(ctx.history)
    return wh.history(last)


def terminal_scd2_history_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 terminal history where a change to or from NULL also opens a version."""
    return Context(spark, folder).snapshots.history(null_safe=True)


def terminal_scd2_merge(spark: SparkSession, folder: str, feed_date: dt.date | None = None) -> DataFrame:
    """The history of all earlier snapshots with the snapshot of ``feed_date`` (default: the last) merged in."""
    ctx = Context(spark, folder)
    day = feed_date or max(ctx.snapshots.dates)
    wh = _fresh_warehouse(spark, "terminal-merge")
    wh.store_history(terminals.merge_day(spark, ctx.inputs.terminal_feed(), day))
    return wh.history(day)


def terminal_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's new, deleted and changed terminals against the versions open before it."""
    return terminals.snapshot_diff(spark, Inputs(spark, folder).terminal_feed())


def terminal_as_of(spark: SparkSession, folder: str, instant: dt.datetime | None = None) -> DataFrame:
    """The terminal dimension valid at ``instant`` (default: noon of the last snapshot date)."""
    ctx = Context(spark, folder)
    t = instant or dt.datetime.combine(max(ctx.snapshots.dates), dt.time(12))
    return terminals.terminals_as_of(ctx.history, t)


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Broken versions in the terminal history: several open, overlapping, inverted or wrongly flagged."""
    return history_problems(Context(spark, folder).history, "terminal_id")


def terminal_snapshot_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Where the null-safe history valid at each load differs from that day's snapshot."""
    return terminals.snapshot_reconcile(spark, Inputs(spark, folder).terminal_feed())


# Owners and enrichment ----------------------------------------------------------------------


def card_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Every card resolved to account and client, with passport, full name and phone."""
    return Context(spark, folder).owners


def master_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts without a client and cards without an account."""
    i = Inputs(spark, folder)
    return owners.master_orphans(i.cards(), i.accounts(), i.holders())


def enriched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with its owner and the city of its terminal at the transaction's time."""
    ctx = Context(spark, folder)
    return owners.enriched_transactions(ctx.fact, ctx.owners, ctx.history)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions without an owner or without a terminal version at their time."""
    ctx = Context(spark, folder)
    return owners.orphan_transactions(ctx.fact, ctx.owners, ctx.history)


def client_next_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each client operation with the time and city of the client's next operation that day."""
    ctx = Context(spark, folder)
    return owners.client_next_city(owners.enriched_transactions(ctx.fact, ctx.owners, ctx.history))


# Rules and reports --------------------------------------------------------------------------


def rule_bad_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Operations with an expired or blacklisted passport, every report day."""
    return rules.bad_passport(Context(spark, folder).rule_inputs(cities=False))


def rule_bad_account(spark: SparkSession, folder: str) -> DataFrame:
    """Operations on an expired account contract, every report day."""
    return rules.bad_account(Context(spark, folder).rule_inputs(cities=False))


def rule_cities_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Different cities within an hour, one row per anchor operation."""
    inputs = Context(spark, folder).rule_inputs()
    return rules.cities_anchor(inputs.enriched(), inputs.owners)


def rule_cities_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Different cities within an hour, one row per pair of operations."""
    inputs = Context(spark, folder).rule_inputs()
    return rules.cities_pair(inputs.enriched(), inputs.owners)


def rule_cities_consecutive(spark: SparkSession, folder: str) -> DataFrame:
    """A city change between a client's consecutive operations within an hour."""
    inputs = Context(spark, folder).rule_inputs()
    return rules.cities_consecutive(inputs.enriched(), inputs.owners)


def rule_cities_current_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """The city rule with terminal cities from the versions open after the last load."""
    inputs = Context(spark, folder).rule_inputs()
    return rules.cities_anchor(inputs.enriched_current(), inputs.owners)


def rule_probing_global(spark: SparkSession, folder: str) -> DataFrame:
    """Amount probing over the whole day's operations across cards, chains of three."""
    return rules.probing(Context(spark, folder).rule_inputs(cities=False), (), 3)


def rule_probing_per_card(spark: SparkSession, folder: str) -> DataFrame:
    """Amount probing on one card, chains of four."""
    return rules.probing(Context(spark, folder).rule_inputs(cities=False), ("card_num",), 4)


def rule_probing_per_card_min3(spark: SparkSession, folder: str) -> DataFrame:
    """Amount probing on one card, chains of three."""
    return rules.probing(Context(spark, folder).rule_inputs(cities=False), ("card_num",), 3)


def report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The four reported rules for every report day at once, stored by report date."""
    ctx = Context(spark, folder)
    lo, hi = ctx.feed_days
    wh = _fresh_warehouse(spark, "report-backfill")
    wh.store_report(rules.fraud_report(ctx.rule_inputs()), days_between(lo, hi))
    return wh.report()


def report_daily(spark: SparkSession, folder: str, report_date: dt.date | None = None) -> DataFrame:
    """The four reported rules for one date (default: the last feed date), stored and exported."""
    ctx = Context(spark, folder)
    day = report_date or ctx.feed_days[1]
    wh = _fresh_warehouse(spark, "report-daily")
    wh.store_report(rules.fraud_report(ctx.rule_inputs(day, day)), [day])
    wh.export(day)
    return wh.report()


def report_summary_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The report's hits per date and rule."""
    ctx = Context(spark, folder)
    return summaries.report_summary(rules.fraud_report(ctx.rule_inputs()), *ctx.feed_days)


def flagged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions behind the report, with what is needed to check or reverse them."""
    return rules.flagged_transactions(Context(spark, folder).rule_inputs())


def suspect_list(spark: SparkSession, folder: str) -> DataFrame:
    """The clients behind the report, as a worklist for investigators."""
    return summaries.suspects(flagged_transactions(spark, folder))


def double_charges(spark: SparkSession, folder: str, gap: int = 60) -> DataFrame:
    """Operations that went through twice within seconds, so that the repeated charge can be refunded."""
    return reviews.double_charges(Context(spark, folder).fact, gap)


def compromised_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """For each terminal, how many of its cards were misused later: where card data is being stolen."""
    ctx = Context(spark, folder)
    return reviews.compromised_terminals(ctx.fact, rules.misuse_hits(ctx.rule_inputs()))


def redelivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries compared with the loaded one, so that a corrected file is not silently ignored."""
    return reviews.redelivery_check(Inputs(spark, folder))


def terminal_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a terminal with its old and new values."""
    return summaries.terminal_changes(Context(spark, folder).history)


def load_summary_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """What each feed date's load received, stored and set aside."""
    return summaries.load_summary(spark, Inputs(spark, folder))


# Stored warehouse ---------------------------------------------------------------------------


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every day from the first to the last."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a new folder below the cluster's shared checkpoint folder."""
    return Warehouse(spark, scratch_path(spark, purpose))


def master_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the master tables once; a second load finds them present and writes nothing."""
    inputs = Inputs(spark, folder)
    wh = _fresh_warehouse(spark, "master-load")
    wh.load_master(inputs)
    wh.load_master(inputs)
    return wh.master("card_holders")


def master_changes_load(spark: SparkSession, folder: str) -> DataFrame:
    """The three master tables after the bank's change logs, as one list; a second run finds nothing left to apply."""
    inputs = Inputs(spark, folder)
    wh = _fresh_warehouse(spark, "master-changes")
    wh.load_master(inputs)
    for _ in range(2):
        for name in MASTERS:
            wh.change_master(name, inputs.changes(name))
    return owners.master_rows(wh.master("card_holders"), wh.master("bank_accounts"), wh.master("bank_cards"))


def load_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load every feed date in order into a new warehouse; returns the stored fact."""
    wh = _fresh_warehouse(spark, "load-backfill")
    wh.backfill(Feeds.of(Inputs(spark, folder)))
    return wh.fact()


def daily_load(spark: SparkSession, folder: str, feed_date: dt.date | None = None) -> DataFrame:
    """Load all dates before ``feed_date`` (default: the last), then that date; returns the rows it appended."""
    feeds = Feeds.of(Inputs(spark, folder))
    day = feed_date or feeds.feed_dates()[-1]
    wh = _fresh_warehouse(spark, "daily-load")
    wh.backfill(feeds, until=day - dt.timedelta(days=1))
    wh.load_day(feeds, day)
    return wh.fact().where(F.col("feed_date") == F.lit(day))


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The production loop over every feed date: load, report, export; returns the stored report."""
    inputs = Inputs(spark, folder)
    wh = _fresh_warehouse(spark, "daily-run")
    wh.load_master(inputs)
    wh.run(Feeds.of(inputs))
    return wh.report()


def entry_run(spark: SparkSession, folder: str, start: dt.date | None = None, n_days: int = 3) -> DataFrame:
    """Initialise the warehouse, then load and report ``n_days`` dates from ``start`` (default: the first).

    Running the same dates again finds them loaded and changes nothing.
    """
    inputs = Inputs(spark, folder)
    feeds = Feeds.of(inputs)
    first = start or feeds.feed_dates()[0]
    days = [first + dt.timedelta(days=i) for i in range(n_days)]
    wh = _fresh_warehouse(spark, "entry-run")
    for _ in range(2):
        wh.load_master(inputs)
        wh.run(feeds, days)
    return wh.report()


def missed_day_load(spark: SparkSession, folder: str, feed_date: dt.date = dt.date(2025, 3, 27)) -> DataFrame:
    """Load every date but one, report all dates, then load the missed one; returns what that changed in the report."""
    inputs = Inputs(spark, folder)
    feeds = Feeds.of(inputs)
    days = days_between(feeds.feed_dates()[0], feeds.feed_dates()[-1])
    missing = F.coalesce(feed_date_of("source_file") == F.lit(feed_date), F.lit(False))
    wh = _fresh_warehouse(spark, "missed-day")
    wh.load_master(inputs)
    wh.skip(feed_date)
    wh.backfill(Feeds(feeds.txn_feed, feeds.terminal_feed, feeds.blacklist_feed, feeds.files.where(~missing)))
    wh.report_again(days)
    before = wh.report().checkpoint()
    wh.load_missed(feeds, feed_date)
    changed = report_delta(before, wh.report())
    return changed.withColumnsRenamed({"n_daily": "n_before", "n_backfill": "n_after"})


def report_accumulate(spark: SparkSession, folder: str) -> DataFrame:
    """The production loop, then every date reported again after all loads: late lines now count."""
    inputs = Inputs(spark, folder)
    feeds = Feeds.of(inputs)
    wh = _fresh_warehouse(spark, "report-accumulate")
    wh.load_master(inputs)
    wh.run(feeds)
    wh.report_again(feeds.feed_dates())
    return wh.report()


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Store the all-days report, export it once per report date, and read back the last export as text."""
    ctx = Context(spark, folder)
    wh = _fresh_warehouse(spark, "report-export")
    lo, hi = ctx.feed_days
    wh.store_report(rules.fraud_report(ctx.rule_inputs()), days_between(lo, hi))
    for day in days_between(lo, hi):
        wh.export(day)
    return wh.read_export(hi)


def report_as_run_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the production loop stores, computed in one pass: each date sees only its on-time lines."""
    return rules.fraud_report(Context(spark, folder).rule_inputs().on_time())


def report_rerun_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows whose count differs between the production loop and a report run after all loads.

    The production loop's rows are taken in their one-pass form
    (:func:`report_as_run_daily`), which the tests check against the loop itself, and both
    reports come from one pass over the transactions.
    """
    return delta_of_both(rules.both_reports(Context(spark, folder).rule_inputs()))


def consume_once_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every transaction file once from its first delivery; a second run stages nothing."""
    area = StagingArea(spark, scratch_path(spark, "staging"))
    feed = Inputs(spark, folder).txn_feed()
    area.ingest(feed)
    area.ingest(feed)
    return area.staged().select(
        "source_file", "line_no", "transaction_id", "transaction_date", "amount",
        "card_num", "oper_type", "oper_result", "terminal", "feed_date",
    )
