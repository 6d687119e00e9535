"""The stored warehouse: master tables, fact, blacklist, terminal history, report and exports.

Layout below one shared root folder:

    master/<table>/R/                     bank master tables as of run R
    master_runs/                          (name, run, last_change) recorded after each master table
    card_owners/R/                        the cards with their accounts and clients, joined once for many reports
    fact/txn_day=D/feed_date=F/           transaction fact; a feed date's lines may span days
    quarantine/feed_date=F/               lines without a transaction id
    transaction_ids/                      index of the stored transaction ids
    blacklist/E/                          what each feed date changed in the blacklist, edition E
    terminal_history/E/                   the terminal versions that each feed date closed or opened, edition E
    staged/R/                             lines of the feeds by feed date, when run R loads several dates
    loaded_files/                         one row per consumed feed file, written last
    set_aside/                            feed dates that were passed over, and their files
    report/run=R/report_dt=D/             report rows of report date D written by run R
    report_runs/                          (report_dt, run) recorded after each report run
    exports/report_YYYY-MM-DD.csv/R/      CSV export of the whole report up to that date, packed with gzip, run R
    export_runs/                          (report_dt, run) recorded after each export

Plain Parquet has no multi-table commit, so a feed date counts as loaded only
once its files appear in ``loaded_files``; that record is written after the
other tables.  Readers see only committed feed dates.  A retry of a date rewrites
exactly that date's folders, so a stop at any point resumes without loss or repeats.

A load writes only what its date changes, and looks up its transaction ids in an index
that is read where it lies, so the thousandth date costs about as much as the first.
Reports and exports are never rewritten: each run writes a new folder and records itself
afterwards, and readers take the latest recorded run of each date, so re-reporting a date
supersedes its rows without deleting any.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import amount_is_valid
from cardwatch.operators.guards import LoadRefused, refuse_if_any
from cardwatch.operators.key_index import KeyIndex
from cardwatch.operators.scd1 import apply_changes
from cardwatch.operators.scd2 import changes_of_history, is_open, scd2_changes, scd2_history, snapshot_calendar, snapshot_problems
from cardwatch.plans import blacklist as bl
from cardwatch.plans import facts, owners, rules, terminals
from cardwatch.sources.change_table import ChangeTable
from cardwatch.sources.feeds import REQUIRED, Feeds, StagedFeeds
from cardwatch.sources.tables import AUDIT_COLUMNS, MASTERS, Inputs, read_or_empty

FACT_SCHEMA = (
    "transaction_id string, transaction_date timestamp_ntz, amount decimal(18,2), card_num string, "
    "oper_type string, oper_result string, terminal string, txn_day date, feed_date date"
)
BLACKLIST_SCHEMA = "passport_num string, entry_dt date, first_feed_date date"
LOADED_SCHEMA = "entity string, source_file string, arrived_at timestamp_ntz, feed_date date, edition string, loaded_at timestamp"
SET_ASIDE_SCHEMA = "feed_date date, source_file string, reason string, set_aside_at timestamp"
RUNS_SCHEMA = "report_dt date, run string"
REPORT_SCHEMA = rules.REPORT_SCHEMA

MASTER_RUNS_SCHEMA = "name string, run string, last_change long"

# Report jobs that run side by side while later dates load.
REPORTS_AT_ONCE = 4

ONE_DAY = dt.timedelta(days=1)

# Blacklist and terminal history are built again as a new edition when a missed date is loaded; run ids sort after this one.
FIRST_EDITION = "first"

# Dates that a first load commits together, and waiting dates that are reported together.
DATES_AT_ONCE = 10

# Changes of the blacklist and of the open terminal versions are folded into a whole table after so many dates.
FOLD_AFTER = 50


def new_run_id() -> str:
    """A run id that sorts by creation time."""
    return f"r{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


class Warehouse:
    """A stored warehouse below ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._loaded: tuple[list[dt.date], str] | None = None
        self._aside: list[Row] | None = None
        self._tables: dict[str, ChangeTable] = {}
        self.ids = KeyIndex(spark, self.path("transaction_ids"), "transaction_id")
        # Reports may end together, and two jobs must not append to one folder at a time.
        self._recording = threading.Lock()
        self._owners: dict[tuple[str, ...], str] = {}
        self._joining = threading.Lock()

    # Paths and reads ------------------------------------------------------------------------

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, path: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, path, schema)

    def loaded_files(self) -> DataFrame:
        return self._read(self.path("loaded_files"), LOADED_SCHEMA)

    def _commits(self) -> tuple[list[dt.date], str]:
        """The loaded feed dates and the current edition (read once, then kept up to date)."""
        if self._loaded is None:
            marks = self.loaded_files().where(F.col("entity").isin(*REQUIRED))
            rows = marks.groupBy("feed_date").agg(F.countDistinct("entity").alias("n"), F.max("edition").alias("edition")).collect()
            whole = [r for r in rows if r["n"] >= len(REQUIRED)]
            self._loaded = sorted(r["feed_date"] for r in whole), max([r["edition"] for r in whole], default=FIRST_EDITION)
        return self._loaded

    def loaded_days(self) -> list[dt.date]:
        """Feed dates whose files are recorded as consumed."""
        return list(self._commits()[0])

    def last_loaded(self) -> dt.date | None:
        days = self.loaded_days()
        return days[-1] if days else None

    def fact(self, day: dt.date | None = None) -> DataFrame:
        """Fact rows of the feed dates up to ``day``, by default all that are recorded as loaded."""
        last = day or self.last_loaded()
        f = self._read(self.path("fact"), FACT_SCHEMA)
        if last is None:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        return f.where(F.col("feed_date") <= F.lit(last)).select(*facts.FACT_COLUMNS)

    def _table(self, name: str, key: str, schema: str, edition: str | None, stays: Column | None = None) -> ChangeTable:
        path = self.path(name, edition or self._commits()[1])
        return self._tables.setdefault(path, ChangeTable(self.spark, path, key, schema, stays))

    def _blacklist(self, edition: str | None = None) -> ChangeTable:
        return self._table("blacklist", "passport_num", BLACKLIST_SCHEMA, edition)

    def _versions(self, edition: str | None = None) -> ChangeTable:
        """The open terminal versions, changed by versions that close and open."""
        return self._table("terminal_history", terminals.KEY, terminals.terminal_history_schema(), edition, stays=is_open())

    def blacklist(self, day: dt.date | None = None) -> DataFrame:
        """The blacklist as it stands after ``day``, by default the last loaded date."""
        last = day or self.last_loaded()
        return self._blacklist().as_of(last) if last else self.spark.createDataFrame([], BLACKLIST_SCHEMA)

    def history(self, day: dt.date | None = None) -> DataFrame:
        """The terminal history as it stands after ``day``: the versions closed by then, and the open ones."""
        last = day or self.last_loaded()
        if last is None:
            return self.spark.createDataFrame([], terminals.terminal_history_schema())
        closed = self._versions().changes(last).where(~is_open()).drop("feed_date")
        return closed.unionByName(self._versions().as_of(last))

    def store_fact(self, lines: DataFrame) -> None:
        """Write staged transaction lines to the fact, and those without an id to quarantine.

        Lines are brought together by folder first, so that a folder gets few files.
        """
        for rows, table, dates in ((facts.typed_fact(lines), "fact", ["txn_day", "feed_date"]), (facts.quarantine(lines), "quarantine", ["feed_date"])):
            rows.hint("rebalance", *dates).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*dates).parquet(self.path(table))

    def store_blacklist(self, lines: DataFrame, edition: str | None = None) -> None:
        """Write what loading blacklist lines date by date into an empty blacklist changes."""
        self._blacklist(edition).change_all(bl.changes_by_date(lines))

    def store_history(self, rows: DataFrame, edition: str | None = None) -> None:
        """Write a terminal history as its loads would have written it."""
        self._versions(edition).change_all(changes_of_history(rows))

    def master(self, name: str) -> DataFrame:
        """A master table as its latest completed run wrote it."""
        return self._master(name, self.loaded_masters()[name]["run"])

    def _master(self, name: str, run: str) -> DataFrame:
        return self.spark.read.parquet(self.path("master", name, run))

    def loaded_masters(self) -> dict[str, Row]:
        """The latest completed run of each master table."""
        runs = self._read(self.path("master_runs"), MASTER_RUNS_SCHEMA)
        latest = runs.groupBy("name").agg(F.max(F.struct("run", "last_change")).alias("latest"))
        return {r["name"]: r["latest"] for r in latest.collect()}

    def _runs(self, table: str) -> DataFrame:
        """The latest recorded run per report date of ``table`` (one row per date)."""
        runs = self._read(self.path(table), RUNS_SCHEMA)
        return runs.groupBy("report_dt").agg(F.max("run").alias("run"))

    def report(self) -> DataFrame:
        """Stored report rows: for every report date, the rows of its latest recorded run."""
        rows = self._read(self.path("report"), REPORT_SCHEMA + ", run string")
        # One row per report date: bounded by the calendar, not by the data.
        latest = F.broadcast(self._runs("report_runs"))
        return rows.join(latest, ["report_dt", "run"], "left_semi").select(*rules.REPORT_COLUMNS)

    def store_report(self, rows: DataFrame, days: Iterable[dt.date]) -> None:
        """Store report rows of ``days`` as a new run, then record the run: earlier runs stay but are superseded."""
        run = new_run_id()
        rows.select(*rules.REPORT_COLUMNS).hint("rebalance", "report_dt").write.partitionBy("report_dt").parquet(self.path("report", f"run={run}"))
        marks = self.spark.createDataFrame([(d, run) for d in days], RUNS_SCHEMA)
        with self._recording:
            marks.write.mode("append").parquet(self.path("report_runs"))

    # Master data ----------------------------------------------------------------------------

    def create_tables(self) -> None:
        """Write each table that is not there yet as an empty one with its columns.

        The quarantine is left to the first load, as it keeps whatever columns the lines have.
        """
        schemas = {
            "fact": FACT_SCHEMA, f"blacklist/{FIRST_EDITION}/changes": BLACKLIST_SCHEMA,
            f"terminal_history/{FIRST_EDITION}/changes": terminals.terminal_history_schema(), "loaded_files": LOADED_SCHEMA,
            "set_aside": SET_ASIDE_SCHEMA, "report": REPORT_SCHEMA, "report_runs": RUNS_SCHEMA, "export_runs": RUNS_SCHEMA,
        }
        for table, schema in schemas.items():
            self.spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(self.path(table))

    def load_master(self, inputs: Inputs) -> None:
        """Create the tables of the warehouse, and write the three master tables with fixed types, each once.

        A master table counts as loaded when its write is recorded, so one that was
        interrupted is written again.
        """
        self.create_tables()
        done = self.loaded_masters()
        for name, df in (("card_holders", inputs.holders()), ("bank_accounts", inputs.accounts()), ("bank_cards", inputs.cards())):
            if name not in done:
                self._store_master(name, df, None)

    def _store_master(self, name: str, rows: DataFrame, last_change: int | None) -> None:
        run = new_run_id()
        rows.write.parquet(self.path("master", name, run))
        self.spark.createDataFrame([(name, run, last_change)], MASTER_RUNS_SCHEMA).write.mode("append").parquet(self.path("master_runs"))

    def change_master(self, name: str, changes: DataFrame) -> None:
        """Bring a stored master table up to date with its change log.

        The number of the last applied change is recorded with the table, so each
        change is applied once, also after a stop.
        """
        latest = self.loaded_masters()[name]
        new = changes if latest["last_change"] is None else changes.where(F.col("change_no") > latest["last_change"])
        last = new.agg(F.max("change_no")).first()[0]
        if last is not None:
            key, columns = MASTERS[name]
            tracked = [c for c in columns if c not in (key, *AUDIT_COLUMNS)]
            self._store_master(name, apply_changes(self._master(name, latest["run"]), new, key, tracked).select(*columns), last)

    def card_owners(self) -> DataFrame:
        """The owners by the current master tables, joined and stored at first use, as every date's report reads them."""
        names, latest = ("bank_cards", "bank_accounts", "card_holders"), self.loaded_masters()
        runs = tuple(latest[name]["run"] for name in names)
        with self._joining:
            if runs not in self._owners:
                path = self.path("card_owners", new_run_id())
                owners.card_owners(*map(self._master, names, runs)).write.parquet(path)
                self._owners[runs] = path
        return self.spark.read.parquet(self._owners[runs])

    # Daily load -----------------------------------------------------------------------------

    def set_aside(self) -> DataFrame:
        """Feed dates that were passed over: with their files if these came too late, without if they never came."""
        return self._read(self.path("set_aside"), SET_ASIDE_SCHEMA)

    def _put_aside(self, day: dt.date, files: Iterable[str | None], reason: str) -> None:
        known = {(r["feed_date"], r["source_file"]) for r in self._noted()}
        rows = [(day, name, reason) for name in files if (day, name) not in known]
        if rows:
            notes = self.spark.createDataFrame(rows, "feed_date date, source_file string, reason string")
            notes.withColumn("set_aside_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path("set_aside"))
            self._aside = None

    def _noted(self) -> list[Row]:
        """What was set aside, a row for each file or date (read once, then kept up to date)."""
        if self._aside is None:
            self._aside = self.set_aside().select("feed_date", "source_file").collect()
        return self._aside

    def skip(self, day: dt.date) -> None:
        """Let later dates load without this one, whose files are missing; ``load_missed`` takes it in afterwards."""
        self._put_aside(day, [None], "skipped: later dates load without it")

    def skipped(self) -> set[dt.date]:
        return {r["feed_date"] for r in self._noted() if r["source_file"] is None}

    def _next(self, day: dt.date, skipped: set[dt.date]) -> dt.date:
        """The date that has to load after ``day``."""
        day += ONE_DAY
        while day in skipped:
            day += ONE_DAY
        return day

    def pending(self, feeds: Feeds, days: Iterable[dt.date]) -> list[dt.date]:
        """Those of ``days`` that are still to load.

        Files of a date before the first loaded one, or of a date that was skipped, come too
        late for it: they are set aside, and later dates go on.
        """
        done, skipped = self.loaded_days(), self.skipped()
        todo = []
        for day in days:
            if day in done:
                continue
            if day in skipped or (done and day < done[0]):
                why = "skipped before its files came" if day in skipped else "dated before the first loaded date"
                self._put_aside(day, sorted(f[1] for f in feeds.files_of(day).values()), why)
            else:
                todo.append(day)
        return todo

    def ready(self, feeds: Feeds) -> list[dt.date]:
        """The pending dates that can load now: their files are there, and no date before them is missing."""
        found, last, skipped = [], self.last_loaded(), self.skipped()
        for day in self.pending(feeds, feeds.feed_dates()):
            if len(feeds.files_of(day)) < len(REQUIRED) or (last is not None and day != self._next(last, skipped)):
                break
            found.append(day)
            last = day
        return found

    def _refuse_problems(self, feeds: Feeds, day: dt.date) -> None:
        """The checks of a date's files; they read the date's lines and no stored transaction."""
        feeds.require(day)
        lines = feeds.lines("transactions", [day])
        again = self.ids.held(lines.where(F.col("transaction_id").isNotNull()), self.loaded_days())
        problems = facts.load_problems(lines).unionByName(again.select("source_file", "line_no", "transaction_id", F.lit("already_stored").alias("reason")))
        repeated = snapshot_problems(feeds.lines("terminals", [day]), terminals.KEY, "source_file").select(
            "source_file", F.col(terminals.KEY).alias("key"), F.lit("null_or_repeated_terminal_id").alias("reason")
        )
        found = problems.select("source_file", F.col("transaction_id").alias("key"), "reason").unionByName(repeated)
        refuse_if_any(found, f"feed date {day} refused")

    def load_day(self, feeds: Feeds, day: dt.date, null_safe: bool = False) -> None:
        """Load one feed date: check all three files, write what it changes in each table, then mark the files.

        Refuses (nothing written, nothing consumed) on a missing file, a repeated
        or already stored transaction id, a bad amount, or a NULL or repeated
        terminal id.  Dates must load in order and without a gap, as files of a
        date may arrive after those of the next; a date before the first loaded
        one is refused.  A loaded date is left alone.
        """
        if day in self.loaded_days():
            return
        last = self.last_loaded()
        if last is not None and day != self._next(last, self.skipped()):
            why = "later dates are already loaded" if day < last else "earlier dates are not loaded yet"
            raise LoadRefused(f"feed date {day}: {why}")
        self._refuse_problems(feeds, day)

        incoming = bl.blacklist_from_lines(bl.entries(feeds.lines("passport_blacklist", [day])))
        opened = self._versions().as_of(last) if last else self.history()
        snapshot = feeds.lines("terminals", [day]).select(terminals.KEY, *terminals.TRACKED)
        changed = scd2_changes(opened, snapshot, terminals.KEY, terminals.TRACKED, dt.datetime.combine(day, dt.time()), null_safe)
        self._side_by_side(
            lambda: self.store_lines(feeds, [day]),
            lambda: self._blacklist().change(bl.changed_entries(self.blacklist(last), incoming), day),
            lambda: self._versions().change(changed, day),
        )
        self.mark_loaded(feeds.files_of(day).values())
        self._fold_if_due(day)

    def store_lines(self, feeds: Feeds, days: list[dt.date]) -> None:
        """Write the transactions of these dates, and their ids to the index."""
        lines = feeds.lines("transactions", days)
        self._side_by_side(lambda: self.store_fact(lines), lambda: self.ids.add(lines.where(F.col("transaction_id").isNotNull())))

    @staticmethod
    def _side_by_side(*jobs: Callable[[], None]) -> None:
        """Run jobs that don't depend on each other together."""
        with ThreadPoolExecutor(len(jobs)) as pool:
            for job in [pool.submit(j) for j in jobs]:
                job.result()

    def _fold_if_due(self, day: dt.date) -> None:
        for table in (self._blacklist(), self._versions()):
            since = table.folded(day)
            if len([d for d in self.loaded_days() if d <= day and (since is None or d > since)]) >= FOLD_AFTER:
                table.fold(day)

    def mark_loaded(self, files: Iterable[tuple], edition: str | None = None) -> None:
        """Record files as consumed: the commit point of their feed dates, and of an edition if they bring one."""
        days, current = self._commits()
        rows = [(*f[:4], edition or current) for f in files]
        marks = self.spark.createDataFrame(rows, "entity string, source_file string, arrived_at timestamp_ntz, feed_date date, edition string")
        marks.withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path("loaded_files"))
        self._loaded = sorted({*days, *(r[3] for r in rows)}), edition or current

    def backfill(self, feeds: Feeds, until: dt.date | None = None) -> list[dt.date]:
        """Load every feed date (up to ``until``) into an empty warehouse, many dates at a time.

        The result equals loading the dates one by one.  The lines of all dates are
        staged by date in one pass, and the checks find the first date that a daily load
        would refuse.  Blacklist and terminal history of the dates before it are written in
        one pass each; a date's rows count once the date is loaded.  The transactions follow
        in runs of ``DATES_AT_ONCE`` dates, and each run is committed, so that a stop loses
        one run at most.  The refused date is then loaded by itself, which gives the precise
        reason.  A warehouse that already holds dates continues day by day.
        """
        if self.loaded_days():
            return self.load_all(feeds, until)
        dates = self.pending(feeds, [d for d in feeds.feed_dates() if until is None or d <= until])
        if not dates:
            return []
        feeds = feeds.staged(self.path("staged", new_run_id()), dates)
        bad = self._first_refused(feeds, dates)
        good = [d for d in dates if bad is None or d < bad]
        if good:
            runs = [good[i : i + DATES_AT_ONCE] for i in range(0, len(good), DATES_AT_ONCE)]
            with ThreadPoolExecutor(1) as pool:
                states = pool.submit(self._store_states, feeds, good, self._commits()[1])
                for run in runs:
                    self.store_lines(feeds, run)
                    states.result()
                    self.mark_loaded([f for d in run for f in feeds.files_of(d).values()])
            self._fold_if_due(good[-1])
        return good + self.load_all(feeds, until)

    def _first_refused(self, feeds: Feeds, dates: list[dt.date]) -> dt.date | None:
        """The first of ``dates`` that a day-by-day load would refuse, found in one job."""
        missing = [d for d in dates if any(e not in feeds.files_of(d) for e in REQUIRED)]
        skipped = self.skipped()
        missing += [d for before, d in pairwise(dates) if d != self._next(before, skipped)]
        keyed = feeds.lines("transactions", dates).where(F.col("transaction_id").isNotNull())
        bad_amount = keyed.where(~amount_is_valid("amount")).select("feed_date")
        # A repeated id is refused by the second date that has it, or by the first that has it twice.
        days = keyed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("feed_date")).alias("d"))
        repeated = days.where("n > 1").select(F.element_at("d", 2).alias("feed_date"))
        bad_snap = snapshot_problems(feeds.lines("terminals", dates), terminals.KEY, "feed_date").select("feed_date")
        found = bad_amount.unionByName(repeated).unionByName(bad_snap).agg(F.min("feed_date")).first()[0]
        candidates = [d for d in [found, *missing] if d is not None]
        return min(candidates) if candidates else None

    def _store_states(self, feeds: Feeds, days: list[dt.date], edition: str) -> None:
        """Write what loading these dates in order changes in an empty blacklist and terminal history."""
        snapshots = feeds.lines("terminals", days).select("feed_date", terminals.KEY, *terminals.TRACKED)
        history = scd2_history(snapshots, snapshot_calendar(self.spark, days), terminals.KEY, terminals.TRACKED)
        self._side_by_side(
            lambda: self.store_blacklist(bl.entries(feeds.lines("passport_blacklist", days)), edition),
            lambda: self.store_history(history, edition),
        )

    def load_all(self, feeds: Feeds, until: dt.date | None = None) -> list[dt.date]:
        """Load every pending feed date in order (up to ``until``); stops at the first refused date."""
        todo = self.pending(feeds, [d for d in feeds.feed_dates() if until is None or d <= until])
        feeds = self._staged(feeds, todo)
        for day in todo:
            self.load_day(feeds, day)
        return todo

    def _staged(self, feeds: Feeds, days: list[dt.date]) -> Feeds:
        """The feeds with the lines of several dates staged by date, so that the raw feed is read once for all."""
        return feeds if len(days) < 2 or isinstance(feeds, StagedFeeds) else feeds.staged(self.path("staged", new_run_id()), days)

    def load_missed(self, feeds: Feeds, day: dt.date) -> None:
        """Load a date after later ones, and correct the tables and all reports that it affects.

        The checks are those of a daily load.  Blacklist and terminal history depend on
        the order of the dates, so they are built again as a new edition from the files of
        all loaded dates; it counts from the moment the date's files are marked.  Reports
        that are missing after a stop, or older than the edition, are made up for by the
        next call.
        """
        done = self.loaded_days()
        if day not in done:
            if not done or day > done[-1]:
                raise LoadRefused(f"feed date {day}: no later date is loaded, so it is not a missed one")
            self._refuse_problems(feeds, day)
            edition = new_run_id()
            self._side_by_side(
                lambda: self.store_lines(feeds, [day]),
                lambda: self._store_states(feeds, sorted([*done, day]), edition),
            )
            self.mark_loaded(feeds.files_of(day).values(), edition)
        edition = self._commits()[1]
        first = self.fact().where(F.col("feed_date") == F.lit(day)).agg(F.min("txn_day")).first()[0]
        stale = [r["report_dt"] for r in self._runs("report_runs").where(F.col("run") < edition).collect()]
        affected = [d for d in stale if d >= min(day, first or day)]
        if affected:
            self.report_again(affected)

    # Report ---------------------------------------------------------------------------------

    def rule_inputs(self, first_day: dt.date, last_day: dt.date, loaded: dt.date | None = None) -> rules.RuleInputs:
        """What the rules read for a range of report days, as it stands after loading ``loaded`` (default: the last date)."""
        loaded = loaded or self.last_loaded()
        listed = owners.owners_with_listing(self.card_owners(), self.blacklist(loaded))
        return rules.RuleInputs(self.fact(loaded), listed, self.history(loaded), first_day, last_day)

    def report_again(self, days: list[dt.date]) -> None:
        """Compute the reports of several dates at once from the committed state; they supersede the earlier ones."""
        self.store_report(rules.fraud_report(self.rule_inputs(min(days), max(days))).where(F.col("report_dt").isin(days)), days)

    def report_day(self, day: dt.date) -> DataFrame:
        """Compute ``day``'s report from the committed state; it supersedes the date's earlier rows."""
        self.store_report(rules.fraud_report(self.rule_inputs(day, day)), [day])
        return self.report().where(F.col("report_dt") == F.lit(day))

    def export(self, day: dt.date) -> str:
        """Write every report row up to ``day`` as CSV with a header, in a new run folder of ``report_YYYY-MM-DD.csv``.

        Every export repeats all earlier dates, so the text is packed with gzip.
        """
        run = new_run_id()
        out = self.path("exports", f"report_{day.isoformat()}.csv", run)
        report_as_text(self.report().where(F.col("report_dt") <= F.lit(day))).write.csv(
            out, header=True, escape='"', quote='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, compression="gzip"
        )
        self.spark.createDataFrame([(day, run)], RUNS_SCHEMA).write.mode("append").parquet(self.path("export_runs"))
        return out

    def read_export(self, day: dt.date) -> DataFrame:
        """The latest export of ``day`` read back as text; a quoted empty text stays one, and only a bare one is NULL."""
        latest = self._runs("export_runs").where(F.col("report_dt") == F.lit(day)).first()
        schema = "event_dt string, passport string, fio string, phone string, event_type string, report_dt string"
        return self.spark.read.csv(
            self.path("exports", f"report_{day.isoformat()}.csv", latest["run"]), schema=schema, header=True, escape='"',
            multiLine=True, nullValue="\x01", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )

    def report_on_time(self, days: list[dt.date], loaded: dt.date) -> None:
        """Store the report of each of ``days`` as it is right after its own load, also if dates up to ``loaded`` are there by now."""
        rows = rules.fraud_report(self.rule_inputs(min(days), max(days), loaded).on_time())
        self.store_report(rows.where(F.col("report_dt").isin(days)), days)

    def _done(self, table: str) -> set[dt.date]:
        return {r["report_dt"] for r in self._runs(table).collect()}

    def run(self, feeds: Feeds, days: Iterable[dt.date] | None = None) -> None:
        """Load, report and export each date in order; what a stopped run left undone is made up for.

        Of dates that wait together, up to ``DATES_AT_ONCE`` are reported in one job, which
        joins the transactions to their owners once.  It runs while later dates load, which
        changes nothing in the reports.  An export waits for the report of its date and for
        all exports before it.  If a date is refused, those before it are still reported.
        """
        reported, exported = self._done("report_runs"), self._done("export_runs")
        steps: list[Future] = []
        loaded: list[dt.date] = []

        def export(day: dt.date, needed: list[Future]) -> None:
            for step in needed:
                step.result()
            self.export(day)

        def report_loaded() -> None:
            if due := [d for d in loaded if d not in reported]:
                steps.append(reports.submit(self.report_on_time, due, self.last_loaded()))
            for day in loaded:
                if day not in exported:
                    steps.append(exports.submit(export, day, steps[:]))
            loaded.clear()

        with ThreadPoolExecutor(1) as exports, ThreadPoolExecutor(REPORTS_AT_ONCE) as reports:
            days = list(days) if days is not None else feeds.feed_dates()
            todo = self.pending(feeds, days)
            staged = self._staged(feeds, todo)
            try:
                for day in days:
                    if day in todo:
                        self.load_day(staged, day)
                    elif day not in self.loaded_days():
                        continue
                    loaded.append(day)
                    if len(loaded) == DATES_AT_ONCE:
                        report_loaded()
            finally:
                report_loaded()
            for step in steps:
                step.result()


def report_as_text(report: DataFrame) -> DataFrame:
    """Report rows with the times formatted as export text."""
    return report.select(
        F.date_format("event_dt", "yyyy-MM-dd HH:mm:ss").alias("event_dt"),
        "passport",
        "fio",
        "phone",
        "event_type",
        F.date_format("report_dt", "yyyy-MM-dd").alias("report_dt"),
    )


def report_delta(daily: DataFrame, backfill: DataFrame) -> DataFrame:
    """Report rows whose number of copies differs between two reports (NULL equal to NULL).

    One aggregation over the tagged union: no join, and NULLs group together.
    """
    return delta_of_both(daily.withColumn("on_time", F.lit(True)).unionByName(backfill.withColumn("on_time", F.lit(False))))


def delta_of_both(rows: DataFrame) -> DataFrame:
    """:func:`report_delta` of two reports in one table: the daily one's rows are those with ``on_time``."""
    counts = rows.groupBy(*rules.REPORT_COLUMNS).agg(F.count_if("on_time").alias("n_daily"), F.count_if(~F.col("on_time")).alias("n_backfill"))
    return counts.where(F.col("n_daily") != F.col("n_backfill"))

