"""The delivered feeds of the warehouse, addressed by feed date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import feed_date_of, feed_entity_of
from cardwatch.operators.guards import LoadRefused
from cardwatch.sources.deliveries import first_deliveries
from cardwatch.sources.tables import TERMINAL_COLUMNS, TXN_COLUMNS, Inputs

# Files that a feed date cannot load without; one that is listed without lines is empty, not missing.
REQUIRED = ("transactions", "terminals", "passport_blacklist")
# What the loads read of each entity's lines.
LINE_COLUMNS = {
    "transactions": ["source_file", "line_no", *TXN_COLUMNS],
    "terminals": ["source_file", "row_no", *TERMINAL_COLUMNS],
    "passport_blacklist": ["source_file", "row_no", "passport", "date"],
}


class Feeds:
    """The three delivered feeds and the list of their files.

    ``files`` lists every delivery (source_file, arrived_at), so that a file without
    lines is told from one that has not arrived.
    """

    def __init__(self, txn_feed: DataFrame, terminal_feed: DataFrame, blacklist_feed: DataFrame, files: DataFrame):
        self.txn_feed = txn_feed
        self.terminal_feed = terminal_feed
        self.blacklist_feed = blacklist_feed
        self.files = files

    @classmethod
    def of(cls, inputs: Inputs) -> Feeds:
        return cls(inputs.txn_feed(), inputs.terminal_feed(), inputs.blacklist_feed(), inputs.feed_files())

    @cached_property
    def first_files(self) -> list[tuple]:
        """(entity, source_file, arrived_at, feed_date) of every first delivery; one row per file."""
        first = first_deliveries(self.files)
        columns = [feed_entity_of("source_file"), "source_file", "arrived_at", feed_date_of("source_file")]
        return [tuple(r) for r in first.select(*columns).collect()]

    def feed_dates(self) -> list[dt.date]:
        return sorted({f[3] for f in self.first_files if f[3] is not None})

    def files_of(self, day: dt.date) -> dict[str, tuple]:
        return {f[0]: f for f in self.first_files if f[3] == day}

    def require(self, day: dt.date) -> None:
        """Refuse a date that lacks one of its files."""
        missing = [e for e in REQUIRED if e not in self.files_of(day)]
        if missing:
            raise LoadRefused(f"feed date {day}: missing files for {', '.join(missing)}")

    def _raw(self, entity: str) -> DataFrame:
        return dict(zip(REQUIRED, (self.txn_feed, self.terminal_feed, self.blacklist_feed), strict=True))[entity]

    def lines(self, entity: str, days: Iterable[dt.date]) -> DataFrame:
        """The lines of the first deliveries of these dates, with their ``feed_date``."""
        wanted = set(days)
        files = [f[1:] for f in self.first_files if f[0] == entity and f[3] in wanted]
        feed = self._raw(entity)
        # One row per file, so small enough to be sent to every task; the names also reach the scan.
        table = feed.sparkSession.createDataFrame(files, "source_file string, arrived_at timestamp_ntz, feed_date date")
        named = feed.where(F.col("source_file").isin([f[0] for f in files]))
        return named.join(F.broadcast(table), ["source_file", "arrived_at"]).select(*LINE_COLUMNS[entity], "feed_date")

    def staged(self, root: str, days: Iterable[dt.date]) -> StagedFeeds:
        """Write the lines of these dates below ``root``, a folder for each date, in one pass over each feed."""
        days = list(days)

        def stage(entity: str) -> None:
            self.lines(entity, days).hint("rebalance", "feed_date").write.partitionBy("feed_date").parquet(f"{root}/{entity}")

        with ThreadPoolExecutor(len(REQUIRED)) as pool:
            list(pool.map(stage, REQUIRED))
        return StagedFeeds(self, root)


class StagedFeeds(Feeds):
    """Feeds whose lines lie in a folder for each feed date, so that a date's load reads its own lines only."""

    def __init__(self, feeds: Feeds, root: str):
        super().__init__(feeds.txn_feed, feeds.terminal_feed, feeds.blacklist_feed, feeds.files)
        self.first_files = feeds.first_files
        self.root = root

    def lines(self, entity: str, days: Iterable[dt.date]) -> DataFrame:
        raw = self._raw(entity)
        schema = ", ".join(f"{c} {raw.schema[c].dataType.simpleString()}" for c in LINE_COLUMNS[entity])
        rows = raw.sparkSession.read.schema(f"{schema}, feed_date date").parquet(f"{self.root}/{entity}")
        return rows.where(F.col("feed_date").isin(list(days)))
