"""The passport blacklist, maintained from cumulative monthly files.

Each blacklist file repeats every entry listed since the first of its month, so
a passport missing from a later file is not removed: the table only grows.  A
passport's ``entry_dt`` is the date on its last line in load order (feed date,
then row), even when older than before; ``first_feed_date`` is the feed date of
the first file that listed it, so a report of an earlier day never sees it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.upsert import latest_per_key
from cardwatch.sources.deliveries import first_delivery_lines

BLACKLIST_COLUMNS = ["passport_num", "entry_dt", "first_feed_date"]


def blacklist_lines(blacklist_feed: DataFrame) -> DataFrame:
    """First-delivered blacklist lines with a passport, renamed to warehouse names."""
    return entries(first_delivery_lines(blacklist_feed))


def entries(lines: DataFrame) -> DataFrame:
    """Lines of blacklist files that name a passport, under the warehouse's column names."""
    named = lines.where(F.col("passport").isNotNull())
    return named.select(F.col("passport").alias("passport_num"), F.col("date").alias("entry_dt"), "feed_date", "row_no")


def blacklist_from_lines(lines: DataFrame) -> DataFrame:
    """The blacklist after loading ``lines`` in (feed date, row) order into an empty table."""
    latest = latest_per_key(lines, "passport_num", ["entry_dt"], ["feed_date", "row_no"], earliest=["feed_date"])
    return latest.select("passport_num", "entry_dt", F.col("feed_date").alias("first_feed_date"))


def blacklist_upsert(blacklist_feed: DataFrame) -> DataFrame:
    """The blacklist after every first-delivered file: last listing wins, nothing is removed."""
    return blacklist_from_lines(blacklist_lines(blacklist_feed))


def blacklist_by_day(blacklist_feed: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """The blacklist as it stood after each feed date's load, one row per (as_of, passport).

    A passport's state changes only on feed dates whose file lists it: the
    entry date on that file's last line for it.  Each such change holds until
    the next one, so it is expanded over the days it holds.  Work is per
    passport, bounded by the number of files that list it.
    """
    lines = blacklist_lines(blacklist_feed)
    if first_day is None or last_day is None:
        bounds = lines.agg(F.min("feed_date"), F.max("feed_date")).first()
        first_day = first_day or bounds[0]
        last_day = last_day or bounds[1]
    if first_day is None:
        return lines.sparkSession.createDataFrame([], "as_of date, passport_num string, entry_dt date, first_feed_date date")
    changes = lines.groupBy("passport_num", "feed_date").agg(
        F.max_by("entry_dt", F.col("row_no")).alias("entry_dt")
    )
    w = Window.partitionBy("passport_num").orderBy("feed_date")
    changes = changes.select(
        "passport_num",
        "entry_dt",
        "feed_date",
        F.min("feed_date").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first_feed_date"),
        F.coalesce(F.date_sub(F.lead("feed_date").over(w), 1), F.lit(last_day)).alias("_until"),
    )
    start = F.greatest(F.col("feed_date"), F.lit(first_day))
    until = F.least(F.col("_until"), F.lit(last_day))
    days = F.when(start <= until, F.sequence(start, until)).otherwise(F.array().cast("array<date>"))
    return changes.select(F.explode(days).alias("as_of"), "passport_num", "entry_dt", "first_feed_date")


def changed_entries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The rows that an upsert of ``incoming`` would add to the stored blacklist or change in it."""
    old = stored.select(F.col("passport_num").alias("_key"), F.col("entry_dt").alias("_entry"), F.col("first_feed_date").alias("_first"))
    both = incoming.join(old, F.col("passport_num") == F.col("_key"), "left")
    changed = both.where(F.col("_key").isNull() | ~F.col("entry_dt").eqNullSafe(F.col("_entry")))
    return changed.select("passport_num", "entry_dt", F.least("_first", "first_feed_date").alias("first_feed_date"))


def changes_by_date(lines: DataFrame) -> DataFrame:
    """The changes that loading ``lines`` date by date into an empty blacklist makes, with their ``feed_date``.

    Work is per passport, bounded by the number of files that list it.
    """
    listed = lines.groupBy("passport_num", "feed_date").agg(F.max_by("entry_dt", "row_no").alias("entry_dt"))
    by_date = Window.partitionBy("passport_num").orderBy("feed_date")
    before = F.lag(F.struct("entry_dt")).over(by_date)
    rows = listed.select("passport_num", "entry_dt", F.first("feed_date").over(by_date).alias("first_feed_date"), "feed_date", before.alias("before"))
    return rows.where(F.col("before").isNull() | ~F.col("entry_dt").eqNullSafe(F.col("before.entry_dt"))).drop("before")
