"""Terminal dimension: daily full snapshots folded into a type-2 history.

Snapshot ``d`` is the first delivery of the terminal file dated ``d``; it loads at
``d 00:00:00``, so a transaction joined at its own time sees the snapshot of its
day.  A snapshot with a NULL or repeated ``terminal_id`` is refused before any
history is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.guards import refuse_if_any
from cardwatch.operators.scd2 import (
    VERSION_COLUMNS,
    as_of,
    scd2_history,
    scd2_merge,
    snapshot_calendar,
    snapshot_problems,
    valid_at_loads,
)
from cardwatch.sources.deliveries import first_delivery_lines

KEY = "terminal_id"
TRACKED = ["terminal_type", "terminal_city", "terminal_address"]
HISTORY_COLUMNS = [KEY, *TRACKED, *VERSION_COLUMNS]


def snapshot_lines(terminal_feed: DataFrame) -> DataFrame:
    """Rows of every first-delivered terminal snapshot with its feed date."""
    return first_delivery_lines(terminal_feed).select("source_file", "row_no", "feed_date", KEY, *TRACKED)


def snapshot_check(terminal_feed: DataFrame) -> DataFrame:
    """``(source_file, terminal_id, n_lines)`` for NULL or repeated ids in a first delivery."""
    return snapshot_problems(snapshot_lines(terminal_feed), KEY, "source_file").select(
        "source_file", KEY, F.col("n_lines").cast("bigint")
    )


def snapshot_dates(snapshots: DataFrame) -> list[dt.date]:
    """The distinct snapshot dates; one per delivered file, so a short list."""
    return [r[0] for r in snapshots.select("feed_date").distinct().collect() if r[0] is not None]


class TerminalSnapshots:
    """Checked snapshots of a terminal feed and the calendar of their loads."""

    def __init__(self, spark: SparkSession, terminal_feed: DataFrame, check: bool = True, until: dt.date | None = None):
        lines = snapshot_lines(terminal_feed)
        if until is not None:
            lines = lines.where(F.col("feed_date") <= F.lit(until))
        if check:
            refuse_if_any(snapshot_problems(lines, KEY, "source_file"), "terminal snapshot refused")
        self.lines = lines
        self.dates = snapshot_dates(lines)
        self.calendar = snapshot_calendar(spark, self.dates)

    def rows(self) -> DataFrame:
        return self.lines.select("feed_date", KEY, *TRACKED)

    def history(self, null_safe: bool = False) -> DataFrame:
        return scd2_history(self.rows(), self.calendar, KEY, TRACKED, null_safe)


def terminal_history(spark: SparkSession, terminal_feed: DataFrame, null_safe: bool = False, until: dt.date | None = None) -> DataFrame:
    """Every version after loading all snapshots (up to ``until``) in date order."""
    return TerminalSnapshots(spark, terminal_feed, until=until).history(null_safe)


def merge_snapshot(history: DataFrame, snapshot: DataFrame, feed_date: dt.date, null_safe: bool = False) -> DataFrame:
    """The history after loading one snapshot dated ``feed_date`` at its midnight."""
    refuse_if_any(snapshot_problems(snapshot.withColumn("_s", F.lit(1)), KEY, "_s"), "terminal snapshot refused")
    load_ts = dt.datetime.combine(feed_date, dt.time())
    return scd2_merge(history, snapshot.select(KEY, *TRACKED), KEY, TRACKED, load_ts, null_safe)


def merge_day(spark: SparkSession, terminal_feed: DataFrame, feed_date: dt.date, null_safe: bool = False) -> DataFrame:
    """The history of all snapshots before ``feed_date``, then snapshot ``feed_date`` merged into it."""
    snaps = TerminalSnapshots(spark, terminal_feed)
    earlier = snaps.lines.where(F.col("feed_date") < F.lit(feed_date)).select("feed_date", KEY, *TRACKED)
    cal_dates = [d for d in snaps.dates if d < feed_date]
    if cal_dates:
        history = scd2_history(earlier, snapshot_calendar(spark, cal_dates), KEY, TRACKED, null_safe)
    else:
        history = spark.createDataFrame([], terminal_history_schema())
    today = snaps.lines.where(F.col("feed_date") == F.lit(feed_date))
    return merge_snapshot(history, today, feed_date, null_safe)


def terminal_history_schema() -> str:
    return (
        "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
        "deleted_flg int, effective_from timestamp_ntz, effective_to timestamp_ntz"
    )


def terminals_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The terminal dimension valid at ``instant``."""
    return as_of(history, instant).select(KEY, *TRACKED)


def snapshot_diff(spark: SparkSession, terminal_feed: DataFrame) -> DataFrame:
    """Each snapshot classified against the versions open just before it loaded.

    ``change_type`` is ``new``, ``deleted`` or ``changed`` (plain inequality);
    unchanged terminals give no row.  The open versions before every load come
    from the history itself, so all days are classified in one join.
    """
    snaps = TerminalSnapshots(spark, terminal_feed)
    history = snaps.history(null_safe=False)
    before = valid_at_loads(history, snaps.calendar, before=True).select(
        "feed_date", KEY, *[F.col(c).alias(f"o_{c}") for c in TRACKED], F.lit(True).alias("_old")
    )
    snap = snaps.rows().withColumn("_new", F.lit(True))
    j = snap.join(before, ["feed_date", KEY], "full_outer")
    differs = F.coalesce(
        (F.col("terminal_type") != F.col("o_terminal_type"))
        | (F.col("terminal_city") != F.col("o_terminal_city"))
        | (F.col("terminal_address") != F.col("o_terminal_address")),
        F.lit(False),
    )
    change = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("deleted"))
        .when(differs, F.lit("changed"))
    )
    out = j.select("feed_date", KEY, change.alias("change_type"), *TRACKED).where(F.col("change_type").isNotNull())
    return out.select(
        "feed_date",
        KEY,
        "change_type",
        *[F.when(F.col("change_type") != "deleted", F.col(c)).alias(c) for c in TRACKED],
    )


def snapshot_reconcile(spark: SparkSession, terminal_feed: DataFrame) -> DataFrame:
    """Terminals where the null-safe history valid at a load differs from that day's snapshot.

    ``missing``: only in the snapshot; ``extra``: only in the history;
    ``differs``: tracked values differ with NULL equal to NULL.  A correct
    history gives no rows.
    """
    snaps = TerminalSnapshots(spark, terminal_feed)
    history = snaps.history(null_safe=True)
    at = valid_at_loads(history, snaps.calendar, before=False).select(
        "feed_date", KEY, *[F.col(c).alias(f"h_{c}") for c in TRACKED], F.lit(True).alias("_hist")
    )
    snap = snaps.rows().withColumn("_snap", F.lit(True))
    j = snap.join(at, ["feed_date", KEY], "full_outer")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"h_{c}"))
    problem = (
        F.when(F.col("_hist").isNull(), F.lit("missing"))
        .when(F.col("_snap").isNull(), F.lit("extra"))
        .when(~same, F.lit("differs"))
    )
    return j.select("feed_date", KEY, problem.alias("problem")).where(F.col("problem").isNotNull())
