"""Type-2 history of a dimension fed by full daily snapshots.

A version is ``(key, tracked..., deleted_flg, effective_from, effective_to)``;
the open version ends at :func:`open_end`.  Loading a snapshot at ``load_ts``:

* a key without an open version opens one (``deleted_flg`` 0, from ``load_ts``);
* an open version whose key is absent closes at ``load_ts - 1s`` with ``deleted_flg`` 1;
* where both exist and a tracked column differs, the open version closes at
  ``load_ts - 1s`` (flag 0) and a new one opens.

"Differs" is plain SQL inequality by default, so a change to or from NULL is not
seen and the stored values stay; ``null_safe=True`` compares with NULL equal to
NULL, so the open versions always equal the last snapshot.

Two ways to build the same history are offered:

* :func:`scd2_merge` folds one snapshot into a stored history with one full outer
  join of the open versions against the snapshot: the daily load.
* :func:`scd2_history` builds the history of many snapshots in one pass: each
  key's snapshot rows are grouped (at most one row per key and snapshot, which
  the snapshot check enforces, so a group is bounded by the number of snapshots)
  and folded JVM-side with ``aggregate``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import midnight, open_end

VERSION_COLUMNS = ["deleted_flg", "effective_from", "effective_to"]


def one_second() -> Column:
    return F.expr("INTERVAL 1 SECOND")


def snapshot_problems(snapshots: DataFrame, key: str, snapshot_col: str = "source_file") -> DataFrame:
    """``(snapshot, key, n_lines)`` for every NULL or repeated key within a snapshot.

    A snapshot listed here must not be merged.
    """
    counts = snapshots.groupBy(snapshot_col, key).agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.where(F.col(key).isNull() | (F.col("n_lines") > 1))


def _differs(old: Sequence[Column], new: Sequence[Column], null_safe: bool) -> Column:
    if null_safe:
        terms = [~a.eqNullSafe(b) for a, b in zip(old, new)]
    else:
        terms = [a != b for a, b in zip(old, new)]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def is_open(effective_to: str = "effective_to") -> Column:
    return F.col(effective_to) == open_end()


def scd2_merge(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    load_ts: dt.datetime,
    null_safe: bool = False,
) -> DataFrame:
    """The history after loading one full ``snapshot`` at ``load_ts``.

    Closed versions pass through untouched.  Open versions meet the snapshot in
    one full outer join on ``key``; each joined row yields the surviving or closed
    old version and, where needed, a new one.  An empty snapshot closes every
    open version as deleted.  Re-merging the same snapshot at the same
    ``load_ts`` changes nothing.  The caller checks the snapshot for NULL and
    repeated keys first (:func:`snapshot_problems`).
    """
    ts = F.lit(load_ts).cast("timestamp_ntz")
    cols = [key, *tracked]
    closed = history.where(~is_open())
    opened = history.where(is_open()).select(*[F.col(c).alias(f"o_{c}") for c in cols + VERSION_COLUMNS])
    snap = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    j = opened.join(snap, F.col(f"o_{key}") == F.col(f"s_{key}"), "full_outer")

    has_old = F.col(f"o_{key}").isNotNull()
    has_new = F.col(f"s_{key}").isNotNull()
    changed = has_old & has_new & _differs(
        [F.col(f"o_{c}") for c in tracked], [F.col(f"s_{c}") for c in tracked], null_safe
    )
    old_version = F.struct(
        *[F.col(f"o_{c}").alias(c) for c in cols],
        F.when(has_new, F.col("o_deleted_flg")).otherwise(F.lit(1)).cast("int").alias("deleted_flg"),
        F.col("o_effective_from").alias("effective_from"),
        F.when(has_new & ~changed, F.col("o_effective_to")).otherwise(ts - one_second()).alias("effective_to"),
    )
    new_version = F.struct(
        *[F.col(f"s_{c}").alias(c) for c in cols],
        F.lit(0).cast("int").alias("deleted_flg"),
        ts.alias("effective_from"),
        open_end().alias("effective_to"),
    )
    emitted = F.array_compact(
        F.array(
            F.when(has_old, old_version),
            F.when(has_new & (~has_old | changed), new_version),
        )
    )
    merged = j.select(F.inline(emitted))
    return closed.select(*cols, *VERSION_COLUMNS).unionByName(merged)


def scd2_changes(opened: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str], load_ts: dt.datetime, null_safe: bool = False) -> DataFrame:
    """Only the versions that loading ``snapshot`` at ``load_ts`` closes or opens, given the open ones."""
    ts = F.lit(load_ts).cast("timestamp_ntz")
    merged = scd2_merge(opened, snapshot, key, tracked, load_ts, null_safe)
    return merged.where((F.col("effective_from") == ts) | (F.col("effective_to") == ts - one_second()))


def changes_of_history(history: DataFrame) -> DataFrame:
    """The versions of a history as its loads wrote them, with the ``feed_date`` of the load.

    Loads happen at midnight.  A version that is closed by now was written twice: open, by
    the load that opened it, and again by the load that closed it.
    """
    columns = [c for c in history.columns if c not in VERSION_COLUMNS]
    opened = F.struct(*columns, F.lit(0).alias("deleted_flg"), "effective_from", open_end().alias("effective_to"), F.to_date("effective_from").alias("feed_date"))
    closed = F.struct(*columns, "deleted_flg", "effective_from", "effective_to", F.to_date(F.col("effective_to") + one_second()).alias("feed_date"))
    return history.select(F.inline(F.array_compact(F.array(opened, F.when(~is_open(), closed)))))


def snapshot_calendar(spark: SparkSession, dates: Sequence[dt.date]) -> DataFrame:
    """One row per snapshot date: its position, load instant and the next snapshot's load instant.

    Built from the distinct snapshot dates (one per delivered file), so it is tiny.
    """
    ordered = sorted(set(dates))
    rows = [
        (d, i, ordered[i + 1] if i + 1 < len(ordered) else None)
        for i, d in enumerate(ordered)
    ]
    cal = spark.createDataFrame(rows, "feed_date date, snap_idx int, next_date date")
    return cal.select(
        "feed_date", "snap_idx", midnight("feed_date").alias("load_ts"), midnight("next_date").alias("next_load_ts")
    )


def scd2_history(
    snapshots: DataFrame,
    calendar: DataFrame,
    key: str,
    tracked: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """The history left by loading every snapshot in date order into an empty history.

    ``snapshots`` holds ``(feed_date, key, tracked...)`` rows, at most one per key
    and date; ``calendar`` comes from :func:`snapshot_calendar`.  Each key's rows
    split into episodes of consecutive snapshots; an episode's versions come from
    a fold that compares each snapshot with the values of the version then open.
    A version ends one second before the next version of its episode opens; the
    last one stays open if the episode reaches the last snapshot and otherwise
    closes as deleted one second before the first snapshot that lacks the key.
    """
    s = snapshots.join(F.broadcast(calendar), "feed_date")
    by_key = Window.partitionBy(key).orderBy("snap_idx")
    s = s.withColumn(
        "_episode",
        F.sum(F.when(F.lag("snap_idx").over(by_key) == F.col("snap_idx") - 1, 0).otherwise(1)).over(
            by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    row = F.struct(
        F.col("snap_idx"),
        F.col("load_ts"),
        F.col("next_load_ts"),
        *[F.col(c) for c in tracked],
    )
    grouped = s.groupBy(key, "_episode").agg(F.array_sort(F.collect_list(row)).alias("_rows"))

    # The fold emits finished versions: a version is closed (flag 0, one second
    # before the next load) when a change opens the next one; the finish step
    # closes the last one by how its episode ends.  One evaluation per group.
    value_type = ", ".join(f"{c}: {snapshots.schema[c].dataType.simpleString()}" for c in tracked)
    version_type = f"struct<{value_type}, deleted_flg: int, effective_from: timestamp_ntz, effective_to: timestamp_ntz>"
    cur_type = f"struct<{value_type}, effective_from: timestamp_ntz>"
    init = F.struct(
        F.lit(None).cast(cur_type).alias("cur"),
        F.array().cast(f"array<{version_type}>").alias("done"),
    )

    def version(cur, flag, to):
        return F.struct(
            *[cur[c].alias(c) for c in tracked],
            F.lit(flag).cast("int").alias("deleted_flg") if isinstance(flag, int) else flag.cast("int").alias("deleted_flg"),
            cur["effective_from"].alias("effective_from"),
            to.alias("effective_to"),
        )

    def step(acc, r):
        started = acc["cur"].isNotNull()
        differs = _differs([acc["cur"][c] for c in tracked], [r[c] for c in tracked], null_safe)
        opens = ~started | differs
        closed = version(acc["cur"], 0, r["load_ts"] - one_second())
        return F.struct(
            F.when(opens, F.struct(*[r[c].alias(c) for c in tracked], r["load_ts"].alias("effective_from")))
            .otherwise(acc["cur"])
            .alias("cur"),
            F.when(started & differs, F.concat(acc["done"], F.array(closed))).otherwise(acc["done"]).alias("done"),
        )

    end_next = F.element_at("_rows", -1)["next_load_ts"]

    def finish(acc):
        last = version(
            acc["cur"],
            F.when(end_next.isNull(), F.lit(0)).otherwise(F.lit(1)),
            F.when(end_next.isNull(), open_end()).otherwise(end_next - one_second()),
        )
        return F.concat(acc["done"], F.array(last))

    out = grouped.select(key, F.inline(F.aggregate("_rows", init, step, finish)))
    return out.select(key, *tracked, *VERSION_COLUMNS)


def as_of(history: DataFrame, instant) -> DataFrame:
    """Versions valid at ``instant``, both ends inclusive, whatever their ``deleted_flg``."""
    t = instant if isinstance(instant, Column) else F.lit(instant).cast("timestamp_ntz")
    return history.where((F.col("effective_from") <= t) & (t <= F.col("effective_to")))


def valid_at_loads(history: DataFrame, calendar: DataFrame, before: bool = False) -> DataFrame:
    """Each version paired with every snapshot load it is valid at.

    With ``before`` the instant is one second before the load, which gives the
    versions that were open when that snapshot arrived.  A version spans a
    contiguous range of days, so it is expanded over those calendar days and
    equi-joined to the (tiny, broadcast) calendar instead of a range join.
    """
    last_date = calendar.agg(F.max("feed_date")).first()[0]
    shift = one_second() if before else F.expr("INTERVAL 0 SECOND")
    lo = F.col("effective_from") + shift
    hi = F.least(F.col("effective_to") + shift, F.lit(last_date).cast("timestamp_ntz"))
    first_day = F.when(lo == F.to_date(lo).cast("timestamp_ntz"), F.to_date(lo)).otherwise(F.date_add(F.to_date(lo), 1))
    expanded = history.withColumn(
        "feed_date",
        F.explode(F.when(first_day <= F.to_date(hi), F.sequence(first_day, F.to_date(hi))).otherwise(F.array())),
    )
    return expanded.join(F.broadcast(calendar.select("feed_date")), "feed_date")


def history_problems(history: DataFrame, key: str) -> DataFrame:
    """``(key, problem, n)`` for broken versions in a stored history.

    Problems: ``many_open`` (more than one open version), ``overlap`` (two
    versions share an instant; n counts the versions involved), ``inverted``
    (ends before it starts) and ``bad_flag`` (flag not 0 or 1, or an open
    version flagged deleted).  Work is per key, bounded by its versions.
    """
    h = history.select(key, "deleted_flg", "effective_from", "effective_to")
    inverted = F.col("effective_to") < F.col("effective_from")
    bad_flag = (~F.coalesce(F.col("deleted_flg").isin(0, 1), F.lit(False))) | (is_open() & (F.col("deleted_flg") == 1))

    sound = h.where(~inverted)
    w = Window.partitionBy(key).orderBy("effective_from", "effective_to")
    prev_max_to = F.max("effective_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_from = F.lead("effective_from").over(w)
    overlapping = sound.select(
        key,
        ((F.col("effective_from") <= prev_max_to) | (F.col("effective_to") >= next_from)).alias("_hit"),
    )

    flags = h.groupBy(key).agg(
        F.count(F.when(is_open(), 1)).alias("many_open"),
        F.count(F.when(inverted, 1)).alias("inverted"),
        F.count(F.when(bad_flag, 1)).alias("bad_flag"),
    )
    per_key = flags.select(
        key,
        F.explode(
            F.array(
                F.struct(F.lit("many_open").alias("problem"), F.when(F.col("many_open") > 1, F.col("many_open")).alias("n")),
                F.struct(F.lit("inverted").alias("problem"), F.when(F.col("inverted") > 0, F.col("inverted")).alias("n")),
                F.struct(F.lit("bad_flag").alias("problem"), F.when(F.col("bad_flag") > 0, F.col("bad_flag")).alias("n")),
            )
        ).alias("p"),
    ).select(key, "p.problem", F.col("p.n").cast("bigint").alias("n"))
    overlaps = (
        overlapping.where(F.coalesce(F.col("_hit"), F.lit(False)))
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(key, F.lit("overlap").alias("problem"), "n")
    )
    return per_key.where(F.col("n").isNotNull()).unionByName(overlaps)
