"""Operators on events of one entity that lie within a time band of each other.

Events are ``(entity..., value, seconds)`` rows; two events are *partners* when
their values differ (plain inequality, NULL never differs) and their times are at
most ``band`` seconds apart.  The work is split by time bucket so that one busy
entity spreads over many tasks:

* :func:`band_pairs` emits each unordered pair of partners once, an equi-join on
  (entity, bucket) against the other side copied into its own and the previous
  bucket;
* :func:`band_anchors` gives, for every distinct event, its earliest partner
  without forming pairs at all: a windowed scan over each bucket and what lies within
  the band around it, so its cost is linear in the events even for a hot entity;
* :func:`with_partner` keeps the events that have a partner, with all their columns;
* :func:`with_neighbour` keeps the events that have any other event within the band.  It
  needs no values, so it can leave out lone events before these are looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import epoch_seconds
from cardwatch.operators.sequence import time_bucket

# Width of an anchor search's buckets, in bands: the wider, the fewer events are copied to a neighbour.
BANDS_PER_BUCKET = 6


def band_pairs(
    events: DataFrame,
    entity: Sequence[str],
    value: str,
    seconds: str,
    order_key: str,
    band: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Each unordered pair of partners once, as ``(entity..., first_*, second_*, carry...)``.

    ``entity`` columns are the join keys and must not be NULL; ``carry`` columns
    ride along from the first event.

    The first event of a pair precedes the second in ``(seconds, order_key)``.
    Every pair meets in exactly one bucket: that of its first event, where the
    second event has a copy (its own bucket or the previous one).
    """
    cols = [value, seconds, order_key]
    own = time_bucket(F.col(seconds), band)
    first = events.select(*entity, own.alias("_b"), *[F.col(c).alias(f"first_{c}") for c in cols], *carry)
    second = events.select(
        *entity,
        F.explode(F.array(own, own - 1)).alias("_b"),
        *[F.col(c).alias(f"second_{c}") for c in cols],
    )
    cond = [
        F.col(f"first_{value}") != F.col(f"second_{value}"),
        F.col(f"second_{seconds}") - F.col(f"first_{seconds}") <= band,
        (F.col(f"first_{seconds}") < F.col(f"second_{seconds}"))
        | (
            (F.col(f"first_{seconds}") == F.col(f"second_{seconds}"))
            & (F.col(f"first_{order_key}") < F.col(f"second_{order_key}"))
        ),
    ]
    joined = first.join(second, [*entity, "_b"])
    for c in cond:
        joined = joined.where(c)
    return joined.drop("_b")


def band_anchors(events: DataFrame, entity: Sequence[str], value: str, seconds: str, band: int) -> DataFrame:
    """Distinct ``(entity..., value, seconds)`` events that have a partner, with ``partner_seconds``.

    ``partner_seconds`` is the later of the event's own time and its earliest
    partner's time.  If any partner lies at or before the event (within the
    band), that is the event's own time: seen as two different values in the
    look-back range frame (min and max of the value differ there).  Otherwise it
    is the first later event of another value, which is where the next run of
    equal values starts in time order; it counts if within the band.
    Each event is processed in its own bucket with copies of the events up to a band
    before and after the bucket, so both look-back and look-ahead are complete.
    """
    points = events.where(F.col(value).isNotNull()).select(*entity, value, seconds).distinct()
    before, own, after = (time_bucket(F.col(seconds) + shift, BANDS_PER_BUCKET * band) for shift in (-band, 0, band))
    copies = points.select(
        "*", own.alias("_own"), F.explode(F.array_distinct(F.array(before, own, after))).alias("_part")
    )
    part = [*entity, "_part"]
    asc = Window.partitionBy(*part).orderBy(F.col(seconds), F.col(value))
    back = Window.partitionBy(*part).orderBy(F.col(seconds)).rangeBetween(-band, 0)
    desc = Window.partitionBy(*part).orderBy(F.col(seconds).desc(), F.col(value).desc())
    scanned = copies.select(
        "*",
        (F.min(value).over(back) != F.max(value).over(back)).alias("_before"),
        F.coalesce(F.lag(value).over(asc) != F.col(value), F.lit(True)).alias("_run_start"),
    )
    scanned = scanned.select(
        "*",
        F.last(F.when(F.col("_run_start"), F.col(seconds)), ignorenulls=True)
        .over(desc.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_next_other"),
    )
    hit = scanned.where(F.col("_part") == F.col("_own")).select(
        *entity,
        value,
        seconds,
        F.when(F.col("_before"), F.col(seconds))
        .when(F.col("_next_other") - F.col(seconds) <= band, F.col("_next_other"))
        .alias("partner_seconds"),
    )
    return hit.where(F.col("partner_seconds").isNotNull())


def _with_surroundings(
    events: DataFrame, entity: Sequence[str], seconds: Column, band: int, copied: Sequence[str], bands: int = BANDS_PER_BUCKET
) -> DataFrame:
    """Events by bucket (``_part``), each with copies of those up to a band around it; a copy has the ``copied`` columns only."""
    before, own, after = (time_bucket(seconds + shift, bands * band) for shift in (-band, 0, band))
    spread = events.select("*", own.alias("_own"), F.explode(F.array_distinct(F.array(before, own, after))).alias("_part"))
    here = F.col("_part") == F.col("_own")
    whole = [F.when(here, F.col(c)).alias(c) for c in events.columns if c not in (*entity, *copied)]
    return spread.select(*entity, *copied, "_part", here.alias("_here"), *whole)


def with_neighbour(events: DataFrame, entity: Sequence[str], time: str, band: int) -> DataFrame:
    """The events with another event of their entity at most ``band`` seconds away, whatever its value."""
    part = Window.partitionBy(*entity, "_part").orderBy(time)
    known = events.where(F.col(time).isNotNull())
    near = _with_surroundings(known, entity, epoch_seconds(time), band, [time], 2 * BANDS_PER_BUCKET).select(
        "*", F.lag(time).over(part).alias("_earlier"), F.lead(time).over(part).alias("_later"))
    at = epoch_seconds(time)
    close = F.coalesce(at - epoch_seconds("_earlier") <= band, F.lit(False)) | F.coalesce(epoch_seconds("_later") - at <= band, F.lit(False))
    return near.where(F.col("_here") & close).select(*events.columns)


def with_partner(events: DataFrame, entity: Sequence[str], value: str, seconds: str, band: int) -> DataFrame:
    """The events that have a partner, each once however many it has.

    In time order, the nearest event of another value on either side is where the run of
    equal values around an event ends.
    """
    known = events.where(F.col(value).isNotNull() & F.col(seconds).isNotNull())
    scanned = _with_surroundings(known, entity, F.col(seconds), band, [value, seconds])
    part = Window.partitionBy(*entity, "_part")
    for side, order in (("_before", [F.col(seconds), F.col(value)]), ("_after", [F.col(seconds).desc(), F.col(value).desc()])):
        w = part.orderBy(*order)
        scanned = scanned.withColumn(side, F.when(F.lag(value).over(w) != F.col(value), F.lag(seconds).over(w)))
        scanned = scanned.withColumn(side, F.last(side, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    close = F.coalesce(F.col(seconds) - F.col("_before") <= band, F.lit(False)) | F.coalesce(F.col("_after") - F.col(seconds) <= band, F.lit(False))
    return scanned.where(F.col("_here") & close).select(*events.columns)


def seconds_to_ts(seconds: Column) -> Column:
    """Inverse of :func:`cardwatch.functions.epoch_seconds`."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
