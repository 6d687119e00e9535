"""File deliveries of the daily feeds.

A delivery is one arrival of a named file: a distinct ``(source_file, arrived_at)``.
Files are sometimes delivered twice as identical copies; only the first delivery
of a name counts.  The file-level tables here have one row per delivery: they grow
with the calendar and not with the line volume, so they are broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import feed_date_of, feed_entity_of, feed_ext_of


def deliveries(*feeds: DataFrame) -> DataFrame:
    """One row per delivery of any of ``feeds`` with its entity, feed date, extension and line count.

    ``is_first`` marks the delivery with the smallest ``arrived_at`` among the
    deliveries of the same file name.  Partial aggregation reduces each feed to
    one row per delivery before the shuffle.
    """
    per_feed = [f.groupBy("source_file", "arrived_at").agg(F.count(F.lit(1)).alias("n_lines")) for f in feeds]
    files = reduce(lambda a, b: a.unionByName(b), per_feed)
    # A name could in principle arrive in two feeds; sum its lines per delivery.
    files = files.groupBy("source_file", "arrived_at").agg(F.sum("n_lines").cast("bigint").alias("n_lines"))
    by_name = Window.partitionBy("source_file")
    return files.select(
        "source_file",
        "arrived_at",
        feed_entity_of("source_file").alias("entity"),
        feed_date_of("source_file").alias("feed_date"),
        feed_ext_of("source_file").alias("ext"),
        "n_lines",
        (F.col("arrived_at") == F.min("arrived_at").over(by_name)).alias("is_first"),
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """``(source_file, arrived_at)`` of the first delivery of every file name in ``feed``."""
    return feed.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))


def first_delivery_lines(feed: DataFrame) -> DataFrame:
    """The lines of ``feed`` that belong to the first delivery of their file, with ``feed_date``.

    Later deliveries of a name are dropped even if their content differs.  The
    file table (unique per delivery) is broadcast and joined where the lines are read,
    without a shuffle.
    """
    firsts = first_deliveries(feed).withColumn("feed_date", feed_date_of("source_file"))
    # One row per file: the feed date is parsed once per file, not once per line.
    return feed.join(F.broadcast(firsts), ["source_file", "arrived_at"], "inner")
