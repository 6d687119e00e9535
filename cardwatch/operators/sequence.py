"""Ordered-neighbour operators that stay exact when one partition is huge.

``lag``/``lead`` over ``Window.partitionBy(card, day)`` puts a whole card-day (or,
for a day-wide order, a whole day) into one task.  :func:`with_previous` splits
each partition further by a bucket column that never decreases along the order
(typically ``seconds // width``).  Rows that are not among the first ``n`` of
their bucket find their ``n`` predecessors inside the bucket.  The first ``n``
rows of a bucket take theirs from a small summary holding only the first and
last ``n`` rows of every bucket, windowed over the whole partition: at most
``2n`` rows per bucket, so a hot key costs a few rows per bucket there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order_by: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc_nulls_first() if descending else F.col(c).asc_nulls_last() for c in order_by]


def with_previous(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    columns: Sequence[str],
    n: int,
    prefix: str = "prev",
    descending: bool = False,
) -> DataFrame:
    """Add ``{prefix}{k}_{c}`` for ``k`` in 1..n: column ``c`` of the k-th row before each row.

    Rows are ordered by ``order_by`` within ``partition_by`` (descending order
    turns "previous" into "next").  ``bucket`` must be monotone along that order
    within a partition; it only decides how the work is split, never the result.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    bkt = "_bkt"
    d = df.withColumn(bkt, bucket)
    order = _order(order_by, descending)
    local = Window.partitionBy(*partition_by, bkt).orderBy(*order)
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumn("_rn", F.row_number().over(local)).withColumn("_cnt", F.count(F.lit(1)).over(whole))
    names = [(k, c, f"{prefix}{k}_{c}") for k in range(1, n + 1) for c in columns]
    for k, c, name in names:
        d = d.withColumn(name, F.lag(c, k).over(local))

    inner = d.where(F.col("_rn") > n)
    edges = d.where((F.col("_rn") <= n) | (F.col("_rn") > F.col("_cnt") - n))
    bkt_order = F.col(bkt).desc() if descending else F.col(bkt).asc()
    across = Window.partitionBy(*partition_by).orderBy(bkt_order, *order)
    for k, c, name in names:
        edges = edges.withColumn(name, F.lag(c, k).over(across))
    heads = edges.where(F.col("_rn") <= n)
    return inner.unionByName(heads).drop(bkt, "_rn", "_cnt")


def time_bucket(seconds: Column, width: int) -> Column:
    """Bucket number of an epoch-seconds column for buckets ``width`` seconds wide."""
    return F.floor(seconds / F.lit(width)).cast("long")
